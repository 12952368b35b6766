"""Detect licence statements with ordered signature rules, using only built-in Spark functions.

Text is normalized by lowercasing A-Z and tokenizing into words: runs of ASCII letters, digits and
non-ASCII characters. Rules match against these words joined by single spaces, so punctuation,
comment markers and line breaks within a statement are ignored.
"""

from __future__ import annotations

import json
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.llm.arrays import bind_once, drop_nested_spans
from emberquake.llm.corpus import text_or_empty, with_struct_fields
from emberquake.llm.license_rules import RULES, LicenseRule

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = (
    "struct<rank int, label string, pattern string, priority int, confidence double>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add licence detection columns to each document in a single pass, without a shuffle.

    - ``n_words``: the word count.
    - ``matches``: all rule matches, each with the rule's ``rank`` (its index in ``rules``),
      ``label``, ``priority`` and ``confidence``, plus ``start`` and exclusive ``end`` word offsets.
    - ``detections``: the labelled matches left after resolving overlaps. A match is suppressed if
      it is nested in a longer match or has the same span as a match of an earlier rule. Of the
      rest, any that overlap a higher-priority match are also suppressed.
    - ``licenses``: the sorted, distinct detection labels.
    - ``license_score``: the highest detection confidence, or 0 if there are no detections.

    A rule's pattern is only evaluated on texts containing its keyword. Null or empty text has no
    words or matches. Rows are scanned independently, so ids and duplicates have no effect. See
    the package documentation for how other columns and empty tables are handled.
    """

    def build_result(words: Column, matches: Column) -> Column:
        return bind_once(
            _resolve_overlaps(matches),
            lambda detections: F.struct(
                F.size(words).cast("long").alias("n_words"),
                matches.alias("matches"),
                detections.alias("detections"),
                F.sort_array(F.array_distinct(detections["label"])).alias("licenses"),
                F.array_max(F.array_append(detections["confidence"], 0.0)).alias(
                    "license_score"
                ),
            ),
        )

    def scan_words(words: Column) -> Column:
        return bind_once(
            _matches(words, rules), lambda matches: build_result(words, matches)
        )

    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_struct_fields(
        docs,
        bind_once(
            F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0), scan_words
        ),
    )


def _matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches, evaluating only the rules whose keyword appears in ``words``."""
    rules_by_keyword = defaultdict(list)
    for rank, rule in enumerate(rules):
        whole_word_pattern = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
        rules_by_keyword[rule.keyword].append(
            rule._asdict() | {"rank": rank, "pattern": whole_word_pattern}
        )
    rule_map = F.from_json(
        F.lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_SCHEMA}>>"
    )
    matched_keywords = F.array_intersect(words, F.map_keys(rule_map))
    candidate_rules = F.flatten(
        F.transform(matched_keywords, lambda keyword: rule_map[keyword])
    )

    def apply_rules(text: Column) -> Column:
        matching_rules = F.filter(
            candidate_rules, lambda rule: F.regexp_like(text, rule["pattern"])
        )
        return F.flatten(
            F.transform(matching_rules, lambda rule: _find_rule_matches(text, rule))
        )

    return bind_once(F.array_join(words, " "), apply_rules)


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """Find each match's word offsets by wrapping it in delimiters that cannot occur in a word."""

    def extract_spans(marked_words: Column) -> Column:
        starts = F.transform(
            marked_words, lambda word, i: F.when(word.startswith("<"), i)
        )
        ends = F.transform(
            marked_words, lambda word, i: F.when(word.endswith(">"), i + 1)
        )
        rule_fields = [
            rule[name].alias(name)
            for name in ("rank", "label", "priority", "confidence")
        ]
        return F.zip_with(
            F.array_compact(starts),
            F.array_compact(ends),
            lambda start, end: F.struct(
                *rule_fields, start.alias("start"), end.alias("end")
            ),
        )

    return bind_once(
        F.split(F.regexp_replace(text, rule["pattern"], F.lit("<$0>")), " "),
        extract_spans,
    )


def _resolve_overlaps(matches: Column) -> Column:
    def filter_by_priority(outer_matches: Column) -> Column:
        def should_keep(match: Column, i: Column) -> Column:
            def suppresses_match(other: Column) -> Column:
                overlaps = (other["start"] < match["end"]) & (
                    match["start"] < other["end"]
                )
                return overlaps & (other["priority"] > match["priority"])

            # Starts and ends are strictly increasing, so any overlap is within span_length indices.
            span_length = match["end"] - match["start"]
            neighbours = F.slice(
                outer_matches,
                F.greatest(i + 1 - span_length, F.lit(1)),
                2 * span_length + 1,
            )
            return match["label"].isNotNull() & ~F.exists(neighbours, suppresses_match)

        return F.filter(outer_matches, should_keep)

    return bind_once(drop_nested_spans(matches), filter_by_priority)
