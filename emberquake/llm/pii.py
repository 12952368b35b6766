"""Detect and redact PII and secrets using only built-in Spark functions.

Regex patterns find candidate spans, validators confirm them, and context words adjust their scores.
Unbounded quantifiers in the patterns are possessive and match only from the start of a run, so no
input can cause catastrophic backtracking or a stack overflow.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.llm import checksums
from emberquake.llm.arrays import bind_once, drop_nested_spans, prefix_scan
from emberquake.llm.corpus import text_or_empty, with_struct_fields


@dataclass(frozen=True)
class PiiRecognizer:
    """Detection rule for one kind of PII.

    Leftmost, non-overlapping matches of ``pattern`` that pass ``validator`` get the base
    ``score``, which a nearby ``context`` word boosts. If ``certain`` is set, they are reported
    regardless of score or overlap. The pattern runs only on texts that match ``trigger``.
    """

    kind: str
    pattern: str
    score: float
    context: str
    validator: checksums.Validator | None = None
    certain: bool = False
    trigger: str = "[0-9]"


def _with_boundaries(pattern: str) -> str:
    return f"(?<![0-9A-Za-z-])(?:{pattern})(?!-?[0-9A-Za-z])"


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CARD_CONTEXT_WORDS = (
    "card visa mastercard amex credit debit payment karte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone mobile cell call fax telefon téléphone teléfono"
)
_HEX = "[0-9A-Fa-f]"

RECOGNIZERS = (
    PiiRecognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        "email mail contact write courriel correo",
        certain=True,
        trigger="@",
    ),
    PiiRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        "ip address host server client",
        checksums.octets,
        certain=True,
    ),
    PiiRecognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        0.7,
        _CARD_CONTEXT_WORDS,
        checksums.luhn_validator(16, 19),
        certain=True,
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _PHONE_CONTEXT_WORDS,
        checksums.digit_count_validator(8, 15),
        certain=True,
    ),
    # Adjacent numbers merge into a single match, which fails the two validators above.
    PiiRecognizer(
        "adjoining_card",
        _with_boundaries(
            r"[0-9]{16,19}|[2-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        ),
        0.6,
        _CARD_CONTEXT_WORDS,
        checksums.luhn_validator(16, 19),
    ),
    PiiRecognizer(
        "adjoining_phone",
        _with_boundaries(r"\+[1-9](?:[ ().-]{0,2}[0-9]){9,14}(?!\.[0-9])"),
        0.5,
        _PHONE_CONTEXT_WORDS,
    ),
    PiiRecognizer(
        "iban",
        _with_boundaries(
            "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
        ),
        0.85,
        "iban account bank transfer konto compte cuenta",
        checksums.mod_97,
    ),
    PiiRecognizer(
        "short_card",
        _with_boundaries("[34](?:[ -]?[0-9]){12,14}"),
        0.4,
        _CARD_CONTEXT_WORDS,
        checksums.luhn_validator(13, 15),
    ),
    PiiRecognizer(
        "imei",
        _with_boundaries("[0-9](?:[ -]?[0-9]){14}"),
        0.3,
        "imei handset",
        checksums.luhn_validator(15, 15),
    ),
    PiiRecognizer(
        "routing_number",
        _with_boundaries("[0-3][0-9]{8}"),
        0.25,
        "routing aba rtn",
        checksums.weighted_sum_validator((3, 7, 1) * 3, 10),
    ),
    PiiRecognizer(
        "nhs_number",
        _with_boundaries("[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}"),
        0.25,
        "nhs patient",
        checksums.weighted_sum_validator(range(10, 0, -1), 11),
    ),
    PiiRecognizer(
        "ssn",
        _with_boundaries("(?!000|666)[0-8][0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
        0.5,
        "ssn social security taxpayer",
    ),
    PiiRecognizer(
        "local_phone",
        _with_boundaries(
            r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}"
        ),
        0.3,
        _PHONE_CONTEXT_WORDS,
        checksums.digit_count_validator(7, 12),
    ),
    PiiRecognizer(
        "birth_date",
        _with_boundaries(
            "[0-3]?[0-9][./-][0-3]?[0-9][./-][12][0-9]{3}|[12][0-9]{3}-[01][0-9]-[0-3][0-9]"
        ),
        0.2,
        "born birth birthday dob geboren naissance nacimiento",
    ),
    PiiRecognizer(
        "passport",
        _with_boundaries("[A-Z]{0,2}[0-9]{7,9}"),
        0.2,
        "passport passeport pasaporte",
    ),
    PiiRecognizer(
        "ipv6",
        _with_boundaries(
            f"{_HEX}{{4}}(?:(?::{_HEX}{{1,4}}){{7}}"
            f"|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})"
        ),
        0.6,
        "ip ipv6 address host server client",
        trigger="[:=]",
    ),
    PiiRecognizer(
        "mac_address",
        _with_boundaries(f"{_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}}"),
        0.5,
        "mac ethernet",
    ),
    PiiRecognizer(
        "access_key",
        _with_boundaries("A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}"),
        0.85,
        "key access token",
        trigger="A[KS]IA|gh[opsu]_",
    ),
    PiiRecognizer(
        "secret",
        r"""(?i)(?:passw(?:or)?d|secret|token|api[_-]?key)["']? ?[:=] ?["']?"""
        r"""(?=[^\s"']{0,64}[0-9])[^\s"']{8,}+["']?""",
        0.7,
        "login user auth credentials",
        trigger="[:=]",
    ),
)

# Words suggesting that a nearby number identifies an item rather than a person.
_NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "version",
    "isbn",
    "sku",
    "tracking",
    "part",
)
_CONTEXT_BONUS, _DOUBT_PENALTY = 0.35, 0.3
_CHARS_BEFORE, _CHARS_AFTER = 40, 20

_BLOCK_CHARS = 128


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``pii`` column of spans sorted by start offset, in one pass without a shuffle.

    Each span has its recognizer's ``rank`` and ``kind``, a ``start`` and exclusive ``end`` in code
    points, and a ``score`` from 0 to 1. Unless its recognizer is ``certain``, a span is reported
    only if it reaches ``min_score`` and is not nested in another span. Ties between spans with
    the same offsets go to the lower rank.

    Null or empty text has no spans. Rows are scanned independently, so ids and duplicates have no
    effect. See the package docs for how other columns and empty tables are handled.
    """
    return with_struct_fields(
        docs,
        F.struct(_detect_spans(text_or_empty(), min_score, recognizers).alias("pii")),
    )


def redact_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``<EMAIL>``.

    Nested spans get no separate placeholder. Text without spans (including null) and all other
    columns are left unchanged.
    """

    def replace_spans(spans: Column, blocks: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
            gap = _substring(
                blocks, prev_end, F.greatest(span["start"] - prev_end, F.lit(0))
            )
            return F.concat(gap, F.lit("<"), F.upper(span["kind"]), F.lit(">"))

        suffix = F.substr(text_or_empty(), F.element_at(spans, -1)["end"] + 1)
        return F.concat_ws("", F.transform(spans, render_segment), suffix)

    def redact_text(spans: Column) -> Column:
        blocks = F.regexp_extract_all(
            text_or_empty(), F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0
        )
        redacted = bind_once(
            blocks, lambda bound_blocks: replace_spans(spans, bound_blocks)
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(
            F.col("text").cast("string")
        )

    spans = drop_nested_spans(_detect_spans(text_or_empty(), min_score, recognizers))
    return with_struct_fields(
        docs, F.struct(bind_once(spans, redact_text).alias("text"))
    )


def _substring(blocks: Column, start: Column, length: Column) -> Column:
    """Extract a substring from text blocks; plain ``substr`` rescans from the start every time."""
    first_block, n_blocks = (
        (n_chars / _BLOCK_CHARS).cast("int") for n_chars in (start, length)
    )
    window_text = F.array_join(F.slice(blocks, first_block + 1, n_blocks + 2), "")
    return F.substr(window_text, start % _BLOCK_CHARS + 1, length)


def _detect_spans(
    text: Column, min_score: float, recognizers: Sequence[PiiRecognizer]
) -> Column:
    triggers = sorted({recognizer.trigger for recognizer in recognizers})

    def find_candidates(trigger_flags: Column) -> Column:
        """Return the matches and the gaps around them for each matching pattern."""
        per_recognizer = [
            F.when(
                trigger_flags[triggers.index(recognizer.trigger)]
                & text.rlike(recognizer.pattern),
                F.struct(
                    F.lit(rank).alias("rank"),
                    F.regexp_extract_all(text, F.lit(recognizer.pattern), 0).alias(
                        "matches"
                    ),
                    F.split(text, recognizer.pattern).alias("gaps"),
                ),
            )
            for rank, recognizer in enumerate(recognizers)
        ]
        return F.array_compact(F.array(*per_recognizer))

    def is_certain(span: Column) -> Column:
        return F.lit([recognizer.certain for recognizer in recognizers])[span["rank"]]

    candidates = bind_once(F.array(*map(text.rlike, triggers)), find_candidates)
    spans = F.flatten(
        F.transform(candidates, lambda group: _validate_matches(group, recognizers))
    )
    accepted_spans = F.filter(
        spans, lambda span: is_certain(span) | (span["score"] >= min_score)
    )
    return drop_nested_spans(accepted_spans, exempt=is_certain)


def _validate_matches(
    candidates: Column, recognizers: Sequence[PiiRecognizer]
) -> Column:
    """Return scored spans for the matches of one recognizer that pass its validator."""
    rank = candidates["rank"]
    matches = candidates["matches"]
    gaps = candidates["gaps"]

    def build_span(end: Column, i: Column) -> Column:
        checks = [
            F.when(rank == recognizer_rank, recognizer.validator(matches[i]))
            for recognizer_rank, recognizer in enumerate(recognizers)
            if recognizer.validator
        ]
        fields = F.struct(
            rank.alias("rank"),
            F.lit([recognizer.kind for recognizer in recognizers])[rank].alias("kind"),
            (end - F.length(matches[i])).alias("start"),
            end.alias("end"),
            _score_match(rank, gaps[i], gaps[i + 1], recognizers).alias("score"),
        )
        return F.when(F.coalesce(*checks, F.lit(True)), fields)

    segment_lengths = F.transform(
        matches, lambda match, i: F.length(gaps[i]) + F.length(match)
    )
    return F.array_compact(
        F.transform(prefix_scan(segment_lengths, lambda a, b: a + b), build_span)
    )


def _score_match(
    rank: Column,
    text_before: Column,
    text_after: Column,
    recognizers: Sequence[PiiRecognizer],
) -> Column:
    context_window = F.concat_ws(
        " ",
        F.right(text_before, F.lit(_CHARS_BEFORE)),
        F.left(text_after, F.lit(_CHARS_AFTER)),
    )
    words = F.regexp_extract_all(F.lower(context_window), F.lit(r"[\p{L}0-9]+"), 0)
    context_words = F.split(
        F.lit([recognizer.context for recognizer in recognizers])[rank], " "
    )
    score = (
        F.lit([recognizer.score for recognizer in recognizers])[rank]
        + F.arrays_overlap(words, context_words).cast("int") * _CONTEXT_BONUS
        - F.arrays_overlap(words, F.lit(list(_NEGATIVE_CONTEXT_WORDS))).cast("int")
        * _DOUBT_PENALTY
    )
    return F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)), 2)
