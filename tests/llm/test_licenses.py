"""Test license scanning against a reference that runs every rule and compares all matches."""

import random
import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from emberquake.llm.license_rules import RULES, LicenseRule
from emberquake.llm.licenses import scan_licenses
from emberquake.llm.queries import license_labels
from tests.llm import samples
from tests.support import assert_same_rows, get_explain_plan, collect_sorted_rows

BASE_LICENSE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_match_ranks(text, rules):
    """Return match ranks in text order after resolving overlaps, with no keyword prefilter."""
    normalized = " ".join(split_words(text))
    matches = [
        (*match.span(), rank)
        for rank, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def contains(outer, inner):
        same_span = outer[:2] == inner[:2]
        return (
            outer[2] < inner[2]
            if same_span
            else outer[0] <= inner[0] and inner[1] <= outer[1]
        )

    def suppresses(a, b):
        return (
            a[0] < b[1] and b[0] < a[1] and rules[a[2]].priority > rules[b[2]].priority
        )

    outermost = sorted(
        m for m in matches if not any(contains(other, m) for other in matches)
    )
    ranks = [
        m[2] for m in outermost if not any(suppresses(other, m) for other in outermost)
    ]
    return [rank for rank in ranks if rules[rank].label]


def assert_detections(spark, texts, rules):
    scanned = scan_licenses(samples.make_documents(spark, enumerate(texts)), rules)
    expected = [
        (doc_id, reference_match_ranks(text, rules))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(scanned.select("doc_id", "detections.rank")) == expected


def assert_base_places(spark, corpus_dir):
    expected = []
    for doc_id, text in samples.read_documents(corpus_dir):
        words = split_words(text)
        ngrams = [
            (i, " ".join(words[i : i + n])) for n in (2, 3) for i in range(len(words))
        ]
        matches = {
            i: BASE_LICENSE_LABELS[ngram]
            for i, ngram in ngrams
            if ngram in BASE_LICENSE_LABELS
        }
        bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *bounds, labels))
    result = license_labels(spark, corpus_dir)
    assert not re.search("Python|Arrow|Exchange", get_explain_plan(result))
    rows = collect_sorted_rows(result)
    assert_same_rows([row[:6] for row in rows], expected)
    for *_, base_labels, labels, score in rows:
        assert (
            set(base_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )


def test_base_phrases_match_brute_force(spark, corpus):
    assert_base_places(spark, corpus)


def test_base_phrases_are_reported_when_suppressed_by_other_rules(spark, tmp_path):
    texts = [
        "CC-BY, cc_by-NC",
        "not licensed under the General\nPublic License",
        "écc by acc by",
    ]
    texts += ["All rights reserved. " * 20_000, "cc bye, all rights reserved"]
    assert_base_places(spark, samples.write_corpus(tmp_path, enumerate(texts)))


LICENSE_STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License. All rights reserved.": ["mit", "reserved"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU General Public License; either version 2 of the\n * License, or any later version": [
        "gpl-2.0-or-later"
    ],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "This file is not licensed under the MIT License.": [],
    "Tous droits réservés.": ["reserved"],
    "Er kommt mit der Bahn in die Stadt.": [],
}


def test_statements_get_most_specific_label(spark):
    docs = samples.make_documents(spark, enumerate(LICENSE_STATEMENTS))
    scanned = scan_licenses(samples.with_clashing_columns(docs, "licenses", "matches"))
    samples.assert_passed_through(scanned)
    assert collect_sorted_rows(scanned.select("doc_id", "licenses")) == list(
        enumerate(LICENSE_STATEMENTS.values())
    )


def test_keyword_prefilter_has_no_false_negatives(spark):
    fast_settings = settings(database=None, phases=[Phase.generate], derandomize=True)
    texts = [
        find(st.from_regex(r.pattern, fullmatch=True), bool, settings=fast_settings)
        for r in RULES
    ]
    assert len(texts) > 200
    assert [
        r for r, text in zip(RULES, texts) if r.keyword not in split_words(text)
    ] == []
    assert_detections(spark, [*texts, " ".join(texts)], RULES)


@pytest.mark.parametrize("seed", range(2))
def test_overlap_resolution_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    phrases = [rng.choices("abc", k=rng.randint(1, 4)) for _ in range(25)]
    rules = [
        LicenseRule(
            rng.choice(["x", "y", None]),
            words[0],
            " ".join(words),
            rng.randint(1, 3),
            0.5,
        )
        for words in phrases
    ]
    assert_detections(
        spark, [" ".join(rng.choices("abcd", k=25)) for _ in range(100)], rules
    )
