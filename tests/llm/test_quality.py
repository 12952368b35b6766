"""Test document statistics against brute force and the tree model against held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest

from emberquake.llm.corpus import load_documents, load_labels
from emberquake.llm.quality import REPORTED_COUNTS, fit_quality_model, score_quality
from emberquake.llm.queries import quality_verdicts
from emberquake.llm.trees import fit_forest, sigmoid
from tests.llm import samples
from tests.support import assert_same_rows, get_explain_plan, collect_sorted_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def untrained(spark):
    empty_labels = spark.createDataFrame([], "doc_id long, quality int")
    return fit_quality_model(samples.make_documents(spark, []), empty_labels)


def test_statistics_match_brute_force(spark, corpus):
    rows = collect_sorted_rows(quality_verdicts(spark, corpus))
    expected = [
        (doc_id, *reference_statistics(text))
        for doc_id, text in samples.read_documents(corpus)
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert all(
        kept == (not failed and score >= 0.5) for *_, failed, kept, score in rows
    )


def test_base_rules_at_threshold_boundaries(spark, untrained):
    unique_words = samples.WORDS[:100]
    texts = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:26],
    ]
    docs = samples.make_documents(spark, enumerate(map(" ".join, texts)))
    scored = score_quality(docs, untrained).select("doc_id", "n_repeat_words", "kept")
    assert collect_sorted_rows(scored) == [
        (0, 0, False),
        (1, 0, True),
        (2, 50, True),
        (3, 52, False),
    ]


def test_repeats_are_counted_per_document(spark, untrained):
    docs = samples.make_documents(
        spark, enumerate(["a b", "c a b c", "#é\n \n#é\n \n#é \n#é"])
    )
    scored = score_quality(docs.coalesce(1), untrained).select(
        "doc_id", *REPORTED_COUNTS
    )
    assert collect_sorted_rows(scored) == [
        (0, 2, 2, 0, 0, 0),
        (1, 4, 4, 0, 0, 0),
        (2, 4, 8, 4, 2, 4),
    ]


def test_predicts_held_out_labels(spark, tables_of):
    docs, labels = (
        load(spark, tables_of("sf0.1")) for load in (load_documents, load_labels)
    )
    scored = score_quality(
        docs, fit_quality_model(docs, labels.filter("doc_id % 4 > 0"), 2000)
    )
    assert "Exchange" not in get_explain_plan(scored)
    assert (
        get_explain_plan(scored.filter("kept"), "simple").count("ArrowEvalPython") == 1
    )
    held_out = scored.filter("NOT base_failed").join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out.select("quality", "kept")))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
        and confusion_matrix[0, False] > 20
    )


def test_preserves_extra_columns_and_overwrites_output_columns(spark, untrained):
    docs = samples.make_documents(spark, [(1, samples.random_prose(1))])
    scored = score_quality(
        samples.with_clashing_columns(docs, "kept", "N_WORDS"), untrained
    )
    samples.assert_passed_through(scored)
    assert collect_sorted_rows(scored.select("n_words", "kept")) == [(120, True)]


@pytest.fixture(scope="module")
def wavy_forest():
    """Fit a constrained forest to labels that are non-monotonic in every feature."""
    rng = np.random.default_rng(1)
    features = rng.uniform(size=(3000, 3))
    logits = np.sin(9 * features).sum(axis=1) + 3 * (features[:, 0] - features[:, 1])
    return fit_forest(
        features, (rng.uniform(size=3000) < sigmoid(logits)) * 1, np.array([1, -1, 0])
    )


def test_monotonic_constraints_hold_for_non_monotonic_labels(wavy_forest):
    def compute_slopes(feature):
        grid = np.random.default_rng(2).uniform(size=(40, 1, 3)).repeat(100, axis=1)
        grid[:, :, feature] = np.linspace(-0.1, 1.1, 100)
        return np.diff(wavy_forest.probabilities(grid.reshape(-1, 3)).reshape(40, 100))

    assert compute_slopes(0).min() >= 0 < compute_slopes(0).max()
    assert compute_slopes(1).min() < 0 >= compute_slopes(1).max()
    assert compute_slopes(2).min() < 0 < compute_slopes(2).max()


def test_vectorized_scoring_matches_tree_traversal(wavy_forest):
    def get_leaf_value(node, row):
        while wavy_forest.left[node] != node:
            goes_right = row[wavy_forest.feature[node]] > wavy_forest.threshold[node]
            node = wavy_forest.left[node] + goes_right
        return wavy_forest.value[node]

    features = np.random.default_rng(3).uniform(size=(30, 3))
    logits = [
        sum(get_leaf_value(root, row) for root in wavy_forest.roots) for row in features
    ]
    expected = sigmoid(wavy_forest.bias + np.array(logits))
    assert wavy_forest.probabilities(features) == pytest.approx(expected)
