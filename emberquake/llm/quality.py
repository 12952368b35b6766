"""Quality filtering: two heuristic rules, then boosted trees over document statistics.

A word is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberquake.llm import batches
from emberquake.llm.corpus import text_or_empty, with_struct_fields
from emberquake.llm.training import (
    sample_by_hash,
    join_labelled_texts,
    sample_labels,
    filter_valid_labels,
)
from emberquake.llm.trees import Forest, fit_forest

_WORD_BYTES = ~batches.make_byte_mask(string.whitespace.encode())
_COUNTED_BYTES = {
    "word_chars": _WORD_BYTES & ~batches.make_byte_mask(bytes(range(0x80, 0xC0))),
    "n_symbols": batches.make_byte_mask(b"#*$%&|<>"),
    "n_capitals": batches.make_byte_mask(string.ascii_uppercase.encode()),
    "n_digits": batches.make_byte_mask(string.digits.encode()),
    "n_punctuation": batches.make_byte_mask(string.punctuation.encode()),
    "n_sentence_ends": batches.make_byte_mask(b".?"),
}

# Each feature is (numerator, denominator, monotonic constraint). With -1 the score never increases
# with the ratio, with 1 it never decreases, and 0 leaves it unconstrained.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_capitals", "word_chars", -1),
    ("n_punctuation", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_short_words", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_sentence_ends", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> Forest:
    """Fit a model of ``labels.quality`` (1 is good) on up to ``max_examples`` labelled documents.

    Features are collected to the driver, but texts are not. Labels with a missing id or value are
    ignored. A model trained on no labels keeps every document that passes the heuristic rules.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _build_features(_compute_text_stats(texts))
        return batches.to_lists(
            matrix.ravel(), np.arange(len(matrix) + 1) * len(FEATURES)
        )

    features = batches.make_batched_text_udf(extract_features, "array<double>")(
        "text"
    ).alias("features")
    sampled_labels = sample_labels(filter_valid_labels(labels, "quality"), max_examples)
    examples = join_labelled_texts(docs, sampled_labels).select(
        "doc_id", "label", features
    )
    table = sample_by_hash(examples, max_examples).toArrow()
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    monotonic_constraints = np.array([constraint for _, _, constraint in FEATURES])
    return fit_forest(matrix, table["label"].to_numpy(), monotonic_constraints)


def score_quality(
    docs: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add text statistics and quality filter results, in one pass without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: words, code points in words, and ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once.
    - ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` of them repeated.
    - ``quality_score``: the predicted probability that the document is good.
    - ``kept``: not ``base_failed``, and a score of at least ``min_score``.

    Null or empty text has zero counts and is not kept. Rows are scored independently, so ids and
    duplicates have no effect. See the package docs for how other columns and empty tables are
    handled.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        counts = _compute_text_stats(texts)
        score = model.probabilities(_build_features(counts))
        is_repetitive = (
            100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
        )
        failed = (counts["n_words"] < min_words) | is_repetitive
        fields = {name: counts[name] for name in REPORTED_COUNTS}
        fields.update(
            base_failed=failed, kept=~failed & (score >= min_score), quality_score=score
        )
        return pa.record_batch(fields).to_struct_array()

    counts_ddl = ", ".join(f"{name} long" for name in REPORTED_COUNTS)
    schema = f"{counts_ddl}, base_failed boolean, kept boolean, quality_score double"
    return with_struct_fields(
        docs, batches.make_batched_text_udf(score_batch, schema)(text_or_empty())
    )


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator, _ in FEATURES
    ]
    return np.stack(ratios, axis=1)


def _compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.binary()).to_pylist()
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), None, 256) for t in encoded]
    )
    lines_per_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in encoded]
    return {
        **{
            name: histograms[:, mask].sum(axis=1)
            for name, mask in _COUNTED_BYTES.items()
        },
        **_compute_word_stats(batches.split_words(texts, _WORD_BYTES)),
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
    }


def _compute_word_stats(words: batches.WordBatch) -> dict[str, np.ndarray]:
    """Compute word statistics by factorizing each text's unigrams, bigrams and trigrams to ids."""
    text_ids = batches.offsets_to_group_ids(words.offsets)
    vocab_size = max(len(words.distinct), 1)
    text_word_keys, unigram_ids = batches.factorize(text_ids * vocab_size + words.codes)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    _, bigram_ids = batches.factorize(
        unigram_ids[starts] * vocab_size + words.codes[starts + 1]
    )
    _, trigram_ids = batches.factorize(
        bigram_ids * vocab_size + words.codes[starts + 2]
    )
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    is_short = np.diff(batches.to_buffers(words.distinct)[1]) <= 3
    return {
        "n_words": np.diff(words.offsets),
        "n_distinct_words": np.bincount(
            text_word_keys // vocab_size, minlength=len(words.offsets) - 1
        ),
        "n_short_words": batches.group_sums(is_short[words.codes], words.offsets),
        "n_repeat_words": batches.group_sums(is_repeated, words.offsets),
    }
