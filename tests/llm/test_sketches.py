"""Test sketches against brute-force shingle hashing and exact containment ratios."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from emberquake.llm.corpus import load_documents
from emberquake.llm.sketches import (
    containment,
    merge,
    sketch,
    sketch_to_hex,
    with_sketches,
)
from tests.llm import samples
from tests.support import assert_same_rows, get_explain_plan, collect_sorted_rows


def hashes_below_threshold(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    shingles = {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {
        ""
    }
    hashes = {xxhash.xxh64_intdigest(shingle.encode(), 42) >> 1 for shingle in shingles}
    return sorted(value for value in hashes if value < 2**63 / 8)


def test_sketch_contains_every_hash_below_threshold(spark, corpus):
    sketches = with_sketches(load_documents(spark, corpus)).select("doc_id", "sketch")
    docs = samples.read_documents(corpus)
    assert_same_rows(
        collect_sorted_rows(sketches),
        [(doc_id, hashes_below_threshold(text)) for doc_id, text in docs],
    )


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    book, other = (
        samples.random_prose(1, 50_000).split(),
        samples.random_prose(2, 1500).split(),
    )
    texts = [
        " ".join(words) for words in (book, book[9000:9500], book[:500] + other, other)
    ]
    df = spark.createDataFrame([texts], ["book", "quote", "mixed", "other"])
    book, quote, mixed, other = (sketch(F.col(name)) for name in df.columns)
    pairs = [(quote, book), (book, quote), (mixed, book), (other, book)]
    pairs.append((mixed, merge(book, other)))
    estimates = df.select(*(containment(*pair) for pair in pairs)).first()
    assert estimates == pytest.approx((1, 0.01, 0.25, 0, 1), rel=0.3)
    assert estimates[0] == 1 and estimates[4] > 0.98


def test_empty_sketch_matches_only_empty_sketches(spark):
    empty = sketch(F.lit(None))
    non_empty = sketch(F.lit("Some words"), scale=1)
    pairs = [
        (empty, empty),
        (empty, non_empty),
        (non_empty, empty),
        (non_empty, non_empty),
    ]
    assert collect_sorted_rows(
        spark.range(1).select(*(containment(*p) for p in pairs))
    ) == [(1, 0, 0, 1)]
    hex_df = spark.range(1).select(
        sketch_to_hex(empty), sketch_to_hex(F.lit([10, 2**60]))
    )
    assert collect_sorted_rows(hex_df) == [("", "000000000000000a1000000000000000")]


def test_preserves_extra_columns(spark):
    docs = samples.with_clashing_columns(
        samples.make_documents(spark, [(1, None)]), "sketch"
    )
    samples.assert_passed_through(with_sketches(docs))
    assert with_sketches(docs).first().sketch == []


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashes_every_shingle_regardless_of_length_and_whitespace(spark, width):
    # Synthetic texts near the shingle width, mixing ASCII whitespace with look-alike characters.
    words = ["A", "b\xa0c", "\x00", "É\u2028", "\x1f\x85", "a", "b"]
    separators = [" ", "\t", "\n", "\v", "\f", "\r", " \r\n  "]
    texts = [
        sep.join(words[:count]) for sep in separators for count in range(len(words) + 1)
    ]
    texts += [f"\n {text}\t" for text in texts] + [None]

    def hash_shingles(text):
        tokens = (text or "").lower().encode().split()
        shingles = {
            b" ".join(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
        }
        return sorted(
            xxhash.xxh64_intdigest(shingle, 42) >> 1 for shingle in shingles - {b""}
        )

    docs = [(doc_id, text) for text in texts for doc_id in (None, 1, 1)]
    sketches = with_sketches(
        samples.make_documents(spark, docs), scale=1, shingle_words=width
    )
    assert_same_rows(
        collect_sorted_rows(sketches), [(*doc, hash_shingles(doc[1])) for doc in docs]
    )


def test_words_are_sliced_once_per_document_not_per_shingle(spark):
    plan = get_explain_plan(
        with_sketches(samples.make_documents(spark, [(1, "Some words")]))
    )
    assert re.findall(r"slice\([^,]+, ([^,]+),", plan) == ["1"]
    assert "regexp" not in plan and "Python" not in plan
