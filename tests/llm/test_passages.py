"""Test suffix arrays against naive sorting and passage removal against sliding-window counts."""

import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberquake.llm.passages import (
    ShardingConfig,
    remove_repeated_passages,
    find_repeated_word_runs,
)
from emberquake.llm.queries import repeated_passages
from emberquake.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm import samples
from tests.support import assert_same_rows, collect_sorted_rows


def reference_remove_repeats(texts, min_bytes):
    """Yield the number of removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + min_bytes]) for i in range(len(data) - min_bytes + 1)]
        for data in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, window_hashes):
        removed_mask = np.zeros(len(data), bool)
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removed_mask[i : i + min_bytes] = True
        num_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        yield num_spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()


def repeated_ngram_masks(texts, n):
    """Yield a boolean mask per text marking the bytes covered by repeated word n-grams."""
    encoded = [(text or "").encode() for text in texts]
    tokenized = [data.split() for data in encoded]
    ngram_hashes = [
        [hash(tuple(tokens[i : i + n])) for i in range(len(tokens) - n + 1)]
        for tokens in tokenized
    ]
    counts = Counter(
        ngram_hash for doc_hashes in ngram_hashes for ngram_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, ngram_hashes):
        words = list(re.finditer(rb"\S+", data))
        mask = np.zeros(len(data), bool)
        for i, ngram_hash in enumerate(doc_hashes):
            if counts[ngram_hash] > 1:
                mask[words[i].start() : words[i + n - 1].end()] = True
        yield mask


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=50), st.integers(1, 4))
def test_suffix_array_and_lcp_match_brute_force(pattern, repeats):
    text = bytes(pattern) * repeats
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    suffixes = sorted(text[i:] for i in range(len(text)))
    assert [text[i:] for i in order] == suffixes
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert permuted_lcp(data, order)[order].tolist() == expected_lcp


def test_passage_removal_matches_brute_force(spark, corpus):
    docs = samples.read_documents(corpus)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            num_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (num_spans, kept_bytes) in zip(
            docs, reference_remove_repeats([t for _, t in docs], 400)
        )
    ]
    masks = repeated_ngram_masks([text for _, text in docs], 50)
    expected = [(*row, int(mask.sum())) for row, mask in zip(expected, masks)]
    assert_same_rows(collect_sorted_rows(repeated_passages(spark, corpus)), expected)


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(32, 4000, 512), ShardingConfig(8, 4000, 1)]
)
def test_word_runs_match_brute_force_with_mixed_whitespace(spark, sharding):
    rng = random.Random(6)
    shared_passages = [
        samples.random_prose(size, size).split() for size in (5, 11, 12, 13, 40)
    ]

    def make_fragment():
        periodic = rng.choices(["a", "é", "\xa0"], k=rng.randint(1, 4)) * rng.randint(
            2, 9
        )
        words = rng.choice(
            [
                *shared_passages,
                periodic,
                samples.random_prose(rng.getrandbits(32), 6).split(),
            ]
        )
        return "".join(
            word + rng.choice([" "] * 20 + ["\r\n", "\t\v\f"]) for word in words
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(0, 4))).strip()
        for _ in range(100)
    ]
    texts += [None, " " * 30, " z" * 2500]
    runs = find_repeated_word_runs(
        samples.make_documents(spark, enumerate(texts)), 12, sharding
    )
    assert collect_sorted_rows(runs.selectExpr("key.doc_id", "inline(word_runs)")) == [
        (doc_id, *span)
        for doc_id, mask in enumerate(repeated_ngram_masks(texts, 12))
        for span in np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
    ]


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(16, 4000, 512), ShardingConfig(8, 4000, 1)]
)
def test_removes_shared_and_periodic_text_regardless_of_sharding(spark, sharding):
    rng = random.Random(4)
    shared_passages = [
        samples.random_prose(seed, 40)[:size]
        for seed, size in enumerate((30, 55, 60, 70, 200))
    ]

    def make_fragment():
        pattern = "".join(rng.choices("abé", k=rng.randint(1, 9)))
        periodic = (pattern * 80)[: rng.randint(40, 80)]
        return rng.choice(
            [*shared_passages, periodic, samples.random_prose(rng.getrandbits(32), 6)]
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(0, 5))) for _ in range(150)
    ]
    docs = samples.make_documents(spark, enumerate(texts))
    result = remove_repeated_passages(docs, 64, sharding)
    expected = [
        (doc_id, *row) for doc_id, row in enumerate(reference_remove_repeats(texts, 64))
    ]
    assert (
        collect_sorted_rows(result.selectExpr("doc_id", "size(removed)", "kept_bytes"))
        == expected
    )


def test_spans_are_byte_exact_and_text_remains_valid_utf8(spark):
    ten_bytes, nine_bytes = "0123456789", "abcdefghi"
    texts = [
        f"é{ten_bytes}é!",
        f"ĩ{ten_bytes}è?",
        f"({nine_bytes})",
        f"[{nine_bytes}]",
        "z" * 10,
        "y" * 11,
    ]
    texts += ["ABCDE", "FGHIJ", "ABCDEFGHIJ"]
    docs = samples.with_clashing_columns(
        samples.make_documents(spark, enumerate(texts)), "removed"
    )
    result = remove_repeated_passages(docs, min_bytes=10)
    samples.assert_passed_through(result)
    rows = result.orderBy("doc_id").collect()
    assert [row.kept_text for row in rows] == ["!", "?", *texts[2:5], "", *texts[6:]]
    assert (rows[0].removed, rows[0].kept_bytes) == ([(1, 13)], b"\xc3\xa9!")


def test_finds_passage_across_block_boundary(spark):
    text = random.Random(5).randbytes(600_000).hex()
    start = 2**20 - 300
    docs = samples.make_documents(
        spark, [(1, text), (2, f"<{text[start : start + 900]}>")]
    )
    spans = remove_repeated_passages(docs).selectExpr("doc_id", "inline(removed)")
    assert collect_sorted_rows(spans) == [(1, start, start + 900), (2, 1, 901)]
