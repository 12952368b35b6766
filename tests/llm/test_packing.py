"""Test that sequence packing places every token exactly once with little padding."""

import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberquake.llm.bpe import Bpe, tokenizer_path
from emberquake.llm.complements import plan_sequences
from emberquake.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from emberquake.llm.queries import WORD_TOKENIZER, packed_pieces
from tests.llm import samples
from tests.support import assert_same_rows, collect_sorted_rows


def checked_sequence_lengths(packed, capacity):
    """Return each sequence's token count, asserting that it has no gaps, overlaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def planned_patterns(counts, capacity):
    patterns = plan_sequences(counts, capacity)
    return sorted(
        (sorted(p.lengths.elements(), reverse=True), p.times) for p in patterns
    )


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 31), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned = Counter()
    for lengths, repeats, padding in plan_sequences(counts, 31):
        assert repeats > 0 and 0 <= padding == 31 - sum(lengths.elements())
        assigned.update({length: count * repeats for length, count in lengths.items()})
    assert assigned == Counter(counts)


def test_singles_pairs_and_triples_fill_gaps_that_best_fit_would_leave():
    assert planned_patterns({60: 2, 40: 1, 21: 1, 19: 1}, 100) == [
        ([60, 21, 19], 1),
        ([60, 40], 1),
    ]
    assert planned_patterns({55: 1, 44: 1, 15: 3}, 100) == [
        ([44], 1),
        ([55, 15, 15, 15], 1),
    ]
    assert planned_patterns({40: 6, 30: 12}, 100) == [([40, 30, 30], 6)]


def test_pattern_repeats_are_limited_by_available_pieces():
    assert planned_patterns({60: 2, 20: 3}, 100) == [([60, 20], 1), ([60, 20, 20], 1)]


def test_short_pieces_fill_gaps_before_starting_new_sequences():
    assert planned_patterns({70: 4, 25: 4}, 100) == [([70, 25], 4)]


def test_large_corpus_is_packed_with_negligible_padding():
    rng = random.Random(0)
    counts = Counter(
        min(4096, 1 + int(rng.lognormvariate(6.6, 1))) for _ in range(100_000)
    )
    num_sequences = sum(pattern.times for pattern in plan_sequences(counts, 4096))
    assert num_sequences <= 1.0005 * sum(counts.elements()) / 4096


def test_pieces_match_reference_tokenizer_and_fill_sequences(spark, corpus):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in samples.read_documents(corpus):
        ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    packed = packed_pieces(spark, corpus)
    assert_same_rows(
        collect_sorted_rows(packed.drop("sequence_id", "offset")), expected
    )
    sequence_lengths = checked_sequence_lengths(packed, 4096)
    assert len(sequence_lengths) <= ceil(1.01 * sum(sequence_lengths) / 4096)


def test_sequences_are_assembled_from_piece_token_ids(spark):
    docs = samples.make_documents(spark, enumerate(["a a a", "b b b b", "c c"]))
    tokenizer = Bpe.from_file(tokenizer_path(WORD_TOKENIZER))
    pieces = chunk_documents(
        samples.with_clashing_columns(docs), tokenizer, capacity=4, end_id=1
    )
    sequences = assemble_sequences(pack_pieces(pieces, 4)).select("ids", "offsets")
    a, b, c = 320, 321, 322
    assert collect_sorted_rows(sequences) == [
        ([a, a, a, 1], [0]),
        ([b] * 4, [0]),
        ([c, c, 1, 1], [0, 3]),
    ]


def test_duplicate_rows_get_distinct_positions(spark):
    pieces = spark.range(3000).selectExpr("IF(id < 2000, 3, 4) AS length")
    packed = pack_pieces(samples.with_clashing_columns(pieces, "offset"), 10)
    samples.assert_passed_through(packed)
    assert checked_sequence_lengths(packed, 10) == [10] * 1000


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(None,), (0,), (5,), (11,)], "length int"), 10
        )
