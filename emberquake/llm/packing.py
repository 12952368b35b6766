"""Pack tokenized documents into fixed-capacity training sequences with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberquake.llm import batches
from emberquake.llm.bpe import SLICE_BYTES, Bpe
from emberquake.llm.complements import PackingPattern, plan_sequences
from emberquake.llm.corpus import materialize, text_or_empty
from emberquake.sources.tables import create_local_table

_SLOT_SCHEMA = "length long, since long, until long, uses long, first_sequence long, first_offset long"


def chunk_documents(
    docs: DataFrame, tokenizer: Bpe, capacity: int, end_id: int, with_ids: bool = True
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``ids_crc32`` (checksum of the token ids as little-endian 32-bit
    integers) and, if ``with_ids`` is set, ``ids``.

    Null or empty text produces a single piece containing ``end_id``. Rows are chunked
    independently, even with null or duplicate ids, and empty input produces no rows. Other
    columns are dropped.
    """

    def chunk_batch(texts: pa.Array) -> pa.Array:
        encoded = tokenizer.encode(texts)
        doc_offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(
            encoded.values.to_numpy(), doc_offsets[1:], end_id
        ).astype("<i4", copy=False)
        doc_piece_offsets = batches.lengths_to_offsets(
            np.diff(doc_offsets) // capacity + 1
        )
        doc_indices = batches.offsets_to_group_ids(doc_piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - doc_piece_offsets[doc_indices]
        token_offsets = np.append(
            doc_offsets[doc_indices] + doc_indices + piece_indices * capacity,
            len(token_ids),
        )
        fields = {
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(token_offsets),
            "ids_crc32": [
                zlib.crc32(token_ids[start:end])
                for start, end in pairwise(token_offsets)
            ],
        }
        if with_ids:
            fields["ids"] = batches.to_lists(token_ids, token_offsets)
        return batches.to_lists(
            pa.record_batch(fields).to_struct_array(), doc_piece_offsets
        )

    fields = (
        "piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    chunk_udf = batches.make_batched_text_udf(
        chunk_batch, f"array<struct<{fields}>>", SLICE_BYTES
    )
    return docs.select("doc_id", F.inline(chunk_udf(text_or_empty())))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, leaving no gaps.

    Only the piece counts per ``length`` are collected to the driver, which plans the packing
    patterns for the whole corpus at once. Pieces are then assigned to slots of their length in a
    pseudorandom order that is deterministic for the same input files. Duplicate rows get separate
    slots, other columns pass through, and empty input produces no rows. Raises ValueError if any
    length is null or outside the range 1 to ``capacity``.
    """
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    )
    sort_key = F.xxhash64(F.monotonically_increasing_id()).alias("turn")
    keyed_pieces = materialize(
        pieces.select(
            F.struct("*").alias("row"), valid_length.alias("length"), sort_key
        )
    )
    counts = dict(keyed_pieces.groupBy("length").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}."
        )

    slots = create_local_table(
        pieces.sparkSession,
        list(_generate_slots(plan_sequences(counts, capacity))),
        _SLOT_SCHEMA,
    )
    ranked_pieces = _rank_by_length(
        keyed_pieces, salts=1 + isqrt(max(counts.values(), default=0))
    )
    assigned_pieces = ranked_pieces.join(F.broadcast(slots), "length").filter(
        "since <= rank AND rank < until"
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.expr("first_sequence + (rank - since) DIV uses"))
        .withField("offset", F.expr("first_offset + (rank - since) % uses * length"))
    )
    return assigned_pieces.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and piece start ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.flatten(pieces["ids"]).alias("ids"), pieces["offset"].alias("offsets")
    )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position for each piece length in each packing pattern."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, pieces_per_sequence in pattern.lengths.items():
            start_rank = next_rank.get(length, 0)
            next_rank[length] = start_rank + pieces_per_sequence * pattern.times
            yield length, start_rank, next_rank[
                length
            ], pieces_per_sequence, sequence_id, offset
            offset += pieces_per_sequence * length
        sequence_id += pattern.times


def _rank_by_length(pieces: DataFrame, salts: int) -> DataFrame:
    """Assign zero-based ranks within each length, using salting to handle skewed lengths."""
    salted = pieces.withColumn("salt", F.pmod("turn", F.lit(salts)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    group_offsets = (
        salted.groupBy("length", "salt").count().withColumn("earlier", preceding_count)
    )
    rank_in_group = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("turn")) - 1
    )
    return salted.join(group_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("earlier") + rank_in_group
    )
