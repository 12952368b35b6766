"""Remove duplicate passages from a corpus using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Identical windows must go to the same shard:

1. Each window selects an *anchor* (a minimizer): a shorter substring determined only by the
   window's content. Adjacent windows usually share an anchor, and together form a *segment*.
2. Segments whose anchor is selected nowhere else have no repeated windows and are filtered out.
3. The remaining segments are deduplicated. One copy of each is read, weighted by its number of
   copies, and partitioned into shards by anchor.
4. In a shard's suffix array, identical windows are adjacent and share a long common prefix.

A hot anchor with many distinct segments, such as one in a common line, would skew its shard. Its
segments are processed recursively with longer anchors, up to the full window.

Windows of ``min_words`` words follow the same steps, using words instead of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.llm import batches
from emberquake.llm.arrays import bind_once, drop_nested_spans
from emberquake.llm.corpus import (
    document_key,
    join_documents,
    materialize,
    text_or_empty,
)
from emberquake.llm.suffix_array import permuted_lcp, suffix_array
from emberquake.operators.joins import repartition_for_fan_out, lookup_join
from emberquake.sources.folders import scratch_folder

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_BLOCK_BYTES = 1 << 20
_PERIODIC_WINDOWS = 1024
_REFINEMENT = 7
_SEPARATOR = 0xFF
_WORD_BYTES = ~batches.make_byte_mask(b" \t\n\v\f\r")

_SEGMENT_TYPE = pa.struct(
    {
        "start": "int32",
        "size": "int32",
        "anchor": "int64",
        "choices": "int32",
        "digest": "binary",
    }
)


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for partitioning windows across suffix arrays. They never affect the result.

    ``anchor_bytes`` (at least 8) is the initial anchor length, ``shard_bytes`` the mean shard size,
    and ``max_variants`` the maximum number of distinct segments an anchor may send to its shard.
    Word-level anchors are ``anchor_bytes // 8`` words long.
    """

    anchor_bytes: int = 64
    shard_bytes: int = 1 << 19
    max_variants: int = 512


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    sharding: ShardingConfig = ShardingConfig(),
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same text and may overlap, but
    never cross a text boundary. All occurrences are removed, including the first. If ``min_words``
    is set, the runs that :func:`find_repeated_word_runs` finds in the input are also removed,
    regardless of their byte length. Added columns:

    - ``removed``: the maximal removed runs, as ``start`` and exclusive ``end`` byte offsets.
    - ``kept_bytes``: the remaining bytes, concatenated.
    - ``kept_text``: the remaining text, excluding characters split by a run boundary.

    Null text is treated as empty, and text shorter than both thresholds is unchanged. Ids are
    ignored, so duplicate rows match each other. See the package documentation for how other columns
    and empty tables are handled. Segments with the same 128-bit digest are assumed to be identical.
    """
    if min(min_bytes, sharding.anchor_bytes) < 8:
        raise ValueError("Passages and anchors must be at least 8 bytes long.")
    data = text_or_empty().cast("binary")
    runs = _materialize_repeated_runs(docs, min_bytes, sharding, in_words=False)
    if min_words is not None:
        joined_runs = runs.join(
            find_repeated_word_runs(docs, min_words, sharding), "key", "full"
        )
        runs = joined_runs.select(
            "key", _union_runs("removed", "word_runs").alias("removed")
        )

    docs_with_runs = join_documents(docs, runs, "left")
    docs_with_runs = docs_with_runs.withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return docs_with_runs.withColumns(
        {
            "kept_bytes": bind_once(
                data, lambda text_bytes: _remove_runs(text_bytes, False)
            ).cast("binary"),
            "kept_text": bind_once(
                data, lambda text_bytes: _remove_runs(text_bytes, True)
            ),
        }
    )


def find_repeated_word_runs(
    docs: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Find every sequence of ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared byte for byte. Returns one row per text with
    repeated passages: its document ``key`` and ``word_runs``, the maximal runs covered by those
    passages from first word to last, as ``start`` and exclusive ``end`` byte offsets.
    """
    if min(min_words, sharding.anchor_bytes) < 8:
        raise ValueError("Passages must be at least 8 words long, and anchors 8 bytes.")
    return _materialize_repeated_runs(docs, min_words, sharding, in_words=True).toDF(
        "key", "word_runs"
    )


def _materialize_repeated_runs(
    docs: DataFrame, window: int, sharding: ShardingConfig, in_words: bool
) -> DataFrame:
    data = text_or_empty().cast("binary")
    texts = docs.select(
        document_key().alias("key"), data.alias("data"), F.lit(1).alias("weight")
    )
    anchor_length = min(
        sharding.anchor_bytes // 8 if in_words else sharding.anchor_bytes, window
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        return materialize(
            _find_repeated_runs(
                texts, window, anchor_length, in_words, sharding, scratch_dir
            )
        )


def _find_repeated_runs(
    texts: DataFrame,
    window: int,
    anchor_length: int,
    in_words: bool,
    sharding: ShardingConfig,
    scratch_dir: str,
) -> DataFrame:
    """Return the maximal byte runs covered by repeated windows as ``removed``, per text ``key``.

    A text's ``weight`` is 2 if it represents multiple copies of its ``data``, and 1 otherwise.
    """
    segments = materialize(
        _build_segments(texts, window, anchor_length, in_words), scratch_dir
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("choices") * F.col("weight")).alias("n")
    )
    repeated_anchors = anchor_counts.filter(F.col("n") > 1).select("anchor")
    candidates = materialize(
        lookup_join(segments, repeated_anchors, ["anchor"], "left_semi"), scratch_dir
    )
    read_plan = materialize(
        _plan_segment_reads(candidates, sharding.max_variants), scratch_dir
    )
    distinct_segments = materialize(_read_segments(texts, read_plan), scratch_dir)

    slack = window - anchor_length
    is_skewed = F.col("crowded") & F.lit(slack > 0)
    matches = _search_shards(
        distinct_segments.filter(~is_skewed), window, in_words, sharding.shard_bytes
    )
    skewed_segments = distinct_segments.filter(is_skewed).select(
        F.col("digest").alias("key"), "data", "weight"
    )
    if not skewed_segments.isEmpty():
        next_anchor_length = window - slack // _REFINEMENT
        runs = _find_repeated_runs(
            skewed_segments, window, next_anchor_length, in_words, sharding, scratch_dir
        )
        matches = matches.union(runs.select("key", F.inline("removed")))

    start, end = (F.col("start") + F.col(name) for name in ("since", "until"))
    spans = F.sort_array(
        F.collect_set(F.struct(start.alias("start"), end.alias("end")))
    )
    matches_by_text = candidates.join(
        materialize(matches, scratch_dir), "digest"
    ).groupBy("key")
    return matches_by_text.agg(bind_once(spans, _merge_spans).alias("removed"))


def _build_segments(
    texts: DataFrame, window: int, anchor_length: int, in_words: bool
) -> DataFrame:
    """Return each segment's position, anchor and digest, without its bytes."""
    segment_text = _segment_by_words if in_words else _segment_by_bytes

    def segment_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in batches.slice_by_bytes(batch["data"], _BLOCK_BYTES):
                data = batch["data"][row_slice].to_pylist()
                segments_per_text = [
                    list(segment_text(text, window, anchor_length)) for text in data
                ]
                segment_lists = pa.array(segments_per_text, pa.list_(_SEGMENT_TYPE))
                parent_rows = (
                    batch[row_slice]
                    .drop_columns("data")
                    .take(segment_lists.value_parent_indices())
                )
                yield parent_rows.append_column("segment", segment_lists.flatten())

    fields = "start int, size int, anchor long, choices int, digest binary"
    schema = (
        f"{texts.drop('data').schema.toNullable().toDDL()}, segment struct<{fields}>"
    )
    return texts.mapInArrow(segment_batches, schema).select(
        "key", "weight", "segment.*"
    )


def _segment_by_bytes(text: bytes, window: int, anchor_bytes: int) -> Iterator[tuple]:
    """Yield segments of byte windows that share an anchor.

    Each window selects the anchor whose first eight bytes hash lowest, taking the leftmost on ties.
    """
    for block_start in range(0, len(text) - window + 1, _BLOCK_BYTES):
        block = text[block_start : block_start + _BLOCK_BYTES + window - 1]
        hashes = (
            batches.sliding_uint64(np.frombuffer(block, np.uint8))[:-anchor_bytes]
            * _HASH_MULTIPLIER
        )
        for start, end, anchor_hash, anchor_count in _choose_anchors(
            block, hashes, window, anchor_bytes
        ):
            digest = xxhash.xxh3_128_digest(block[start:end])
            yield block_start + start, end - start, anchor_hash, anchor_count, digest


def _segment_by_words(text: bytes, window: int, anchor_words: int) -> Iterator[tuple]:
    """Yield segments of word windows that share an anchor.

    Each window selects the anchor whose first and last words have the lowest combined hash.
    """
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    if len(word_hashes) < window:
        return
    in_word = _WORD_BYTES.take(np.frombuffer(b" " + text + b" ", np.uint8))
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
    hashes = (
        word_hashes[: len(word_hashes) - anchor_words + 1] * _HASH_MULTIPLIER
        + word_hashes[anchor_words - 1 :]
    ) * _HASH_MULTIPLIER
    for start_word, end_word, anchor_hash, anchor_count in _choose_anchors(
        word_hashes, hashes, window, anchor_words
    ):
        start = word_bounds.item(2 * start_word)
        end = word_bounds.item(2 * end_word - 1)
        yield start, end - start, anchor_hash, anchor_count, xxhash.xxh3_128_digest(
            text[start:end]
        )


def _choose_anchors(
    symbols: bytes | np.ndarray, hashes: np.ndarray, window: int, anchor_length: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each segment's start and end in symbols, anchor hash and number of anchor positions."""
    n_candidates = window - anchor_length + 1
    rolling_min, width = (
        hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64),
        1,
    )
    while step := min(width, n_candidates - width):
        rolling_min, width = (
            np.minimum(rolling_min[:-step], rolling_min[step:]),
            width + step,
        )
    run_starts = np.flatnonzero(batches.run_start_mask(rolling_min))
    anchors = [
        symbols[offset : offset + anchor_length]
        for offset in (rolling_min[run_starts] & _LOW_32_BITS_MASK).tolist()
    ]
    anchor_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, anchors), np.uint64).view(
        np.int64
    )

    # Periodic text selects the same anchor at many successive positions; these share a segment.
    is_segment_start = batches.run_start_mask(anchor_hashes) | batches.run_start_mask(
        run_starts // _PERIODIC_WINDOWS
    )
    bounds = [*np.flatnonzero(is_segment_start).tolist(), len(run_starts)]
    starts = [*run_starts.tolist(), len(rolling_min)]
    anchor_hashes = anchor_hashes.tolist()
    for start_run, end_run in zip(bounds, bounds[1:]):
        yield starts[start_run], starts[end_run] + window - 1, anchor_hashes[
            start_run
        ], end_run - start_run


def _plan_segment_reads(candidates: DataFrame, max_variants: int) -> DataFrame:
    """List the distinct segments to read from each text, with their weights and skew flags."""
    distinct_segments = candidates.groupBy("anchor", "digest").agg(
        F.least(F.sum("weight"), F.lit(2)).cast("int").alias("weight"),
        F.min(F.struct("key", "start", "size")).alias("first"),
    )
    anchor_skew = distinct_segments.groupBy("anchor").agg(
        (F.count("*") > max_variants).alias("crowded")
    )
    read_request = F.struct(
        "first.start", "first.size", "anchor", "digest", "weight", "crowded"
    )
    segments_by_text = lookup_join(distinct_segments, anchor_skew, ["anchor"]).groupBy(
        "first.key"
    )
    return segments_by_text.agg(F.collect_list(read_request).alias("orders"))


def _read_segments(texts: DataFrame, read_plan: DataFrame) -> DataFrame:
    """Return one row per segment in ``read_plan``, with its bytes as ``data``."""

    def extract_segments(data: Column) -> Column:
        return F.transform(
            "orders",
            lambda segment: segment.withField(
                "data", data.substr(segment["start"] + 1, segment["size"])
            ),
        )

    source_texts = texts.select("key", "data").join(
        read_plan.hint("shuffle_hash"), "key"
    )
    return (
        source_texts.select(F.inline(bind_once(F.col("data"), extract_segments)))
        .drop("start")
        .distinct()
    )


def _search_shards(
    distinct_segments: DataFrame, window: int, in_words: bool, shard_bytes: int
) -> DataFrame:
    """Return the byte ranges [``since``, ``until``) of repeated windows, by segment ``digest``."""
    total_bytes = distinct_segments.agg(F.sum("size")).first()[0] or 0
    shard_id = F.pmod("anchor", F.lit(1 + total_bytes // shard_bytes)).alias("shard")
    shards = repartition_for_fan_out(
        distinct_segments.select(shard_id, "digest", "weight", "data"), ["shard"]
    ).groupBy("shard")
    search = _search_word_shard if in_words else _search_shard
    return shards.applyInArrow(
        lambda segments: search(segments, window), "digest binary, since int, until int"
    )


def _search_shard(segments: pa.Table, window: int) -> pa.Table:
    """Find repeated windows using a suffix array over the segments' bytes."""
    data, offsets = batches.to_buffers(segments["data"].combine_chunks())
    sizes = np.diff(offsets)
    data = np.insert(data, offsets[1:], _SEPARATOR)
    starts = offsets[:-1] + np.arange(len(sizes))
    run_starts, run_ends = _find_repeated_windows(
        data, starts, sizes, segments["weight"].to_numpy(), window
    )
    return _to_segment_offsets(segments, starts, run_starts, run_ends)


def _search_word_shard(segments: pa.Table, window: int) -> pa.Table:
    """Find repeated windows using a suffix array over dictionary-encoded words."""
    data, offsets = batches.to_buffers(segments["data"].combine_chunks())
    in_word = _WORD_BYTES[data]
    is_boundary = batches.run_start_mask(in_word)
    is_boundary[offsets[:-1]] = True
    words = batches.split_at_boundaries(data, offsets, is_boundary, in_word)
    word_starts = np.flatnonzero(is_boundary & in_word)
    word_ends = word_starts + pc.binary_length(words.distinct).to_numpy()[words.codes]
    sizes = np.diff(words.offsets)
    weights = segments["weight"].to_numpy()
    run_starts, run_ends = _find_repeated_windows(
        words.codes, words.offsets[:-1], sizes, weights, window
    )
    return _to_segment_offsets(
        segments, offsets[:-1], word_starts[run_starts], word_ends[run_ends - 1]
    )


def _find_repeated_windows(
    symbols: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    weights: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of runs of repeated windows.

    Suffixes are grouped by their first ``window`` symbols. A window is repeated if its group has a
    total weight of at least 2, counting only windows that fit entirely within a segment.
    """
    window_counts = sizes - window + 1
    window_weights = np.zeros(len(symbols), np.int32)
    window_weights[batches.concat_ranges(starts, window_counts)] = weights.repeat(
        window_counts
    )

    suffix_order = suffix_array(symbols)
    group_ids = np.cumsum(permuted_lcp(symbols, suffix_order)[suffix_order] < window)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_order] = (
        np.bincount(group_ids, window_weights[suffix_order])[group_ids] > 1
    )

    run_bounds = np.flatnonzero(
        np.diff(is_repeated & (window_weights > 0), prepend=False)
    )
    return run_bounds[::2], run_bounds[1::2] + (window - 1)


def _to_segment_offsets(
    segments: pa.Table,
    segment_starts: np.ndarray,
    run_starts: np.ndarray,
    run_ends: np.ndarray,
) -> pa.Table:
    """Convert runs from shard-relative to segment-relative byte offsets."""
    segment_indices = segment_starts.searchsorted(run_starts, "right") - 1
    run_starts, run_ends = (
        (offsets - segment_starts[segment_indices]).astype(np.int32)
        for offsets in (run_starts, run_ends)
    )
    return pa.table(
        {
            "digest": segments["digest"].take(segment_indices),
            "since": run_starts,
            "until": run_ends,
        }
    )


def _union_runs(*run_columns: str) -> Column:
    """Merge several array columns of runs into maximal runs, treating null as empty."""
    spans = F.flatten(F.array_compact(F.array(*run_columns)))
    outer_spans = drop_nested_spans(
        F.transform(spans, lambda span: span.withField("rank", F.lit(0)))
    )
    return bind_once(
        F.transform(outer_spans, lambda span: span.dropFields("rank")), _merge_spans
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Spans must be sorted and not nested, so only consecutive spans need to be compared.
    """
    first_spans = F.filter(
        spans, lambda s, i: (i == 0) | (s["start"] > F.get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda s, i: (i == F.size(spans) - 1)
        | (s["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_runs(data: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes outside the ``removed`` runs into a string."""
    runs = F.col("removed")

    def align_boundary(offset: Column, direction: int) -> Column:
        if not whole_characters:
            return offset
        candidate_offsets = F.sequence(offset, offset + 3 * direction)
        continuation_byte_range = F.lit(b"\x80"), F.lit(b"\xbf")
        return F.get(
            F.filter(
                candidate_offsets,
                lambda i: ~data.substr(i + 1, F.lit(1)).between(
                    *continuation_byte_range
                ),
            ),
            0,
        )

    starts = F.transform(
        F.array_prepend(runs["end"], 0), lambda offset: align_boundary(offset, 1)
    )
    ends = F.transform(
        F.array_append(runs["start"], F.length(data)),
        lambda offset: align_boundary(offset, -1),
    )
    substrings = F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(substrings, "")
