"""Group near-duplicate documents whose SimHash fingerprints are within a small Hamming distance.

Text is lowercased (A to Z only) and split on ASCII whitespace. Its shingles are all word n-grams,
including duplicates, joined by spaces; a text shorter than one n-gram is a single shingle. A
fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42).
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.llm import batches
from emberquake.llm.corpus import (
    document_key,
    join_documents,
    materialize,
    text_or_empty,
)
from emberquake.llm.pivots import find_near_duplicate_edges
from emberquake.operators.components import component_roots
from emberquake.operators.joins import lookup_join

_SEED = 42


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of non-null text as a long, or zero if it has no words."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return batches.make_batched_text_udf(fingerprint_batch, "long")(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated
    before the search, so exact duplicates add no search cost.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Rows with a
    null id are matched too, but ``component_id`` is null only if the component has no other id.
    Rows that share an id are each grouped by their own text, duplicate rows are preserved, and
    empty input returns no rows. Other input columns are dropped.
    """
    return _assign_representatives(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by the smallest text hash, then by the
    sort order of the rows serialized as JSON.
    """
    representatives = _assign_representatives(docs, shingle_words, max_distance).filter(
        "key = leader"
    )
    representative_keys = materialize(
        representatives.groupBy("key").agg((F.count("*") > 1).alias("repeated"))
    )
    unique_docs = join_documents(
        docs, representative_keys.filter("NOT repeated").select("key"), "left_semi"
    )
    duplicate_keys = representative_keys.filter("repeated").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    tied_docs = join_documents(docs, duplicate_keys, "left_semi")
    tied_docs = tied_docs.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    deduplicated = tied_docs.groupBy("key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the smallest key in its group."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint)
    )
    nulls_last_key = F.struct(F.isnull("key.doc_id").alias("no_id"), "key")
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("least")
        )
    )

    roots = component_roots(
        find_near_duplicate_edges(unique_fingerprints, max_distance)
    )
    members = unique_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(F.min("least")["key"].alias("leader"))
    representatives = materialize(
        lookup_join(members, groups, ["root"]).select("fingerprint", "leader")
    )
    return doc_fingerprints.join(representatives, "fingerprint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])
