"""Test SimHash clustering against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from emberquake.llm.pivots import find_near_duplicate_edges
from emberquake.llm.queries import simhash_components
from emberquake.llm.simhash import drop_near_duplicates
from emberquake.operators.components import component_roots
from emberquake.sources.tables import create_local_table
from tests.llm import samples
from tests.support import assert_same_rows, collect_sorted_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reachable_sets(fingerprints, max_distance):
    """Yield the indices in each fingerprint's connected component, linked by Hamming distance."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    for reachable in adjacency:
        while ((expanded := adjacency[reachable].any(axis=0)) != reachable).any():
            reachable = expanded
        yield np.flatnonzero(reachable)


def test_components_match_brute_force(spark, corpus):
    docs = samples.read_documents(corpus)
    fingerprints = [reference_simhash(text) for _, text in docs]
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min({docs[i][0] for i in component} - {None}, default=None),
        )
        for (doc_id, _), fingerprint, component in zip(
            docs, fingerprints, reachable_sets(fingerprints, 3)
        )
    ]
    assert_same_rows(collect_sorted_rows(simhash_components(spark, corpus)), expected)


@pytest.mark.parametrize(
    "max_distance, max_cell", [(3, 2048), (3, 40), (0, 40), (6, 2048)]
)
def test_edges_preserve_connectivity_in_chains_and_dense_clusters(
    spark, max_distance, max_cell
):
    rng = random.Random(max_cell)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(200)]
    values += [flip_bits(value, rng.randint(2, 7)) for value in values]
    values += [flip_bits(values[0], rng.randint(3, 5)) for _ in range(400)]
    for _ in range(40):
        values.append(flip_bits(values[-1], 3))
    values = sorted({value - 2**63 for value in values})

    fingerprints_df = create_local_table(
        spark, [(value,) for value in values], "fingerprint long"
    )
    components = zip(values, reachable_sets(values, max_distance))
    expected = [
        (value, values[members[0]])
        for value, members in components
        if value != values[members[0]]
    ]
    assert (
        collect_sorted_rows(
            component_roots(
                find_near_duplicate_edges(fingerprints_df, max_distance, max_cell)
            )
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = samples.random_prose(9, 3000)
    rows = [
        *samples.EDGE_CASE_DOCUMENTS,
        (21, long_text + " one more"),
        (20, long_text.upper().lower()),
    ]
    docs = samples.with_clashing_columns(
        samples.make_documents(spark, rows), "leader", "repeated"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    samples.assert_passed_through(deduplicated)
    ids = [doc_id for doc_id, in collect_sorted_rows(deduplicated.select("doc_id"))]
    assert ids == [None, -7, 1, 1, 5, 7, 8, 9, 10, 11, 20]
