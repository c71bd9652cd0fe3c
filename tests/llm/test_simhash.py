"""Tests for SimHash connected components, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starblend.llm import queries
from starblend.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    simhash_components,
)
from tests.llm.corpus import read_rows
from tests.support import assert_same_rows, make_df, collect_tuples


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return {
        (b, a)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def test_components_and_deduplicated_rows_match_brute_force(spark, corpus_dir):
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    fingerprints = [fingerprint for _, fingerprint in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    min_doc_ids = {
        component: min(
            (
                doc_id
                for doc_id, fingerprint in rows
                if fingerprint in component and doc_id is not None
            ),
            default=None,
        )
        for component in set(components.values())
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_ids[components[fingerprint]])
        for doc_id, fingerprint in rows
    ]
    assert_same_rows(queries.near_duplicate_components(spark, corpus_dir), expected)
    docs = queries.read_table(spark, corpus_dir, "documents")
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and deduplicated_df.exceptAll(docs).isEmpty()
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in min_doc_ids.values()]
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_ball_hashing_components_match_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(12):
        current_bits = rng.getrandbits(64)
        for _ in range(12):
            current_bits ^= sum(
                1 << bit
                for bit in rng.sample(
                    [*range(8), *range(56, 64)], rng.randint(1, distance + 2)
                )
            )
            fingerprints.add(current_bits - 2**63)
    edges = collect_tuples(
        find_fingerprint_edges(
            make_df(spark, [(value,) for value in fingerprints], "fingerprint long"),
            distance,
        )
    )
    expected = find_pairs_within_distance(fingerprints, distance)
    assert len(set(edges)) == len(edges) and set(edges) <= expected
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_heavily_duplicated_text_does_not_skew_partitions(
    spark, no_broadcasts, no_coalescing
):
    docs = spark.range(1, 15_001).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'the same text', md5(string(id))) AS text"
    )
    result_pdf = (
        simhash_components(docs)
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    assert (
        result_pdf.component_id == result_pdf.doc_id.where(result_pdf.doc_id % 3 > 0, 3)
    ).all() and len(result_pdf) == 15_000
    assert result_pdf.task.value_counts().max() < 1.5 * 15_000 / 8
