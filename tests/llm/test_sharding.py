"""Tests that stratified shards have balanced sizes, contiguous slots and the corpus's source distribution."""

import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from starblend.llm import queries
from starblend.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import read_rows
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_setting,
    capture_write_plans,
    collect_tuples,
)


def assert_balanced_shards(assignments, n_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert len(slots_by_shard) == n_shards and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_every_document_gets_one_slot(spark, corpus_dir):
    with capture_write_plans() as plans:
        sharded_df = queries.document_shards(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*plans, get_physical_plan(sharded_df)])
    )
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(sharded_df.drop("shard", "slot", "source"), expected)
    assert_balanced_shards(collect_tuples(sharded_df.select("shard", "slot")), 40)


@pytest.fixture(scope="module")
def mixed(spark):
    source_expr = "CASE WHEN id < 6000 THEN 'web' WHEN id < 9000 THEN 'books' WHEN id < 9900 THEN 'code' END AS source"
    return spark.range(10_003).selectExpr("id AS doc_id", source_expr)


def test_shards_and_contiguous_windows_match_source_distribution(mixed):
    assignments = sorted(
        collect_tuples(
            assign_shards(mixed, 7).select("shard", "slot", "source", "doc_id")
        )
    )
    assert_balanced_shards([row[:2] for row in assignments], 7)
    totals = Counter(row[2] for row in assignments)
    shards = [[row for row in assignments if row[0] == shard] for shard in range(7)]
    for window in shards + [
        assignments[start : start + 100] for start in range(0, 9_900, 450)
    ]:
        counts = Counter(row[2] for row in window)
        assert all(
            abs(counts[source] - total * len(window) / len(assignments)) < 2.5
            for source, total in totals.items()
        )
    first_shard_web_ids = [row[3] for row in shards[0] if row[2] == "web"]
    assert min(first_shard_web_ids) < 100 and max(first_shard_web_ids) > 5_900


def test_assignments_match_reference_sort(mixed):
    hashes = collect_tuples(
        mixed.selectExpr(
            "xxhash64(0, doc_id)", "doc_id", "source", "xxhash64(0, source)"
        )
    )
    by_source, sort_keys = defaultdict(list), []
    for doc_hash, doc_id, source, phase in hashes:
        by_source[source, (phase % 2**64 >> 11) / 2**53].append(
            (doc_hash % 2**64, doc_id)
        )
    for (_, phase), source_docs in by_source.items():
        sort_keys += [
            ((rank + phase) / len(source_docs), doc_id)
            for rank, (_, doc_id) in enumerate(sorted(source_docs))
        ]
    shards = defaultdict(list)
    for position, (_, doc_id) in enumerate(sorted(sort_keys)):
        shards[position * 7 // len(sort_keys)].append(doc_id)
    expected = [
        (doc_id, shard, slot)
        for shard, doc_ids in shards.items()
        for slot, doc_id in enumerate(doc_ids)
    ]
    assert_same_rows(assign_shards(mixed, 7).drop("source"), expected)


def test_assignments_vary_by_seed_but_not_by_partitioning(spark, mixed):
    baseline = sorted(collect_tuples(assign_shards(mixed, 7)))
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert (
            sorted(collect_tuples(assign_shards(mixed.repartition(5), 7))) == baseline
        )
    assert sorted(collect_tuples(assign_shards(mixed, 7, seed=1))) != baseline


def test_single_row_sources_are_distributed_across_all_shards(spark):
    docs = spark.range(8_000).selectExpr(
        "id AS doc_id", "if(id < 800, id, -1) AS source"
    )
    counts = [
        count
        for _, count in collect_tuples(
            assign_shards(docs, 8).where("source >= 0").groupBy("shard").count()
        )
    ]
    assert len(counts) == 8 and max(counts) < 140


def test_written_shards_contain_all_rows_in_slot_order(spark, odd_corpus_dir, tmp_path):
    docs = queries.read_table(spark, odd_corpus_dir, "documents")
    output_dir = tmp_path / "shards"
    write_shards(docs.union(docs.where("doc_id = 7")), str(output_dir), 4)
    written_df = spark.read.parquet(str(output_dir))
    assert_same_rows(
        written_df.drop("shard", "slot"),
        docs.union(docs.where("doc_id = 7")).drop("shard"),
    )
    assert_balanced_shards(collect_tuples(written_df.select("shard", "slot")), 4)
    part_files = sorted(output_dir.glob("shard=2/*.parquet"))
    slots = [
        slot
        for part_file in part_files
        for slot in pq.read_table(part_file)["slot"].to_pylist()
    ]
    assert slots == list(range(len(slots)))
