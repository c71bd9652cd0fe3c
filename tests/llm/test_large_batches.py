"""Tests that one task processing several batch slices matches multiple tasks processing one slice each."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64

from starblend.llm.decontamination import find_contamination
from starblend.llm.language import identify_language, train_language_model
from starblend.llm.pieces import encode_pieces
from starblend.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from starblend.llm.token_counts import count_tokens
from starblend.llm.token_files import read_token_files, write_token_files
from starblend.llm.warc import read_records, write_warc
from starblend.llm.workers import SLICE_BYTES
from tests.support import assert_same_rows, session_setting, collect_tuples


def pieces(docs, benchmark, folder):
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL)).withColumn(
        "piece_ids", xxhash64("piece_ids")
    )


def counts(docs, benchmark, folder):
    return count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER))


def token_files(docs, benchmark, folder):
    write_token_files(docs, resolve_tokenizer_path(WORD_TOKENIZER), folder, end_id=1)
    return read_token_files(docs.sparkSession, folder).withColumn(
        "ids", xxhash64("ids")
    )


def languages(docs, benchmark, folder):
    return docs.select("doc_id", identify_language(train_language_model(docs))["score"])


def leaks(docs, benchmark, folder):
    return find_contamination(docs, benchmark)


def archives(docs, benchmark, folder):
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    return read_records(write_warc(pages, folder), folder).drop("payload")


@pytest.mark.parametrize(
    "operator", [pieces, counts, token_files, languages, leaks, archives]
)
def test_one_large_partition_matches_many_small_partitions(
    spark, large_dir, tmp_path, no_coalescing, operator
):
    docs = read_table(spark, large_dir, "documents").filter("doc_id < 4000")
    assert (
        2 * SLICE_BYTES
        < docs.agg(F.sum(octet_length("text"))).first()[0]
        < 4 * SLICE_BYTES
    )

    def run(n_partitions):
        with session_setting(spark, "spark.sql.shuffle.partitions", str(n_partitions)):
            benchmark = read_table(spark, large_dir, "benchmark")
            return collect_tuples(
                operator(
                    docs.repartition(n_partitions, "doc_id"),
                    benchmark,
                    f"{tmp_path}/{n_partitions}",
                )
            )

    assert_same_rows(run(1), run(8))
