"""End-to-end tests for the CLI commands."""

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from starblend.llm.cli import main
from starblend.llm.queries import (
    BYTE_TOKENIZER,
    nearest_neighbors,
    resolve_tokenizer_path,
)
from starblend.llm.token_files import read_token_files
from tests.llm.corpus import read_rows
from tests.support import assert_same_rows


def test_token_files_match_token_count_report(spark, tiny_dir, tmp_path):
    options = [
        "--tokenizer",
        resolve_tokenizer_path(BYTE_TOKENIZER),
        "--end-id",
        "50256",
    ]
    main(["tokens", f"{tiny_dir}/documents.parquet", f"{tmp_path}/tokens", *options])
    main(["report", tiny_dir, f"{tmp_path}/counts", "--name", "token-counts"])
    expected = spark.read.parquet(f"{tmp_path}/counts").selectExpr(
        "doc_id", "n_tokens + 1"
    )
    assert_same_rows(
        read_token_files(spark, f"{tmp_path}/tokens").select("doc_id", "n_tokens"),
        expected,
    )


def test_extract_returns_archived_pages_matching_filter(spark, tiny_dir, tmp_path):
    main(["archive", f"{tiny_dir}/pages.parquet", f"{tmp_path}/warc"])
    main(
        [
            "extract",
            f"{tmp_path}/warc",
            f"{tmp_path}/secure",
            "--where",
            "url LIKE 'https:%'",
        ]
    )
    pages = read_rows(tiny_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/secure"),
        [page for page in pages if page[1].startswith("https:")],
    )


def test_shards_command_does_not_overwrite_existing_output(spark, tiny_dir, tmp_path):
    command = [
        "shards",
        f"{tiny_dir}/documents.parquet",
        f"{tmp_path}/shards",
        "--count",
        "4",
    ]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").count(),
        [(n, 50) for n in range(4)],
    )


def test_saved_index_matches_fresh_index_and_is_not_overwritten(
    spark, sample_dir, tmp_path
):
    embeddings_path = f"{sample_dir}/embeddings.parquet"
    spark.read.parquet(embeddings_path).filter("vec_id % 20 = 0").write.parquet(
        f"{tmp_path}/queries"
    )
    main(["index", embeddings_path, f"{tmp_path}/index"])
    with pytest.raises(FileExistsError):
        main(["index", embeddings_path, f"{tmp_path}/index"])
    main(
        [
            "search",
            f"{tmp_path}/queries",
            f"{tmp_path}/found",
            "--index",
            f"{tmp_path}/index",
        ]
    )
    expected = nearest_neighbors(spark, sample_dir).drop("measured_recall")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/found"), expected)


def test_pipeline_retains_most_sample_documents(spark, tiny_dir, tmp_path):
    corpus_pipeline.main([tiny_dir, f"{tmp_path}/ids"])
    assert 140 < spark.read.parquet(f"{tmp_path}/ids").filter("lossless").count() < 190
