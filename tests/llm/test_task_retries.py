"""Tests that WARC archives and token files stay consistent when tasks fail mid-write and are retried."""

import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from starblend.llm import token_files
from starblend.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from starblend.llm.warc import read_records, write_warc
from starblend.session import build_session

N_PAGES = 4_000


@pytest.fixture(scope="module")
def own_process():
    """Provide a separate process, since the shared Spark session does not retry tasks."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield pool


def build_session_with_retries():
    settings = {
        "spark.master": "local[2,2]",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    return build_session(settings={**settings, "spark.sql.shuffle.partitions": "2"})


def make_fail_once_passthrough(folder):
    def passthrough(batches):
        for batch_index, batch in enumerate(batches):
            if TaskContext.get().attemptNumber() == 0 and batch_index == 20:
                os.makedirs(f"{folder}-died", exist_ok=True)
                raise RuntimeError("this task fails on purpose")
            yield batch

    return passthrough


def archive_with_dying_tasks(folder):
    columns = (
        "id AS page_id",
        "'http://example.org/' AS url",
        "repeat(md5(string(id)), 500) AS html",
    )
    pages = build_session_with_retries().range(0, N_PAGES, 1, 2).selectExpr(*columns)
    index = write_warc(
        pages.mapInArrow(make_fail_once_passthrough(folder), pages.schema),
        folder,
        file_bytes=20_000,
    )
    page_ids = sorted(
        row.page_id for row in read_records(index, folder).select("page_id").collect()
    )
    return page_ids, {row.file for row in index.collect()}


def tokenize_with_dying_tasks(folder):
    spark = build_session_with_retries()
    fail_once = make_fail_once_passthrough(folder)

    def write_with_failure(*args):
        from starblend.llm.token_files import _write_partition

        return _write_partition(*args[:-1], fail_once(args[-1]))

    docs = spark.range(N_PAGES).selectExpr("id AS doc_id", "'one two' AS text")
    with patch.object(token_files, "_write_partition", write_with_failure):
        token_files.write_token_files(
            docs,
            resolve_tokenizer_path(WORD_TOKENIZER),
            folder,
            end_id=1,
            file_bytes=2_000,
        )
    return sorted(
        map(
            tuple,
            token_files.read_token_files(spark, folder)
            .select("doc_id", "start")
            .collect(),
        )
    )


def test_documents_are_written_exactly_once_after_task_retry(own_process, tmp_path):
    doc_offsets = own_process.submit(
        tokenize_with_dying_tasks, f"{tmp_path}/tokens"
    ).result()
    assert list(tmp_path.glob("tokens/.*.pending")) and doc_offsets == [
        (n, 3 * n) for n in range(N_PAGES)
    ]


def test_pages_are_archived_exactly_once_after_task_retry(own_process, tmp_path):
    page_ids, indexed_files = own_process.submit(
        archive_with_dying_tasks, f"{tmp_path}/warc"
    ).result()
    assert (tmp_path / "warc-died").exists() and page_ids == list(range(N_PAGES))
    assert {path.name for path in tmp_path.glob("warc/*.warc.gz")} == indexed_files
