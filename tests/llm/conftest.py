"""Fixtures for corpus data directories: one with edge-case rows and one with empty tables."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    return corpus.write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), corpus.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return corpus.write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
