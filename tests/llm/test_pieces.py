"""Tests for SentencePiece encoding with BPE-dropout, checked against the library and a reference encoder."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size
from sentencepiece import SentencePieceProcessor

from starblend.llm import queries
from starblend.llm.pieces import (
    SPACE_MARK,
    decode_pieces,
    encode_pieces,
    load_model,
    skipped,
)
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents_df,
    prose,
    read_rows,
    edge_case_text_strategy,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_tuples


@pytest.fixture(scope="module")
def model_path():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return load_model(Path(model_path).read_bytes())


def reference_bpe_encode(processor, text, key, dropout):
    """Encode by repeatedly applying the highest-scoring merge in the text that dropout has not skipped."""

    def get_piece_id(symbol):
        piece_id = processor.piece_to_id(symbol.replace(" ", SPACE_MARK))
        is_normal_piece = (
            piece_id > 258
            and processor.id_to_piece(piece_id).replace(SPACE_MARK, " ") == symbol
        )
        return piece_id if is_normal_piece else None

    symbols = list(enumerate(f" {text}" if text else ""))
    dropped_merges = set()
    while True:
        pairs = (
            (i, left[0], left[1], right[1])
            for i, (left, right) in enumerate(zip(symbols, symbols[1:]))
        )
        candidates = [
            pair
            for pair in pairs
            if get_piece_id(pair[2] + pair[3]) and pair[1:] not in dropped_merges
        ]
        if not candidates:
            break
        i, start, left, right = min(
            candidates,
            key=lambda pair: -processor.get_score(get_piece_id(pair[2] + pair[3])),
        )
        if skipped(key + start, get_piece_id(left + right), dropout):
            dropped_merges.add((start, left, right))
        else:
            symbols[i : i + 2] = [(start, left + right)]
    ids_per_symbol = (
        (
            [get_piece_id(symbol)]
            if get_piece_id(symbol)
            else [byte + 3 for byte in symbol.encode()]
        )
        for _, symbol in symbols
    )
    return [piece_id for piece_ids in ids_per_symbol for piece_id in piece_ids]


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        edge_case_text_strategy | st.text("thein=", min_size=70, max_size=150),
        max_size=3,
    ),
    st.integers(0, 2**64 - 1),
    st.sampled_from([0.0, 0.1, 0.5, 1.0]),
)
def test_encoding_matches_reference_and_round_trips(
    library, model, texts, key, dropout
):
    ids = model.encode(
        pa.array(texts, pa.string()), np.full(len(texts), key, np.uint64), dropout
    )
    assert ids.to_pylist() == [
        reference_bpe_encode(library, text, key, dropout) for text in texts
    ]
    assert (
        model.decode(ids).to_pylist()
        == [library.decode(piece_ids) for piece_ids in ids.to_pylist()]
        == texts
    )


def test_long_text_encoding_is_independent_of_chunking(model):
    start = LONG_TEXT.index(" ", len(LONG_TEXT) - 5_000) + 1
    full_ids, tail_ids = model.encode(
        pa.array([LONG_TEXT, LONG_TEXT[start:]]),
        np.array([7, 7 + start], np.uint64),
        0.3,
    )
    assert full_ids.as_py()[-len(tail_ids) :] == tail_ids.as_py()


def test_ids_match_sentencepiece_without_dropout(
    spark, corpus_dir, model_path, library
):
    encoded_df = encode_pieces(
        queries.read_table(spark, corpus_dir, "documents"), model_path, dropout=0
    )
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    assert_same_rows(
        encoded_df.select("doc_id", "piece_ids"),
        [(doc_id, library.encode(text or "")) for doc_id, text in rows],
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_every_document_round_trips(spark, corpus_dir, model_path):
    count_matches = col("n_pieces") == size("piece_ids")
    decoded = decode_pieces(col("piece_ids"), model_path)
    expected = [
        (doc_id, text or "", True, True)
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.dropout_pieces(spark, corpus_dir).select(
            "doc_id", decoded, "lossless", count_matches
        ),
        expected,
    )


def test_segmentations_vary_by_seed_and_id_but_not_by_partitioning(
    spark, model_path, library
):
    text = prose(1, 200)
    docs = make_documents_df(spark, [text] * 6)
    baseline, repartitioned, reseeded = (
        sorted(
            collect_tuples(
                encode_pieces(docs.repartition(n_partitions), model_path, seed=seed)
            )
        )
        for n_partitions, seed in ((1, 0), (4, 0), (1, 1))
    )
    assert (
        baseline == repartitioned
        and len({tuple(row[1]) for row in baseline + reseeded}) == 12
    )
    assert all(
        len(library.encode(text)) < row[2] < 1.3 * len(library.encode(text))
        for row in baseline
    )


def test_merge_skip_rate_matches_dropout():
    assert skipped(
        np.arange(100_000, dtype=np.uint64), 300, 0.1
    ).mean() == pytest.approx(0.1, abs=0.005)


def test_decode_handles_null_special_and_invalid_ids(spark, model_path, library):
    word_ids = library.encode("word")
    ids_df = make_df(
        spark,
        [(None,), ([],), ([1, *word_ids, None, -1, 10**6, 2],), ([3 + 0xFF],)],
        "ids array<int>",
    )
    assert collect_tuples(ids_df.select(decode_pieces(col("ids"), model_path))) == [
        ("",),
        ("",),
        ("word",),
        ("�",),
    ]
