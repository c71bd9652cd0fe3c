"""Tests that very long texts, even without spaces, are processed in bounded chunks with identical results."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from starblend.llm.pieces import load_model
from starblend.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from starblend.llm.texts import BLOCK_BYTES, blocks, shingle_runs
from starblend.llm.token_counts import count_tokens_chunked
from starblend.llm.tokenizing import Encoder, load_vocabulary

FRAGMENTS = {
    "spaced": ["the", "Ing", " ", "\n", "é"],
    "listed": ["the", "Ing", ",", "7"],
    "ideographs": [*"漢字文本数据", "，", "。"],
}


@pytest.fixture(params=FRAGMENTS)
def text(request):
    random_text = "".join(
        random.Random(0).choices(FRAGMENTS[request.param], k=2 * BLOCK_BYTES)
    )
    return random_text.encode()[: 5 * BLOCK_BYTES // 2].decode(errors="ignore")


def test_blocks_are_bounded_and_lossless(text):
    text_blocks = list(blocks(pa.array([None, text, "after"])))
    assert len(text_blocks) == 3 and [
        i for row_indices, _ in text_blocks for i in row_indices
    ] == [0, 1, 1, 1, 2]
    assert (
        "".join(chunk.decode() for _, chunks in text_blocks for chunk in chunks)
        == f"{text}after"
    )


def test_shingle_runs_cover_each_shingle_once(text):
    def make_shingles(words):
        return list(zip(words, words[1:], words[2:]))

    utf8 = f"a b {text} c d".encode()
    actual = [
        shingle
        for run in shingle_runs(utf8, 3, bytes.lower)
        for shingle in make_shingles(run)
    ]
    assert actual == make_shingles(utf8.lower().split())


def test_chunked_piece_ids_match_full_text_encoding(text):
    path = resolve_tokenizer_path(PIECE_MODEL)
    ids = load_model(Path(path).read_bytes()).encode(
        pa.array([text]), np.zeros(1, np.uint64), 0.0
    )
    assert ids.to_pylist() == [SentencePieceProcessor(model_file=path).encode(text)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_chunked_token_ids_match_full_text_encoding(text, name):
    vocabulary = load_vocabulary(Path(resolve_tokenizer_path(name)).read_text("utf-8"))
    expected = vocabulary.tokenizer.encode(text).ids
    assert (
        np.frombuffer(
            *Encoder(vocabulary).packed_ids(pa.array([text])), np.uint16
        ).tolist()
        == expected
    )
    assert count_tokens_chunked(vocabulary, text, 16_384, 128)[0] == len(expected)
