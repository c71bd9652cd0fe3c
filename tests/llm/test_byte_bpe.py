"""Tests for the backtracking byte-level BPE codec: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starblend.llm import byte_bpe, queries
from starblend.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_bytes,
    load_codec,
    read_ranks,
    recent_characters,
)
from starblend.llm.queries import BYTE_RANKS, resolve_tokenizer_path
from tests.llm.corpus import read_rows, edge_case_text_strategy
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_tuples

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@cache
def codec_and_library(name):
    content = Path(resolve_tokenizer_path(name)).read_bytes()
    return load_codec(
        content, SPLIT_PATTERN, recent_characters()
    ), make_tiktoken_encoder(read_ranks(content.splitlines()))


def assert_codec_matches_reference(codec, reference_encoder, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_encoder(text or "") for text in texts]
    assert codec.decode(ids).to_pylist() == [(text or "").encode() for text in texts]


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.none() | edge_case_text_strategy, max_size=3))
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    assert_codec_matches_reference(*codec_and_library(name), texts)


def test_pretokenization_matches_tiktoken_across_unicode_versions():
    characters = [
        *recent_characters()[::40],
        *map(chr, range(0, 0xD800, 7)),
        *map(chr, range(0xE000, 0x110000, 499)),
    ]
    assert_codec_matches_reference(
        *codec_and_library(BYTE_RANKS),
        [f"a{char}'s  {char}1{char}" for char in characters],
    )


def test_random_vocabularies_match_tiktoken_with_small_cache(monkeypatch):
    """Random vocabularies cover ties, tokens ranked below their parts, and tokens unreachable by any merge."""
    monkeypatch.setattr(byte_bpe, "MEMO_ENTRIES", 20)
    rng = random.Random(0)
    candidates = [
        bytes(combo) for size in range(2, 6) for combo in product(b"ab", repeat=size)
    ]
    for _ in range(120):
        ranks = SINGLE_BYTE_RANKS | {
            token: 300 + i
            for i, token in enumerate(rng.sample(candidates, rng.randint(1, 50)))
        }
        texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(40)]
        assert_codec_matches_reference(
            BytePairCodec(ranks), make_tiktoken_encoder(ranks), texts
        )


@pytest.mark.parametrize("unit", ["a", "=", " ", "international", "漢"])
def test_lookup_count_scales_linearly_with_pretoken_length(monkeypatch, unit):
    codec, reference_encoder = codec_and_library(BYTE_RANKS)
    compatibility_cache = codec._compatible
    lookup_counts = []

    class CountingCache:
        def __getitem__(self, pair):
            lookup_counts[-1] += 1
            return compatibility_cache[pair]

    monkeypatch.setattr(codec, "_compatible", CountingCache())
    for repeats in (1_001, 10_001):
        lookup_counts.append(0)
        assert_codec_matches_reference(codec, reference_encoder, [unit * repeats])
    assert lookup_counts[1] < 12 * lookup_counts[0]


def test_document_digests_match_reference(spark, corpus_dir):
    reference_encoder = codec_and_library(BYTE_RANKS)[1]
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = reference_encoder(text or "")
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    actual = queries.byte_pair_digests(spark, corpus_dir)
    assert get_physical_plan(actual).count("MapInArrow") == 1
    assert_same_rows(actual, expected)


def test_decode_returns_partial_utf8_bytes_and_null_for_unknown_ids(spark):
    first_byte_id = codec_and_library(BYTE_RANKS)[1]("漢")[0]
    ids_df = make_df(
        spark,
        [([first_byte_id],), ([],), (None,), ([1, None],), ([-1],), ([50_256],)],
        "ids array<int>",
    )
    decoded = collect_tuples(
        ids_df.select(decode_bytes("ids", resolve_tokenizer_path(BYTE_RANKS)))
    )
    assert decoded == [(b"\xe6",), (b"",), *[(None,)] * 4]


def test_rejects_vocabulary_with_missing_byte_ranks():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})
