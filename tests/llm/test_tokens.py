"""Test token counts and token files against the tokenizers library's full-text encoding."""

import json
import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starblend.llm import queries, token_counts
from starblend.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from starblend.llm.storage import PendingFile, commit_files
from starblend.llm.texts import cut_before
from starblend.llm.token_counts import (
    count_tokens,
    split_sections,
    count_tokens_chunked,
)
from starblend.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from starblend.llm.tokenizing import SAFE_SPLIT_PATTERN, Encoder, load_vocabulary
from tests.llm.corpus import (
    FRAGMENTS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_rows,
    edge_case_text_strategy,
)
from tests.support import (
    assert_same_rows,
    make_df,
    capture_write_row_counts,
    collect_tuples,
)

hypothesis_settings = settings(
    max_examples=250, deadline=None, derandomize=True, database=None
)
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def vocabulary(name):
    return load_vocabulary(Path(resolve_tokenizer_path(name)).read_text("utf-8"))


def get_reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@parametrize_tokenizers
@hypothesis_settings
@given(texts=st.lists(st.none() | edge_case_text_strategy, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    assert vocabulary(name).restartable
    packed = Encoder(vocabulary(name)).packed_ids(pa.array(texts, pa.string()))
    assert [np.frombuffer(ids, np.uint16).tolist() for ids in packed] == [
        get_reference_token_ids(name, text) for text in texts
    ]


@parametrize_tokenizers
def test_plain_character_encoding_matches_reference(name):
    chars = "".join(map(chr, vocabulary(name).spelling))
    text = " ".join([chars, chars[::-1], *chars])
    (packed,) = Encoder(vocabulary(name)).packed_ids(pa.array([text]))
    assert np.frombuffer(packed, np.uint16).tolist() == get_reference_token_ids(
        name, text
    )


@parametrize_tokenizers
@hypothesis_settings
@given(
    text=edge_case_text_strategy, chunk=st.integers(5, 60), overlap=st.integers(1, 4)
)
def test_chunked_count_matches_full_text_count(name, text, chunk, overlap):
    assert count_tokens_chunked(vocabulary(name), text * 4, chunk, overlap)[0] == len(
        get_reference_token_ids(name, text * 4)
    )


def test_overlap_widens_only_when_spanned_by_a_word(spark):
    texts = [prose(1, 2_000), f"{prose(1, 100)} {'ab' * 3_000} {prose(2, 400)}"]
    counts_df = count_tokens(
        make_documents_df(spark, texts),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        chunk_chars=1_000,
    )
    plain_row, long_word_row = sorted(counts_df.collect())
    assert [plain_row.n_tokens, long_word_row.n_tokens] == [
        len(get_reference_token_ids(BYTE_TOKENIZER, text)) for text in texts
    ]
    assert (
        plain_row.n_chunks > 10
        and plain_row.n_widenings == 0 < long_word_row.n_widenings
    )


@parametrize_tokenizers
@hypothesis_settings
@given(text=edge_case_text_strategy, size=st.integers(1, 20))
def test_splitting_at_safe_boundaries_preserves_encoding(name, text, size):
    parts = cut_before(text.encode(), SAFE_SPLIT_PATTERN, size)
    assert [
        token
        for part in parts
        for token in get_reference_token_ids(name, part.decode())
    ] == get_reference_token_ids(name, text)


@parametrize_tokenizers
def test_large_batch_encoding_is_unaffected_by_adjacent_texts_or_special_tokens(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*FRAGMENTS, "\n\n", "<|endoftext|>"], k=rng.randrange(9)))
        for _ in range(12_000)
    ]
    expected = [get_reference_token_ids(name, text) for text in texts]
    packed = Encoder(vocabulary(name)).packed_ids(pa.array(texts))
    assert [np.frombuffer(ids, np.uint16).tolist() for ids in packed] == expected
    encoded_parts = (
        [
            get_reference_token_ids(name, part.decode())
            for part in cut_before(text.encode(), SAFE_SPLIT_PATTERN, 1)
        ]
        for text in texts
    )
    assert [sum(parts, []) for parts in encoded_parts] == expected


def test_counts_with_blank_lines_before_end_of_text_match_reference_at_all_sizes(spark):
    ending = "The end.\n\n<|endoftext|>"
    texts = ["Hello world.\n\n"] * 40 + [
        ending * repeats for repeats in (1, 700, 720, 4_000)
    ]
    counts_df = count_tokens(
        make_documents_df(spark, texts).coalesce(1),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        section_chars=20_000,
    )
    assert [row.n_tokens for row in sorted(counts_df.collect())] == [4] * 40 + [
        5,
        3_500,
        3_600,
        20_000,
    ]


@parametrize_tokenizers
@hypothesis_settings
@given(text=edge_case_text_strategy, size=st.integers(1, 90), overlap=st.integers(1, 9))
def test_verified_section_counts_sum_to_full_text_count(name, text, size, overlap):
    sections = split_sections(vocabulary(name), text * 3, size, overlap)
    counts = [
        count_tokens_chunked(vocabulary(name), section, 30, overlap, boundary)[0]
        for section, boundary in sections
    ]
    assert None in counts or sum(counts) == len(get_reference_token_ids(name, text * 3))


def test_document_with_invalid_boundary_is_resplit_with_wider_overlap(
    spark, monkeypatch
):
    def split_with_invalid_initial_boundaries(shared, section_chars, overlap, batches):
        from starblend.llm.token_counts import _cut_texts

        for batch in _cut_texts(shared, section_chars, overlap, batches):
            (row,) = batch.to_pylist()
            shift = 2 if overlap == 128 and row["doc_id"] == 0 else 0
            yield pa.RecordBatch.from_pylist(
                [row | {"seam": row["seam"] and row["seam"] + shift}], batch.schema
            )

    monkeypatch.setattr(
        token_counts, "_cut_texts", split_with_invalid_initial_boundaries
    )
    texts = [prose(i, 1_000) for i in range(2)]
    with capture_write_row_counts() as writes:
        counts_df = count_tokens(
            make_documents_df(spark, texts),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            section_chars=1_000,
        )
    initial_row_count, retry_row_count = (
        sum(row_counts) for label, row_counts in writes if label == "section-counts"
    )
    assert 0 < retry_row_count < initial_row_count
    assert [row.n_tokens for row in sorted(counts_df.collect())] == [
        len(get_reference_token_ids(BYTE_TOKENIZER, text)) for text in texts
    ]


def test_large_documents_are_counted_in_sections_without_merging_duplicate_rows(spark):
    large_text = prose(3, 6_000)
    rows = [
        (1, large_text),
        (1, large_text),
        (None, large_text),
        (1, "short"),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string").withColumn(
        "row", lit(0)
    )
    with capture_write_row_counts() as writes:
        counts_df = count_tokens(
            docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), 60, 16, section_chars=100
        )
    assert sum(dict(writes)["section-counts"]) > 3 * len(large_text) / 120
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(get_reference_token_ids(BYTE_TOKENIZER, text)),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(counts_df.drop("n_chunks", "n_widenings"), expected)


def test_falls_back_to_full_text_when_tokenizer_splits_cannot_be_verified(
    spark, tmp_path
):
    config = json.loads(library(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    text = prose(1, 500).replace(" ", ",")
    path.write_text(json.dumps(config))
    counts_df = count_tokens(
        make_documents_df(spark, [text]), str(path), chunk_chars=200, section_chars=400
    )
    assert collect_tuples(counts_df.select("n_tokens", "n_chunks")) == [
        (len(Tokenizer.from_file(str(path)).encode(text)), 1)
    ]


def test_document_token_counts_match_reference(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected_sizes = [
        (
            doc_id,
            len((text or "").encode()),
            len(get_reference_token_ids(BYTE_TOKENIZER, text)),
        )
        for doc_id, text in rows
    ]
    counts_df = queries.document_token_counts(spark, corpus_dir).drop(
        "n_chunks", "n_widenings"
    )
    assert_same_rows(counts_df, [(*row, row[2] > 1024) for row in expected_sizes])


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert count_tokens(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER)
    ).first().n_tokens == len(get_reference_token_ids(BYTE_TOKENIZER, "a�b"))


def test_values_encode_to_one_to_four_bytes_plus_control_bytes():
    control, data = encode_values(np.array([255, 256, 65_536, 2**32 - 1, 7]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes().hex(" ") == "ff 00 01 00 00 01 ff ff ff ff 07 00 00 00"


@hypothesis_settings
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_encode_decode_round_trip(values):
    assert (
        decode_values(*encode_values(np.array(values, np.uint32)))[
            : len(values)
        ].tolist()
        == values
    )


def test_token_files_contain_all_documents_in_id_order(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, [*get_reference_token_ids(WORD_TOKENIZER, text), 1])
        for doc_id, text in rows
    ]
    actual = sorted(
        queries.token_file_digests(spark, corpus_dir).collect(),
        key=lambda row: row.start,
    )
    digests = [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in expected
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], digests
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]
    assert actual == sorted(
        actual, key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )


@pytest.fixture
def written(spark, tmp_path, no_coalescing):
    texts = [prose(i, 30) for i in range(200)]
    output_dir = tmp_path / "my tokens"
    write_token_files(
        make_documents_df(spark, texts),
        resolve_tokenizer_path(WORD_TOKENIZER),
        str(output_dir),
        end_id=9,
        file_bytes=1,
    )
    return output_dir, [
        [*get_reference_token_ids(WORD_TOKENIZER, text), 9] for text in texts
    ]


def test_token_ids_are_ranked_by_frequency_and_read_back_from_multiple_files(
    spark, written
):
    output_dir, expected = written
    counts = Counter(token for ids in expected for token in ids)
    ranked_ids = json.loads((output_dir / "ranks.json").read_text())["ids"]
    assert ranked_ids == sorted(range(49_408), key=lambda token: -counts[token])
    file_sizes = [path.stat().st_size for path in output_dir.glob("*.svb")]
    assert len(file_sizes) > 4 and sum(file_sizes) < 1.6 * counts.total()
    (output_dir / "tokens-left-by-a-lost-task.svb").write_bytes(b"not in the manifest")
    offsets = accumulate(map(len, expected), initial=0)
    assert_same_rows(
        read_token_files(spark, str(output_dir)),
        list(zip(range(200), offsets, map(len, expected), expected)),
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []),
            resolve_tokenizer_path(WORD_TOKENIZER),
            str(output_dir),
            end_id=9,
        )


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-3], lambda data: b"", lambda data: data[:-1] + b"\xee"],
)
def test_reading_corrupt_file_raises(spark, written, damage):
    path = next(written[0].glob("*.svb"))
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, str(written[0])).collect()


def test_only_committed_task_attempt_is_published(spark, tmp_path):
    for content in (b"lost", b"committed"):
        with PendingFile(tmp_path.as_uri(), "part", ".bin") as file:
            file.write(content)
    assert not list(tmp_path.glob("*.bin"))
    for _ in range(2):
        commit_files(
            make_df(spark, [(file.name,)] * 2, "file string"), tmp_path.as_uri()
        )
    assert [path.read_bytes() for path in tmp_path.glob("*.bin")] == [b"committed"]
