"""Compute exact token counts, encoding large documents in overlapping chunks and splicing the results.

The `tokenizers` library needs about 100 times a text's size in memory, so long texts are encoded in chunks. A chunk
that starts or ends mid-word has incorrect tokens at that edge. Adjacent chunks are therefore spliced at a provably
stable position in their overlap:

* It is a pre-token boundary of the left chunk, far enough from that chunk's end that the pre-tokenizer's lookahead
  never reaches it. The left chunk is correct from its own splice onward, so this is a boundary of the full text.
* It is a pre-token boundary of the right chunk. The pre-tokenizer has no lookbehind, so from here on that chunk is
  split and encoded the same way as the full text.
* Both chunks have the same ids and offsets from there to the left chunk's last reliable boundary.

If no such position exists, for example inside a very long word, the overlap is doubled until one is found.

A multi-megabyte document would cause a straggler task, so it is distributed across tasks in overlapping sections.
Candidate section boundaries (`seam`) are found by splicing two small chunks in the same way. Those chunks lack the
preceding context, so the sections verify the boundaries by induction: the first starts at a true boundary, and each
section that does so verifies the boundary at its end. If verification fails, the document is split again with twice
the overlap.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from starblend.llm.documents import clean_text
from starblend.llm.tokenizing import (
    Encoder,
    Vocabulary,
    load_vocabulary,
    broadcast_tokenizer,
)
from starblend.llm.workers import Batches, map_batches
from starblend.operators.joins import union_tables
from starblend.session import shuffle_partitions
from starblend.sources.scratch import materialize

_ROW_COLUMNS = ("row", "doc_id", "n_bytes")
_COUNT_COLUMNS = ("n_tokens", "n_chunks", "n_widenings")


class _Chunk:
    """The encoding of `text[start:end]`, with character positions relative to the full text."""

    def __init__(self, vocabulary: Vocabulary, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        self._encoding = vocabulary.tokenizer.encode(
            text[start:end], add_special_tokens=False
        )
        self.ids = self._encoding.ids

    def position(self, token_index: int) -> int:
        return self.start + self._encoding.token_to_chars(token_index)[0]

    def boundaries(self, low: int, high: int) -> dict[int, int]:
        """Map each pre-token start position in `[low, high)` to its token index, excluding the chunk's first token."""
        first, end = (
            bisect_left(range(len(self.ids)), bound, key=self.position)
            for bound in (low, high)
        )
        token_to_word = self._encoding.token_to_word
        return {
            self.position(i): i
            for i in range(max(first, 1), end)
            if token_to_word(i) != token_to_word(i - 1)
        }

    def tokens(self, start: int, count: int) -> list[tuple[int, int]]:
        return [
            (self.ids[i], self.position(i))
            for i in range(start, min(start + count, len(self.ids)))
        ]


def _find_splice(
    left: _Chunk, right: _Chunk, valid_from: int, lookahead: int
) -> tuple[int, int] | None:
    """Return each chunk's token index at their first shared stable boundary, or None if there isn't one."""
    overlap = max(right.start, valid_from), left.end - lookahead
    left_boundaries = left.boundaries(*overlap)
    right_boundaries = right.boundaries(*overlap)
    last_token = max(left_boundaries.values(), default=0)
    for position in sorted(left_boundaries.keys() & right_boundaries.keys()):
        count = last_token - left_boundaries[position]
        if count and left.tokens(left_boundaries[position], count) == right.tokens(
            right_boundaries[position], count
        ):
            return left_boundaries[position], right_boundaries[position]
    return None


def count_tokens_chunked(
    vocabulary: Vocabulary,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
    seam: int | None = None,
) -> tuple[int | None, int, int]:
    """Return a text's token count, chunk count and the number of times an overlap had to be widened.

    If `seam` is given, count only the tokens before that position. The token count is None if that position cannot
    be verified as a boundary.
    """
    left = _Chunk(vocabulary, text, 0, chunk_chars)
    first_token = 0
    valid_from = 0
    n_tokens = 0
    n_chunks = 1
    n_widenings = 0
    overlap = overlap_chars
    required_end = (
        len(text) if seam is None else min(seam + vocabulary.lookahead + 1, len(text))
    )
    while left.end < required_end:
        right = _Chunk(vocabulary, text, left.end - overlap, left.end + chunk_chars)
        if splice := _find_splice(left, right, valid_from, vocabulary.lookahead):
            n_tokens = n_tokens + splice[0] - first_token
            n_chunks = n_chunks + 1
            left = right
            first_token = splice[1]
            valid_from = right.position(splice[1])
            overlap = overlap_chars
        else:
            left = _Chunk(vocabulary, text, left.start, left.end + overlap)
            overlap = 2 * overlap
            n_widenings = n_widenings + 1
    end = (
        len(left.ids)
        if seam is None
        else left.boundaries(seam, left.end - vocabulary.lookahead).get(seam)
    )
    return None if end is None else n_tokens + end - first_token, n_chunks, n_widenings


def _find_split_boundary(
    vocabulary: Vocabulary, text: str, position: int, overlap: int
) -> int | None:
    """Find the first boundary at or after `position` shared by two chunks with different start offsets."""
    while position + overlap < len(text):
        left = _Chunk(vocabulary, text, max(position - overlap, 0), position + overlap)
        right = _Chunk(vocabulary, text, position, position + 2 * overlap)
        if splice := _find_splice(left, right, position, vocabulary.lookahead):
            return right.position(splice[1])
        overlap *= 2
    return None


def split_sections(
    vocabulary: Vocabulary, text: str, section_chars: int, overlap: int
) -> Iterator[tuple[str, int | None]]:
    """Yield overlapping sections, each with the relative offset where the next one starts (None for the last)."""
    start = 0
    while seam := _find_split_boundary(
        vocabulary, text, start + section_chars, overlap
    ):
        yield text[start : seam + vocabulary.lookahead + overlap], seam - start
        start = seam
    yield text[start:], None


def _count_short_texts(
    shared: Broadcast, splicing: tuple[int, int], section_chars: int, batches: Batches
) -> Batches:
    """Count tokens per text. Splittable texts over `section_chars` are passed through in `text` to be counted later."""
    vocabulary = load_vocabulary(shared.value)
    encoder = Encoder(vocabulary)
    for batch in batches:
        texts = batch["text"]
        counts = np.zeros((3, len(batch)), np.int64)
        splittable_chars = pc.utf8_length(texts).to_numpy() * vocabulary.restartable
        is_large = splittable_chars > section_chars
        is_short = (splittable_chars <= splicing[0]) & ~is_large
        packed = encoder.packed_ids(texts.filter(is_short))
        counts[0, is_short], counts[1, is_short] = [
            len(ids) // vocabulary.id_type.itemsize for ids in packed
        ], 1
        for row in np.flatnonzero(~is_short & ~is_large):
            counts[:, row] = count_tokens_chunked(
                vocabulary, texts[row].as_py(), *splicing
            )
        large_texts = texts.take(pa.array(np.arange(len(batch)), mask=~is_large))
        yield _with_counts(batch.drop_columns("text"), counts).append_column(
            "text", large_texts
        )


def _cut_texts(
    shared: Broadcast, section_chars: int, overlap: int, batches: Batches
) -> Batches:
    for batch in batches:
        for row, text in enumerate(batch["text"]):
            metadata = batch.drop_columns("text").slice(row, 1)
            for section, seam in split_sections(
                load_vocabulary(shared.value), text.as_py(), section_chars, overlap
            ):
                yield metadata.append_column("text", [section]).append_column(
                    "seam", pa.array([seam], pa.int64())
                )


def _count_sections(
    shared: Broadcast, splicing: tuple[int, int], batches: Batches
) -> Batches:
    for batch in batches:
        vocabulary, sections = load_vocabulary(shared.value), zip(
            batch["text"].to_pylist(), batch["seam"].to_pylist()
        )
        counts = zip(
            *(
                count_tokens_chunked(vocabulary, section, *splicing, seam)
                for section, seam in sections
            )
        )
        yield _with_counts(
            batch.select(_ROW_COLUMNS),
            [pa.array(column, pa.int64()) for column in counts],
        )


def _with_counts(
    metadata: pa.RecordBatch, counts: np.ndarray | list[pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(
        [*metadata.columns, *counts], names=[*metadata.column_names, *_COUNT_COLUMNS]
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
    section_chars: int = 1 << 20,
) -> DataFrame:
    """Count tokens per row, returning `doc_id`, `n_bytes`, `n_tokens` and the metrics `n_chunks` and `n_widenings`.

    Counts match encoding the full text with `tokenizers` without adding special tokens. Special token strings in the
    text count as one token each. Null texts are treated as empty, duplicate rows are preserved, and empty input gives
    empty output. A text is encoded without splicing or offsets if it fits in one chunk or the tokenizer is not
    restartable. A single unbroken word is never split and needs about 150 times its size in memory. Documents are
    read once, and only those longer than `section_chars` are shuffled.
    """
    if not 0 < overlap_chars < chunk_chars or section_chars < 1:
        raise ValueError(
            "the overlap must be positive and shorter than a chunk, and a section must not be empty"
        )
    spark = docs.sparkSession
    splicing = (chunk_chars, overlap_chars)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    schema = ", ".join(f"{name} long" for name in _ROW_COLUMNS + _COUNT_COLUMNS)
    texts = docs.select(col("doc_id").cast("long"), clean_text().alias("text"))
    # The row id distinguishes duplicate rows. It stays stable because large texts are materialized with it.
    row_id = monotonically_increasing_id().alias("row")
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    count_fn = partial(_count_short_texts, tokenizer_bc, splicing, section_chars)
    doc_counts = map_batches(
        texts.select(row_id, "doc_id", n_bytes, "text"),
        count_fn,
        f"{schema}, text string",
    )
    doc_counts = materialize(doc_counts, "token-counts")
    results = [doc_counts.filter("n_chunks > 0").drop("text")]
    pending = doc_counts.filter("n_chunks = 0")
    while not pending.isEmpty():
        split_fn = partial(_cut_texts, tokenizer_bc, section_chars, overlap_chars)
        large_docs = pending.select(*_ROW_COLUMNS, "text")
        sections = map_batches(
            large_docs, split_fn, f"{large_docs.schema.toDDL()}, seam long"
        ).repartition(shuffle_partitions(spark))
        section_counts = materialize(
            map_batches(
                sections, partial(_count_sections, tokenizer_bc, splicing), schema
            ),
            "section-counts",
        )
        unverified = section_counts.filter(col("n_tokens").isNull()).select("row")
        verified = section_counts.join(unverified, "row", "left_anti")
        results.append(
            verified.groupBy(*_ROW_COLUMNS).agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )
        )
        pending = pending.join(unverified, "row", "left_semi")
        overlap_chars = 2 * overlap_chars
    return union_tables(*results).drop("row")
