"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov et al., ACL 2020), and decoding.

The encoder keeps a priority queue of candidate merges and pops the highest-scoring one first, breaking ties by
leftmost position. A candidate is dropped if a hash of the seed, document, position and piece falls below the dropout
rate. Segmentation therefore varies with the seed but is independent of partitioning, batching and retries. With zero
dropout, the ids match the SentencePiece library's.

A merge cannot span two characters that are never adjacent in a vocabulary piece. Each text therefore splits into
short runs with independent queues. The queues of a block are vectorized, each popping one candidate per step.
"""

import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from starblend.llm.documents import clean_text
from starblend.llm.texts import (
    BLOCK_BYTES,
    CHARACTER_START,
    ODD_MULTIPLIER,
    from_code_points,
    blocks,
    to_code_points,
    lengths_to_offsets,
    mix64,
)
from starblend.llm.workers import Batches, map_batches, map_column

SPACE_MARK = "▁"
# Runs are padded up to the nearest of these widths. Longer runs are processed individually with a heap.
RUN_WIDTHS = (4, 8, 12, 16, 32, 64)

_COLUMN_BITS = 6
_NO_CANDIDATE = 1 << 30
_NO_MERGE, _RUN_ENDS = -1, -2
_SEARCH_BYTES = 4096
_PROBE_TEXT = "  The  ﬁrst\tlookout's İ 1234 unbelievably naïve 漢字 \U0001faa8\n "


class PieceModel:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback and no text normalization."""

    def __init__(self, serialized: bytes):
        processor = SentencePieceProcessor(model_proto=serialized)
        vocab = [processor.id_to_piece(piece_id) for piece_id in range(len(processor))]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_to_id = {
            piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(vocab)
            if not any(check(piece_id) for check in special_checks)
        }
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if len(set(self._byte_ids)) < 256:
            raise ValueError("the model needs byte fallback to be lossless")
        self._unknown = len(vocab)
        self._gap = len(vocab) + 1
        self._index_merges(
            piece_to_id,
            np.array([processor.get_score(piece_id) for piece_id in range(len(vocab))]),
        )
        self._index_characters(piece_to_id)
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        id_to_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(vocab))],
            pa.large_binary(),
        )
        probe = _PROBE_TEXT + " ".join(
            piece
            for piece, piece_id in piece_to_id.items()
            if processor.get_score(piece_id) >= 0
        )
        if self.encode(pa.array([probe]), np.zeros(1, np.uint64), 0.0).to_pylist() != [
            processor.encode(probe)
        ]:
            raise ValueError(
                "the model must be plain BPE, without normalization rules or user-defined symbols"
            )

    def _index_merges(self, piece_to_id: dict[str, int], scores: np.ndarray) -> None:
        merge_rules = [
            (piece_to_id[piece[:split]], piece_to_id[piece[split:]], piece_id)
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        ]
        left, right, self._merged = np.array(merge_rules, np.int64).T
        ranks = np.unique(-scores, return_inverse=True)[1][self._merged]
        self._pairs = pd.Index(left << 32 | right)
        self._priority = np.append(ranks << _COLUMN_BITS, _NO_CANDIDATE).astype(
            np.int32
        )
        self._by_pair = {
            rule[:2]: (rank, rule[2]) for rule, rank in zip(merge_rules, ranks.tolist())
        }

    def _index_characters(self, piece_to_id: dict[str, int]) -> None:
        self._symbol = np.full(0x110000, self._unknown, np.int32)
        code_point_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._symbol[list(code_point_to_id)] = list(code_point_to_id.values())
        bigrams = {
            (ord(left), ord(right))
            for piece in piece_to_id
            for left, right in zip(piece, piece[1:])
        }
        left, right = self._symbol[np.array(list(bigrams))].T
        alphabet = np.union1d(left, right)
        self._letter = np.zeros(self._gap + 1, np.int32)
        self._letter[alphabet] = np.arange(1, len(alphabet) + 1)
        self._first_merge = np.full((len(alphabet) + 1,) * 2, _RUN_ENDS, np.int32)
        self._first_merge[self._letter[left], self._letter[right]] = self._merge_of(
            left, right
        )

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _cut_between_runs(self, text: bytes) -> Iterator[bytes]:
        start, search_offset = 0, BLOCK_BYTES
        while match := CHARACTER_START.search(text, search_offset):
            window = text[match.start() : match.start() + _SEARCH_BYTES].decode(
                errors="ignore"
            )
            char_ids = self._letter[self._symbol[list(map(ord, window))]]
            if len(
                run_ends := np.flatnonzero(
                    self._first_merge[char_ids[:-1], char_ids[1:]] == _RUN_ENDS
                )
            ):
                end = match.start() + len(window[: run_ends[0] + 1].encode())
                yield text[start:end]
                start, search_offset = end, end + BLOCK_BYTES
            else:
                search_offset += _SEARCH_BYTES
        yield text[start:]

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as piece ids, using its unsigned 64-bit key to seed dropout."""
        id_blocks = [np.empty(0, np.int32)]
        n_pieces = np.zeros(len(texts), int)
        n_read = np.zeros(len(texts), int)
        for rows, chunks in blocks(texts, self._cut_between_runs):
            prefixed = (
                b" " + chunk if chunk and not offset else chunk
                for chunk, offset in zip(chunks, n_read[rows])
            )
            code_points, offsets = to_code_points(prefixed, after=" ")
            symbols = self._symbol[code_points]
            lengths = np.diff(offsets)
            symbols[offsets[1:] - 1] = self._gap
            base_keys = np.repeat(
                keys[rows] + (n_read[rows] - offsets[:-1]).view(np.uint64), lengths
            )
            self._merge(
                symbols, base_keys + np.arange(len(base_keys), dtype=np.uint64), dropout
            )
            ids, counts = self._with_byte_fallback(symbols, code_points)
            id_blocks.append(ids)
            n_pieces[rows] += np.add.reduceat(counts, offsets[:-1])
            n_read[rows] += lengths - 1
        return pa.ListArray.from_arrays(
            lengths_to_offsets(n_pieces), np.concatenate(id_blocks)
        )

    def _merge(
        self, symbols: np.ndarray, position_keys: np.ndarray, dropout: float
    ) -> None:
        """Apply merges in place, storing each piece at its first character and marking the rest as gaps."""
        char_ids = self._letter[symbols]
        merges = np.append(
            self._first_merge[char_ids[:-1], char_ids[1:]], np.int32(_RUN_ENDS)
        )
        ends = np.flatnonzero(merges == _RUN_ENDS) + 1
        merges[ends - 1] = _NO_MERGE
        lengths = np.diff(ends, prepend=0)
        links = np.arange(-1, len(symbols) - 1), np.arange(1, len(symbols) + 1)
        for prev_width, width in zip((1, *RUN_WIDTHS), RUN_WIDTHS):
            runs = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            starts = ends[runs] - lengths[runs]
            offsets = np.arange(width, dtype=np.int32)[:, None]
            queues = (
                self._priority[merges[np.minimum(starts + offsets, ends[runs] - 1)]]
                | offsets
            )
            self._work_off(
                queues, starts, symbols, merges, links, position_keys, dropout
            )
        for end, length in zip(
            ends[lengths > RUN_WIDTHS[-1]], lengths[lengths > RUN_WIDTHS[-1]]
        ):
            self._work_off_long_run(
                symbols[end - length : end], int(position_keys[end - length]), dropout
            )

    def _work_off(
        self, queues, starts, symbols, merges, links, position_keys, dropout: float
    ) -> None:
        """Drain the merge queues. `queues` has one column per run and one row per candidate start offset."""
        prev_index, next_index = links

        def enqueue(runs: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            merges[left] = merge = self._merge_of(symbols[left], symbols[right])
            offsets = left - starts[runs]
            queues[offsets, runs] = self._priority[merge] | offsets

        while len(runs := np.flatnonzero((best := queues.min(axis=0)) < _NO_CANDIDATE)):
            offsets = best[runs] & (1 << _COLUMN_BITS) - 1
            queues[offsets, runs] = _NO_CANDIDATE
            left = starts[runs] + offsets
            piece_ids = self._merged[merges[left]]
            accepted = np.flatnonzero(
                ~skipped(position_keys[left], piece_ids.view(np.uint64), dropout)
            )
            runs, left, piece_ids = runs[accepted], left[accepted], piece_ids[accepted]
            right = next_index[left]
            successor = next_index[right]
            symbols[left], symbols[right] = piece_ids, self._gap
            next_index[left], prev_index[successor] = successor, left
            queues[right - starts[runs], runs] = _NO_CANDIDATE
            enqueue(runs, left, successor)
            non_initial = np.flatnonzero(offsets[accepted])
            enqueue(runs[non_initial], prev_index[left[non_initial]], left[non_initial])

    def _work_off_long_run(
        self, run: np.ndarray, start_key: int, dropout: float
    ) -> None:
        """Apply merges to one long run using a heap of (rank, start, end) entries packed into integers."""
        symbols = memoryview(run)
        heap = []
        size = len(run)
        prev_index = array("q", range(-1, size))
        next_index = array("q", range(1, size + 2))

        def enqueue(left: int) -> None:
            right = next_index[left]
            if (
                left >= 0
                and right < size
                and (merge := self._by_pair.get((symbols[left], symbols[right])))
            ):
                heapq.heappush(heap, merge[0] << 64 | left << 32 | next_index[right])

        for start in range(size - 1):
            enqueue(start)
        while heap:
            left, end = divmod(heapq.heappop(heap) % (1 << 64), 1 << 32)
            right = next_index[left]
            if symbols[left] == self._gap or next_index[right] != end:
                continue
            piece_id = self._by_pair[symbols[left], symbols[right]][1]
            if not skipped(start_key + left, piece_id, dropout):
                symbols[left], symbols[right] = piece_id, self._gap
                next_index[left], prev_index[end] = end, left
                enqueue(left)
                enqueue(prev_index[left])

    def _with_byte_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids, with out-of-vocabulary characters encoded as bytes, and the id count per character."""
        counts = (symbols != self._gap).astype(int)
        unknown = np.flatnonzero(symbols == self._unknown)
        counts[unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown], side="right"
        )
        ids = np.repeat(symbols, counts)
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(from_code_points(code_points[unknown]).encode(), np.uint8)
        ]
        return ids, counts

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, ignoring control ids, nulls and out-of-range ids."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
            ),
            flat_ids,
            None,
        )
        piece_bytes = self._surfaces.take(valid_ids).fill_null(b"")
        piece_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), piece_bytes
        )
        utf8_texts = pc.binary_join(
            piece_lists, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in utf8_texts],
            pa.string(),
        )


def skipped(position_key, piece_id, dropout: float):
    """Return whether dropout skips a merge. Accepts integers or arrays.

    `position_key` is the document's key plus the merge's character offset.
    """
    return mix64(position_key * ODD_MULTIPLIER + piece_id) >> 32 < int(
        dropout * (1 << 32)
    )


@lru_cache(maxsize=2)
def load_model(serialized: bytes) -> PieceModel:
    """Build a `PieceModel` from a serialized SentencePiece model, cached per process."""
    return PieceModel(serialized)


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    serialized = Path(model_path).read_bytes()
    load_model(serialized)
    return spark.sparkContext.broadcast(serialized)


def encode_pieces(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `piece_ids`, `n_pieces` and `lossless` (whether the text round-trips).

    Null or empty text yields no pieces. Dropout is keyed by `doc_id`, including null, so duplicate rows are encoded
    identically while copies under other ids are sampled independently. A literal U+2581, which SentencePiece would
    convert to a space, is encoded as bytes. Empty input returns an empty DataFrame. Very long texts are encoded in
    chunks, but a single unbroken word needs about 130 times its size in memory. No shuffle is required.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must lie in [0, 1], not {dropout}")
    model_broadcast = _broadcast_model(docs.sparkSession, model_path)

    def encode_batches(batches: Batches) -> Batches:
        model = load_model(model_broadcast.value)
        for batch in batches:
            ids = model.encode(
                batch["text"], batch["key"].to_numpy().view(np.uint64), dropout
            )
            lossless = pc.equal(model.decode(ids), batch["text"])
            columns = {
                "piece_ids": ids,
                "n_pieces": ids.value_lengths().cast(pa.int64()),
                "lossless": lossless,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    doc_id = col("doc_id").cast("long")
    keyed_df = docs.select(
        doc_id, clean_text().alias("text"), xxhash64(lit(seed), doc_id).alias("key")
    )
    return map_batches(
        keyed_df,
        encode_batches,
        "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean",
    )


def decode_pieces(piece_ids: Column, model_path: str) -> Column:
    """Decode arrays of piece ids to text. Null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    model_broadcast = _broadcast_model(SparkSession.active(), model_path)
    return map_column(
        piece_ids, lambda ids: load_model(model_broadcast.value).decode(ids), "string"
    )
