"""Byte-level BPE encoding by longest match with backtracking (van Antwerpen and Neubeck, 2024), and decoding.

Two adjacent tokens are *compatible* if running BPE on their bytes alone yields the same two tokens. A token sequence is
a valid BPE encoding if and only if every adjacent pair is compatible, so the encoder performs no merges. Scanning left
to right, it picks the longest matching token that is compatible with the previous one. If there is none, it pops the
last token and tries the next shorter match. Only one compatible sequence ends at any position, so each position is
visited at most once and encoding takes linear time.

A single Aho-Corasick scan finds the longest match at every position. The automaton requires strings, so bytes are
decoded as Latin-1. It reports matches by end position, so both the tokens and the input are reversed.
"""

import base64
import sys
from array import array
from collections.abc import Callable, Hashable, Iterable
from functools import cache, lru_cache, partial
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starblend.llm.documents import clean_text
from starblend.llm.texts import BLOCK_BYTES, from_code_points, lengths_to_offsets
from starblend.llm.workers import Batches, map_batches, map_column

# Standard pre-tokenization: contractions, letter, digit or symbol runs with an optional leading space, and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Per-process entry limit for the token-pair and piece caches, and the maximum cached piece length: about 120 MB total.
MEMO_ENTRIES = 600_000
MAX_CACHED_PIECE_LENGTH = 32

_NO_TOKEN = -1


class _BoundedCache(dict):
    """Memoization cache that evicts all entries when it reaches its size limit."""

    def __init__(
        self,
        compute: Callable,
        should_cache: Callable[[Hashable], bool] = lambda key: True,
    ):
        super().__init__()
        self._compute = compute
        self._worth_keeping = should_cache

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if self._worth_keeping(key):
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value


@cache
def recent_characters() -> str:
    """Return the letters and digits newer than tiktoken's Unicode tables, which it splits as unknown symbols."""
    letter_or_digit = r"[\p{L}\p{N}]"
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    alnum_chars = "".join(regex.findall(letter_or_digit, from_code_points(code_points)))
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "letters",
        pat_str=letter_or_digit,
        mergeable_ranks=single_bytes,
        special_tokens={},
    )
    return "".join(
        sorted(
            set(alnum_chars).difference(
                bytes(matcher.encode_ordinary(alnum_chars)).decode()
            )
        )
    )


class BytePairCodec:
    """BPE codec matching tiktoken without special tokens. A token's ID is its rank, and every byte must have a rank.

    Characters in `unknown` are masked as U+FFFD when matching the split pattern.
    """

    def __init__(
        self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, unknown: str = ""
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError("every byte needs a rank, and no two tokens may share one")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)
        self._size = max(ranks.values()) + 1
        self._tokens, self._shorter, self._automaton = (
            [""] * self._size,
            [_NO_TOKEN] * self._size,
            ahocorasick.Automaton(),
        )
        for token, rank in self._ranks.items():
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._tokens[rank] = token
            self._shorter[rank] = next(
                (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
                _NO_TOKEN,
            )
            self._automaton.add_word(token[::-1], rank)
        self._automaton.make_automaton()
        self._lengths = list(map(len, self._tokens))
        self._unknown = frozenset(unknown)
        self._masking = dict.fromkeys(map(ord, unknown), "\ufffd")
        self._bytes = pa.array(
            [token.encode("latin-1") or None for token in self._tokens],
            pa.large_binary(),
        )
        self._histories, self._compatible = _BoundedCache(
            self._merge_history
        ), _BoundedCache(self._are_compatible)
        self._pieces = _BoundedCache(
            self._encode_piece, lambda piece: len(piece) <= MAX_CACHED_PIECE_LENGTH
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs, treating null as empty."""
        packed = [self._packed_ids(text or "") for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(ids) for ids in packed]) // 4
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if the list is null or contains an unknown ID."""
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        tokens = self._bytes.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self._size))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens, mask=ids.is_null())
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )

    def _packed_ids(self, text: str) -> bytes:
        all_chars_known = text.isascii() or self._unknown.isdisjoint(text)
        if all_chars_known and len(text) <= BLOCK_BYTES:
            return b"".join(
                map(
                    self._pieces.__getitem__,
                    self._pattern.findall(text, concurrent=False),
                )
            )
        packed = bytearray()
        for match in self._pattern.finditer(
            text if all_chars_known else text.translate(self._masking)
        ):
            packed += self._pieces[text[match.start() : match.end()]]
        return packed

    def _encode_piece(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        # A piece in the vocabulary is emitted as a single token, even if BPE merges would not produce it.
        token_id = self._ranks.get(latin1_piece)
        return array(
            "i", self._backtrack(latin1_piece) if token_id is None else [token_id]
        ).tobytes()

    def _backtrack(self, latin1_piece: str) -> list[int]:
        next_prefix = self._shorter
        lengths = self._lengths
        compatible = self._compatible
        vocab_size = self._size
        # Longest token starting at each position, indexed by bytes remaining after it. The longest is reported first.
        longest_matches = []
        for end, token in self._automaton.iter(latin1_piece[::-1]):
            if end == len(longest_matches):
                longest_matches.append(token)
        tokens = []
        remaining = len(longest_matches) - 1
        token = longest_matches[-1]
        while True:
            if not tokens or compatible[tokens[-1] * vocab_size + token]:
                tokens.append(token)
                remaining -= lengths[token]
                if remaining < 0:
                    return tokens
                token = longest_matches[remaining]
            else:
                while (token := next_prefix[token]) == _NO_TOKEN:
                    token = tokens.pop()
                    remaining += lengths[token]

    def _merge_history(self, token: int) -> list[tuple[str, str, float]]:
        """Return the first part, last part and next merge rank at each step of merging a token's bytes.

        Return an empty list if BPE merges cannot produce the token.
        """
        parts, states = list(self._tokens[token]), []
        while True:
            pair_ranks = (
                self._ranks.get(left + right, inf)
                for left, right in zip(parts, parts[1:])
            )
            rank, idx = min(
                ((rank, idx) for idx, rank in enumerate(pair_ranks)), default=(inf, 0)
            )
            states.append((parts[0], parts[-1], rank))
            if rank == inf:
                return states if len(parts) == 1 else []
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def _are_compatible(self, pair_key: int) -> bool:
        """Replay both tokens' merges by rank, leftmost first on ties, and check that no merge crosses the boundary."""
        left = self._histories[pair_key // self._size]
        right = self._histories[pair_key % self._size]
        if not left or not right:
            return False
        left_idx = right_idx = 0
        while True:
            (_, last, left_rank), (first, _, right_rank) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_rank = self._ranks.get(last + first, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_idx += 1
            elif left_rank < inf:
                left_idx += 1
            else:
                return True


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. Each line contains a base64-encoded token and its rank."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in filter(None, map(bytes.split, lines))
    }


@lru_cache(maxsize=2)
def load_codec(
    rank_file: bytes, pattern: str = SPLIT_PATTERN, unknown: str = ""
) -> BytePairCodec:
    """Build a codec from the contents of a rank file, cached per process."""
    return BytePairCodec(read_ranks(rank_file.splitlines()), pattern, unknown)


def _broadcast_ranks(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def _encode_rows(
    shared: Broadcast, pattern: str, unknown: str, with_decoded: bool, batches: Batches
) -> Batches:
    for batch in batches:
        codec = load_codec(shared.value, pattern, unknown)
        encoded = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
        )
        yield (
            encoded.append_column("decoded", codec.decode(encoded["ids"]))
            if with_decoded
            else encoded
        )


def encode_bytes(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full text, returning `doc_id`, `ids` and, if `with_decoded` is set, the `decoded` bytes.

    Each match of `pattern`, which must have no capturing groups, is encoded independently. Special tokens are treated
    as ordinary text, and merges of equal rank apply leftmost first. Null or empty texts have no IDs, duplicate rows are
    preserved, and empty input produces empty output. Time and memory are linear in the length of a text or word.
    No shuffle is required.
    """
    shared = _broadcast_ranks(docs.sparkSession, ranks_path)
    encode = partial(_encode_rows, shared, pattern, recent_characters(), with_decoded)
    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return map_batches(
        docs.select(col("doc_id").cast("long"), clean_text().alias("text")),
        encode,
        schema,
    )


def decode_bytes(ids: Column | str, ranks_path: str) -> Column:
    """Decode token IDs to bytes, which may not be valid UTF-8. Return null for a null array or an unknown ID."""
    shared = _broadcast_ranks(SparkSession.active(), ranks_path)
    return map_column(
        ids, lambda id_lists: load_codec(shared.value).decode(id_lists), "binary"
    )
