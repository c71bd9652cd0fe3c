"""Encode texts with the `tokenizers` library, caching the token ids of each distinct word per task.

Common BPE pre-tokenizers never merge across certain byte pairs, such as a letter followed by a space or comma. A text
can be split into pieces at those boundaries, and its ids are the concatenated ids of the pieces. Pieces that are plain
words go directly to the tokenizer's model, at a quarter of the cost of the full pipeline. With any other tokenizer,
texts are encoded without splitting.
"""

import json
import os
import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starblend.llm.texts import blocks, cut_before, lengths_to_offsets

# Pieces are deduplicated within blocks of this size before the cache lookup.
LOOKUP_BYTES = 4 << 20
MAX_CACHE_BYTES = 96 << 20
# Python's memory overhead for a dict entry and its two bytes objects, excluding their contents.
ENTRY_OVERHEAD = 120

# Split pattern of word-level BPE vocabularies: contractions, letters, single digits and other visible characters.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
# Normalizers that need no context across a split boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Safe split points for very long texts: before a space or newline that follows a visible character or precedes a
# letter or digit, and before a comma or period that follows a Latin letter or an ideograph.
SAFE_SPLIT_PATTERN = re.compile(
    rb"(?<=[!-~])[ \n]|[ \n](?=[0-9A-Za-z\xc3-\xe0\xe4-\xf4])|(?<=[A-Za-z])[.,]|(?<=[\xe5-\xe9]..)(%s)"
    % "，|。".encode()
)
# Punctuation that ends a word, excluding characters commonly used in special tokens.
_DELIMITERS = '!"#$%&()*+,.:;=?@'
# An added token terminates the preceding text and bypasses pre-tokenization. It therefore must not start with a
# character matched by a split rule's lookahead, or contain a character that triggers a split.
_UNSPLIT_TOKEN = re.compile(rf"(?![0-9A-Za-z])(?=[!-~])[^\s{_DELIMITERS}]+")
_IS_DELIMITER = np.isin(np.arange(256), list(_DELIMITERS.encode()))
# Upper bound of the Latin, Greek and Cyrillic letters, which normalization never combines with the preceding letter.
_LAST_PLAIN_LETTER = 0x52F


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


@dataclass(frozen=True)
class Vocabulary:
    """A loaded tokenizer and its derived metadata.

    `restartable` is true if the tokenizer splits text in one left-to-right pass with no lookbehind and encodes each
    pre-token independently. In that case, `lookahead` is the maximum number of characters after a pre-token that can
    affect where it ends, and `spelling` maps each character of a `plain_word` to the form the model receives.
    """

    tokenizer: Tokenizer
    size: int
    restartable: bool
    lookahead: int
    spelling: dict[int, str]
    plain_word: re.Pattern

    @property
    def id_type(self) -> np.dtype:
        """The token id dtype: uint16 if every id fits, otherwise uint32."""
        return np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)


def _build_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the leading space and each letter that doesn't split a word to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    probes = {
        code: pre_tokenize(f"a{chr(code)}a")
        for code in range(_LAST_PLAIN_LETTER + 1)
        if chr(code).isalpha()
    }
    letter_map = {
        code: pre_tokens[0][1:-1]
        for code, pre_tokens in probes.items()
        if len(pre_tokens) == 1
    }
    return {ord(" "): pre_tokenize(" a")[0][:-1], **letter_map}


@lru_cache(maxsize=2)
def load_vocabulary(description: str) -> Vocabulary:
    """Load a tokenizer from its JSON string with truncation and padding disabled. Cached per process."""
    # Each Spark task has only one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(description)
    config = json.loads(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    first_step, *other_steps = _get_stage_steps(
        config.get("pre_tokenizer"), "pretokenizers"
    ) or [{}]
    added_tokens = config.get("added_tokens", [])
    restartable = (
        (
            first_step == _WORD_SPLIT
            or first_step.items() >= (_BYTE_LEVEL | {"use_regex": True}).items()
        )
        and all(step.items() >= _BYTE_LEVEL.items() for step in other_steps)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_stage_steps(config.get("normalizer"), "normalizers")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(_UNSPLIT_TOKEN.fullmatch(token["content"]) for token in added_tokens)
        and not config["model"].get("dropout")
    )
    # Post-processors only add special tokens, which aren't needed, or trim offsets, which must stay intact.
    tokenizer.post_processor = None
    lookahead = len("'ll") + max(
        (len(token["content"]) for token in added_tokens), default=0
    )
    char_map = _build_char_map(tokenizer) if restartable else {}
    letters = "".join(filter(str.isalpha, map(chr, char_map)))
    plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")
    return Vocabulary(
        tokenizer,
        max(tokenizer.get_vocab().values()) + 1,
        restartable,
        lookahead,
        char_map,
        plain_word,
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents so executors don't need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def _piece_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a piece in UTF-8 texts concatenated at `offsets`, plus the end position."""
    is_start = np.zeros(len(data) + 1, bool)
    is_newline = data == ord("\n")
    is_start[offsets] = True
    is_space = is_newline | (data == ord(" "))
    is_visible = (data >= ord("!")) & (data <= ord("~"))
    ends_letter = (data | 32 >= ord("a")) & (data | 32 <= ord("z"))
    # Exclude lead bytes C2, E1, E2 and E3, which can start non-ASCII whitespace.
    is_word_char = (
        ends_letter
        | (data >= ord("0")) & (data <= ord("9"))
        | (data >= 0xC3) & (data <= 0xE0)
        | (data >= 0xE4)
    )
    # Whitespace splitting depends on the following character only within the same text.
    is_word_char &= ~is_start[:-1]
    # All characters with lead byte C3 are letters, except the multiplication and division signs.
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
    is_start[1:-1] |= (
        is_visible[:-1] & is_space[1:]
        | is_newline[:-1] & is_word_char[1:]
        | ends_letter[:-1] & _IS_DELIMITER[data[1:]]
    )
    is_start[:-2] |= is_space[:-1] & is_word_char[1:]
    return is_start


class Encoder:
    """Encodes texts without special tokens, using a per-piece id cache that resets on exceeding `MAX_CACHE_BYTES`."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._known = {}
        self._known_bytes = 0
        self._model = vocabulary.tokenizer.model
        self._type_code = vocabulary.id_type.char

    def packed_ids(self, texts: pa.Array) -> list[bytes]:
        """Return each text's ids packed as bytes of the vocabulary's `id_type`. Nulls are treated as empty."""
        restartable = self._vocabulary.restartable
        ids_by_row = [[] for _ in range(len(texts))]
        split_args = (
            (partial(cut_before, pattern=SAFE_SPLIT_PATTERN), LOOKUP_BYTES)
            if restartable
            else (lambda text: [text],)
        )
        for rows, parts in blocks(texts, *split_args):
            for row, ids in zip(
                rows,
                self._by_pieces(parts) if restartable else map(self._by_library, parts),
            ):
                ids_by_row[row].append(ids)
        return [b"".join(ids) for ids in ids_by_row]

    def _by_library(self, text_bytes: bytes) -> bytes:
        text = text_bytes.decode()
        vocabulary = self._vocabulary
        if vocabulary.plain_word.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(vocabulary.spelling))
            ]
        else:
            ids = vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
        return array(self._type_code, ids).tobytes()

    def _by_pieces(self, parts: Sequence[bytes]) -> list[bytes]:
        data = b"".join(parts)
        offsets = lengths_to_offsets([len(part) for part in parts])
        starts = np.flatnonzero(
            _piece_start_mask(np.frombuffer(data, np.uint8), offsets)
        )
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(starts) - 1,
            [None, pa.py_buffer(starts), pa.py_buffer(data)],
        )
        pieces = pieces.dictionary_encode()
        ids = pa.array(
            self._remembered(pieces.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids_by_part = pa.LargeListArray.from_arrays(
            np.searchsorted(starts, offsets), ids.take(pieces.indices)
        )
        return pc.binary_join(
            ids_by_part, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _remembered(self, pieces: np.ndarray) -> np.ndarray:
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        ids_by_piece = np.fromiter(map(self._known.get, pieces), object, len(pieces))
        misses = np.flatnonzero([ids is None for ids in ids_by_piece])
        ids_by_piece[misses] = encoded = np.fromiter(
            map(self._by_library, pieces[misses]), object, len(misses)
        )
        self._known.update(zip(pieces[misses], encoded))
        self._known_bytes += (
            sum(map(len, pieces[misses]))
            + sum(map(len, encoded))
            + ENTRY_OVERHEAD * len(misses)
        )
        return ids_by_piece
