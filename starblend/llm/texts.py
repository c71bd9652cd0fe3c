"""Convert Arrow text batches to arrays of code points, words and hashes in bounded-size blocks."""

import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

BLOCK_BYTES = 1 << 18
# Bytes added to each part's size, which caps a block at 4,096 parts.
PART_OVERHEAD = 64
SPACE = ord(" ")
ODD_MULTIPLIER = 0x9E3779B97F4A7C15

WORD_END = re.compile(rb"(?<=\S)\s")
CHARACTER_START = re.compile(rb"[^\x80-\xbf]")
# Scripts written without spaces between words, and the lowest code point among them.
_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Thai",
    "Lao",
    "Tibetan",
    "Myanmar",
    "Khmer",
)
_FIRST_UNSPACED = 0xE00
_UINT64_MASK = (1 << 64) - 1

Splitter = Callable[[bytes], Iterable[bytes]]


def cut_before(
    text: bytes, pattern: re.Pattern = WORD_END, part_bytes: int | None = None
) -> Iterator[bytes]:
    """Split text before pattern matches. All parts but the last have at least `part_bytes` (default `BLOCK_BYTES`)."""
    start = 0
    while match := pattern.search(text, start + (part_bytes or BLOCK_BYTES)):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def cut_anywhere(text: bytes) -> Iterator[bytes]:
    """Split text at word boundaries, falling back to character boundaries for parts longer than two blocks."""
    for part in cut_before(text):
        yield from (
            cut_before(part, CHARACTER_START) if len(part) > 2 * BLOCK_BYTES else [part]
        )


def _split_words(parts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Split consecutive text parts on whitespace. A word spanning parts is yielded with the part it ends in."""
    partial_word = b""
    for part in parts:
        words = (partial_word + part).split()
        partial_word = words.pop() if words and not part[-1:].isspace() else b""
        yield words
    yield partial_word.split()


def shingle_runs(
    text: bytes, length: int, normalize: Callable[[bytes], bytes]
) -> Iterator[list[bytes]]:
    """Yield overlapping runs of normalized words that cover each shingle exactly once.

    A text with fewer than `length` words yields a single short run.
    """
    words, is_short = [], True
    for part_words in _split_words(map(normalize, cut_anywhere(text + b" "))):
        words += part_words
        if len(words) >= length:
            yield words
            words = words[len(words) - length + 1 :]
            is_short = False
    if is_short:
        yield words


def blocks(
    texts: pa.Array, splitter: Splitter = cut_anywhere, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield row indices and UTF-8 texts in input order, in blocks of about `block_bytes`.

    Nulls are treated as empty. Texts larger than `BLOCK_BYTES` are split into parts by `splitter`.
    """
    rows, parts, size = [], [], 0
    for row, value in enumerate(texts.cast(pa.large_binary())):
        text = value.as_py() or b""
        for part in splitter(text) if len(text) > BLOCK_BYTES else [text]:
            rows.append(row)
            parts.append(part)
            size += len(part) + PART_OVERHEAD
            if size >= block_bytes:
                yield np.array(rows), parts
                rows, parts, size = [], [], 0
    if rows:
        yield np.array(rows), parts


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(
    parts: Iterable[bytes], before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each part in `before` and `after`, and return the concatenated code points and the part offsets."""
    texts = [f"{before}{part.decode()}{after}" for part in parts]
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) for text in texts]
    )


def from_code_points(code_points: np.ndarray) -> str:
    """Decode an array of code points to a string."""
    return code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le")


@cache
def folding(kept_categories: str) -> np.ndarray:
    """Build a lookup table mapping code points to lowercase if their major Unicode category is kept, else a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in kept_categories:
            table[ord(character)] = ord(character.lower()[0])
    return table


@cache
def _unspaced_script_mask() -> np.ndarray:
    """Build a boolean mask of the code points whose script is written without spaces."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    scripts = "".join(rf"\p{{{name}}}" for name in _UNSPACED_SCRIPTS)
    for match in regex.finditer(f"[{scripts}]+", "".join(map(chr, range(len(mask))))):
        mask[match.start() : match.end()] = True
    return mask


def _pad_unspaced_chars(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Surround each character of an unspaced script with spaces and adjust the offsets to match."""
    if (
        code_points.max(initial=0) < _FIRST_UNSPACED
        or not (is_unspaced := _unspaced_script_mask()[code_points]).any()
    ):
        return code_points, offsets
    padded_offsets = lengths_to_offsets(1 + 2 * is_unspaced)
    padded = np.full(padded_offsets[-1], SPACE, np.uint32)
    padded[padded_offsets[:-1] + is_unspaced] = code_points
    return padded, padded_offsets[offsets]


def mix64(values):
    """Apply the SplitMix64 finalizer to an integer or uint64 array. Every input bit affects every output bit."""
    values = values & _UINT64_MASK
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    values = (values ^ values >> 27) * 0x94D049BB133111EB & _UINT64_MASK
    return values ^ values >> 31


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class SpanHasher:
    """Computes 64-bit polynomial hashes of arbitrary spans of a sequence using prefix sums."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(ODD_MULTIPLIER, len(values)), out=self._sums[1:])
        self._inverses = _powers(pow(ODD_MULTIPLIER, -1, 1 << 64), len(values))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


@dataclass(frozen=True)
class Words:
    """Lowercased words (runs of letters, marks and digits) in text parts. `offsets` delimits each part's words.

    In scripts written without spaces, each character is treated as a word.
    """

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, parts: Sequence[bytes]) -> "Words":
        """Extract the words from UTF-8 parts."""
        code_points, offsets = to_code_points(parts, " ", " ")
        folded, offsets = _pad_unspaced_chars(folding("LMN")[code_points], offsets)
        is_word_char = folded != SPACE
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        return cls(
            folded,
            boundaries[::2],
            boundaries[1::2],
            np.searchsorted(boundaries[::2], offsets),
        )

    def spelled(self, start: int, end: int) -> str:
        """Join the words in the non-empty range `[start, end)` with single spaces."""
        return " ".join(
            from_code_points(
                self.folded[self.starts[start] : self.ends[end - 1]]
            ).split()
        )
