"""Toxicity classification by compression distance, using a toxic and a non-toxic zstandard dictionary.

Toxic text is mostly non-toxic with a few toxic passages, so dictionaries trained on the full text of each class would
differ mostly by noise. Each dictionary is therefore trained on the discriminative words of its class. Both also include
a shared background dictionary, trained on non-toxic words that share a prefix with toxic ones, so that those words
compress equally well with either. All text is encoded with `encode_word_prefix_sums`, a reversible encoding that forces
matches to start at a word boundary.

Each window of a text is compressed with both dictionaries, and its gain is the difference in compressed size. Two
thresholds are calibrated on held-out texts: the gain per byte that separates toxic from non-toxic windows, and the
margin by which a text's best run of windows must exceed it. The best run of a non-toxic text grows logarithmically with
text length, and so does the margin. A toxic passage is therefore never diluted by the surrounding text.
"""

import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import log
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, when, xxhash64

from starblend.llm.documents import clean_text
from starblend.llm.texts import (
    BLOCK_BYTES,
    SPACE,
    from_code_points,
    blocks,
    to_code_points,
    folding,
    lengths_to_offsets,
)
from starblend.llm.workers import map_column
from starblend.sources.scratch import temporary_tables

WINDOW_BYTES = 64
MIN_MATCH = 6
DICTIONARY_BYTES = 32 << 10
CALIBRATION_FOLDS = 5
# A word is discriminative if it, or its prefix at one of these lengths, meets the minimum lift, G statistic
# (p = 0.0001) and document frequency in its class.
STEM_LENGTHS = (4, 6)
MIN_LIFT = 4
MIN_G_STATISTIC = 15
MIN_TEXTS = 2

_WINDOW = re.compile(
    rb".{1,%d}(?= )|.{1,%d}(?=.)" % (WINDOW_BYTES, WINDOW_BYTES), re.DOTALL
)
# Zstandard stores a block uncompressed unless it shrinks by a minimum amount. This padding guarantees that saving.
_PADDING = b" " + bytes(63)
# A trained dictionary's entropy tables end with these three offsets, followed by its raw content.
_HEADER_END = struct.pack("<3I", 1, 4, 8)


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the toxic and non-toxic zstandard dictionaries."""

    toxic: bytes = b""
    ordinary: bytes = b""


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, window gain threshold and logistic regression `weights`. The default model scores every text 0."""

    dictionaries: Dictionaries = Dictionaries()
    gain_per_byte: float = 0.0
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 if none of its windows exceeds the threshold."""
        comparator = _DictionaryComparator(self.dictionaries)
        features = np.reshape(
            [
                _extract_features(comparator(text), self.gain_per_byte)
                for text in normalize_texts(texts)
            ],
            (-1, 3),
        )
        return pa.array(
            _sigmoid(features @ self.weights) * (features[:, 1] > 0), pa.float64()
        )


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that finds the longest match. Only the optimal parsers try every position and candidate."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTOPT,
        search_log=6,
        min_match=MIN_MATCH,
        target_length=48,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        bytes(8) + dictionary + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


class _DictionaryComparator:
    """Compares compressed sizes under the toxic and non-toxic dictionaries."""

    def __init__(self, dictionaries: Dictionaries):
        self._toxic = compressor(dictionaries.toxic).compress
        self._ordinary = compressor(dictionaries.ordinary).compress

    def __call__(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the compression gain and length, in bytes, of each window of a normalized text."""
        for window in _WINDOW.findall(encode_word_prefix_sums(text)):
            padded = window + _PADDING
            yield len(self._ordinary(padded)) - len(self._toxic(padded)), len(window)


def normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as lowercase words separated and surrounded by single spaces, or empty if it has no words."""

    def iter_folded_chunks() -> Iterator[tuple[int, bytes]]:
        for row_indices, chunks in blocks(texts):
            code_points, offsets = to_code_points(chunks)
            folded = from_code_points(folding("LMN")[code_points])
            yield from zip(
                row_indices,
                (
                    folded[start:end].encode()
                    for start, end in zip(offsets, offsets[1:])
                ),
            )

    for _, row_chunks in groupby(iter_folded_chunks(), itemgetter(0)):
        text = b"".join([b" ", *map(itemgetter(1), row_chunks), b" "])
        while b"  " in text:
            text = text.replace(b"  ", b" ")
        yield text if len(text) > 1 else b""


def encode_word_prefix_sums(text: bytes) -> bytes:
    """Encode each byte as the cumulative sum within its word, so that words match only on a common prefix."""
    encoded, carry = bytearray(), 0
    for start in range(0, len(text), BLOCK_BYTES):
        data = np.frombuffer(text, np.uint8)[start : start + BLOCK_BYTES]
        sums = data.cumsum(dtype=np.int64) + carry
        is_space = data == SPACE
        word_sums = (sums - np.maximum.accumulate(sums * is_space)) % 255
        encoded += (word_sums + SPACE + ~is_space).astype(np.uint8).tobytes()
        carry = word_sums[-1]
    return bytes(encoded)


def _extract_features(
    windows: Iterable[tuple[int, int]], gain_per_byte: float
) -> tuple[float, float, float]:
    """Return the intercept, the square root of the maximum excess gain of any window run, and the log window count."""
    max_excess = run_excess = n_windows = 0
    for gain, n_bytes in windows:
        run_excess = max(0, run_excess + gain - gain_per_byte * n_bytes)
        n_windows = n_windows + 1
        max_excess = max(max_excess, run_excess)
    return 1.0, max_excess**0.5, log(n_windows or 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct value."""
    order = np.argsort(values, kind="stable")
    return np.sort(order[np.diff(values[order], prepend=-1) != 0])


class _TrainingSample:
    """The distinct words of each labelled text, after deduplicating bigrams across the sample.

    Without deduplication, every word of a text with a few copies would appear discriminative for its class.
    """

    def __init__(self, texts: Sequence[bytes], toxic: np.ndarray):
        words = pc.split_pattern(
            pa.array((text[1:-1] for text in texts), pa.string()), " "
        )
        lengths = words.value_lengths().to_numpy()
        words = words.flatten().dictionary_encode()
        word_ids = words.indices.to_numpy()
        vocab_size = np.int64(len(words.dictionary))
        prev_word_ids = np.roll(word_ids, 1) + 1
        prev_word_ids[lengths_to_offsets(lengths)[:-1]] = 0
        new_bigram_indices = _first_occurrence_indices(
            prev_word_ids * vocab_size + word_ids
        )
        text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[
            new_bigram_indices
        ]
        word_ids = word_ids[new_bigram_indices]
        self.is_original = np.bincount(text_ids, minlength=len(texts)) > lengths / 4
        distinct = _first_occurrence_indices(text_ids * vocab_size + word_ids)
        self._owners = text_ids[distinct]
        self._ids = word_ids[distinct]
        self._words = words.dictionary
        self._toxic = toxic
        stems = (
            pc.utf8_slice_codeunits(self._words, 0, length) for length in STEM_LENGTHS
        )
        # Including the leading space, a common prefix of this length reaches the minimum match length.
        prefixes = pc.binary_slice(self._words.cast(pa.binary()), 0, MIN_MATCH - 1)
        self._beginnings, *self._groupings = (
            terms.dictionary_encode().indices.to_numpy()
            for terms in (prefixes, self._words, *stems)
        )

    def dictionaries(self, train_mask: np.ndarray, n_bytes: int) -> Dictionaries:
        """Train both dictionaries on the texts selected by `train_mask`."""
        toxic, non_toxic = (
            (train_mask & (self._toxic == label))[self._owners]
            for label in (True, False)
        )
        toxic_words = self._standing_out(toxic, non_toxic)
        non_toxic_words = self._standing_out(non_toxic, toxic)
        shares_toxic_prefix = (
            np.isin(self._beginnings, self._beginnings[toxic_words]) & ~toxic_words
        )
        masks = (
            (toxic, toxic_words),
            (non_toxic, non_toxic_words),
            (non_toxic, shares_toxic_prefix),
        )
        *class_dicts, background = (
            _train_dictionary(
                self._passages(token_mask & vocab_mask[self._ids]), n_bytes // 2
            )
            for token_mask, vocab_mask in masks
        )
        return Dictionaries(*(class_dict + background for class_dict in class_dicts))

    def _standing_out(
        self, class_mask: np.ndarray, other_mask: np.ndarray
    ) -> np.ndarray:
        """Flag each word if it or one of its stems is overrepresented in `class_mask` relative to `other_mask`."""
        text_ids = self._owners[class_mask]
        word_ids = self._ids[class_mask]
        other_word_ids = self._ids[other_mask]
        prior = (len(word_ids) + 1) / (len(word_ids) + len(other_word_ids) + 2)
        is_discriminative = np.zeros(len(self._words), bool)
        for group_ids in self._groupings:
            n_class, n_other = (
                np.bincount(group_ids[ids], minlength=len(group_ids))
                for ids in (word_ids, other_word_ids)
            )
            expected = (n_class + n_other).clip(1) * prior, (n_class + n_other).clip(
                1
            ) * (1 - prior)
            g_statistic = 2 * (
                n_class * np.log(n_class.clip(1) / expected[0])
                + n_other * np.log(n_other.clip(1) / expected[1])
            )
            is_overrepresented = (
                n_class * (1 - prior) > MIN_LIFT * n_other * prior
            ) & (g_statistic >= MIN_G_STATISTIC)
            token_mask = is_overrepresented[group_ids[word_ids]]
            _, deduped_group_ids = np.unique(
                [text_ids[token_mask], group_ids[word_ids[token_mask]]], axis=1
            )
            is_discriminative |= (
                np.bincount(deduped_group_ids, minlength=len(group_ids))[group_ids]
                >= MIN_TEXTS
            )
        return is_discriminative

    def _passages(self, token_mask: np.ndarray) -> list[bytes]:
        """Build one encoded passage per text from the tokens selected by `token_mask`."""
        by_text = groupby(
            zip(
                self._owners[token_mask],
                self._words.take(self._ids[token_mask]).to_pylist(),
            ),
            itemgetter(0),
        )
        return [
            encode_word_prefix_sums(
                " ".join(["", *map(itemgetter(1), tokens), ""]).encode()
            )
            for _, tokens in by_text
        ]


def _train_dictionary(samples: list[bytes], n_bytes: int) -> bytes:
    """Train a dictionary and return its raw content. If zstandard rejects the samples as too few, concatenate them."""
    samples = list(dict.fromkeys(samples))
    try:
        trained = zstandard.train_dictionary(
            n_bytes, samples, k=48, d=6, f=18, steps=1, split_point=1.0
        )
    except zstandard.ZstdError:
        return b"".join(samples)[:n_bytes]
    return trained.as_bytes().partition(_HEADER_END)[2]


def _fit_logistic(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling weights. Steps use an upper bound on the Hessian (Bohning, 1992), so they can't overshoot."""
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    step = np.linalg.pinv(features.T @ features / 4) @ features.T
    weights = np.zeros(features.shape[1])
    for _ in range(2_000):
        weights += step @ (targets - _sigmoid(features @ weights))
    return weights


def _calibrate(
    windows_by_text: Sequence[np.ndarray], toxic: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Return the gain per byte at which both classes are equally likely, and the logistic regression weights."""
    gains, n_bytes = np.array(
        [windows.clip(0).sum(axis=0) for windows in windows_by_text]
    ).T
    non_toxic_rate, toxic_rate = (
        max(gains[mask].sum(), 1) / n_bytes[mask].sum() for mask in (~toxic, toxic)
    )
    gain_per_byte = float(
        (toxic_rate - non_toxic_rate) / log(toxic_rate / non_toxic_rate)
        if toxic_rate > non_toxic_rate
        else non_toxic_rate
    )
    features = np.array(
        [
            _extract_features(windows.tolist(), gain_per_byte)
            for windows in windows_by_text
        ]
    )
    weights = _fit_logistic(features, toxic)
    # Text length may lower the score but never raise it, so refit without it unless its weight is negative.
    return gain_per_byte, tuple(
        (
            weights if weights[2] < 0 else _fit_logistic(features * [1, 1, 0], toxic)
        ).tolist()
    )


def fit_sample(
    texts: pa.Array, is_toxic: np.ndarray, dictionary_bytes: int = DICTIONARY_BYTES
) -> ToxicityModel:
    """Train and calibrate a model on in-memory labelled texts. Each text counts once, regardless of length.

    Highly repetitive texts and near-duplicates are excluded from calibration, unless their class has no other texts.
    """
    texts = list(normalize_texts(texts))
    toxic, texts = is_toxic[[bool(text) for text in texts]], list(filter(None, texts))
    if toxic.all() or not toxic.any():
        return ToxicityModel()
    sample = _TrainingSample(texts, toxic)
    folds = np.where(toxic, toxic.cumsum(), (~toxic).cumsum()) % CALIBRATION_FOLDS
    fold_comparators = [
        _DictionaryComparator(sample.dictionaries(folds != fold, dictionary_bytes))
        for fold in range(CALIBRATION_FOLDS)
    ]
    calibration_indices = np.flatnonzero(
        sample.is_original | ~np.isin(toxic, toxic[sample.is_original])
    )
    windows_by_text = [
        np.array([*fold_comparators[folds[i]](texts[i])]) for i in calibration_indices
    ]
    return ToxicityModel(
        sample.dictionaries(folds >= 0, dictionary_bytes),
        *_calibrate(windows_by_text, toxic[calibration_indices]),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8_000,
    sample_bytes: int = 24 << 20,
    seed: int = 0,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> ToxicityModel:
    """Fit a model on a seeded sample of the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    The sample is limited to `sample_rows` untruncated texts and `sample_bytes` bytes, with a quarter of each reserved
    for toxic texts. Texts larger than 1/16 of `sample_bytes` are skipped. Null ids and labels are ignored, and an id
    with conflicting labels is treated as toxic. If either class has no texts, as with empty input, the model scores
    everything 0. Each dictionary is limited to `dictionary_bytes`, half class-specific and half shared background.
    """
    valid_labels = labels.filter(col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sample_hash = xxhash64(lit(seed), "doc_id").alias("draw")
    toxic = doc_labels.filter("toxic").orderBy(sample_hash).limit(sample_rows // 4)
    non_toxic = (
        doc_labels.filter("NOT toxic")
        .orderBy(sample_hash)
        .limit(sample_rows - sample_rows // 4)
    )
    texts = docs.select("doc_id", clean_text().alias("text")).join(
        broadcast(toxic.union(non_toxic)), "doc_id"
    )
    text_bytes = octet_length("text")
    with temporary_tables(docs.sparkSession) as materialize_temp:
        deduped = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        candidates = materialize_temp(deduped.filter(text_bytes <= sample_bytes // 16))
        remaining_bytes = {
            True: sample_bytes // 4,
            False: sample_bytes - sample_bytes // 4,
        }
        hash_cutoffs = {}
        for hash_value, label, n_bytes in sorted(
            candidates.select(sample_hash, "toxic", text_bytes).collect()
        ):
            remaining_bytes[label] -= n_bytes
            if remaining_bytes[label] >= 0:
                hash_cutoffs[label] = hash_value
        hash_cutoff = when(col("toxic"), hash_cutoffs.get(True)).otherwise(
            hash_cutoffs.get(False)
        )
        sample = (
            candidates.filter(sample_hash <= hash_cutoff).toArrow().sort_by("doc_id")
        )
    return fit_sample(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy().astype(bool),
        dictionary_bytes,
    )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that the text is toxic, or 0 if it is null or has no words. Requires no shuffle."""
    return map_column(clean_text(text), model.scores, "double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below `threshold`. Each row is scored independently, and all columns are preserved."""
    return docs.filter(toxicity_score(model) < threshold)
