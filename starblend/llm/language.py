"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts: each task computes partial counts, which Spark then aggregates. The
log-probability matrix has one row per hash bucket and one column per language, so its size doesn't depend on the
corpus. It is broadcast, and a block of texts is scored by multiplying a sparse count matrix by it.

The posterior only identifies the most likely of the trained languages, and is near 1 even for text in none of them.
Each text therefore also gets a `fit`: its mean log-probability per n-gram in the predicted language, normalized so that
the language's training text scores 1 and n-grams in random buckets score 0.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starblend.llm.documents import clean_text
from starblend.llm.texts import (
    CHARACTER_START,
    SPACE,
    blocks,
    to_code_points,
    cut_before,
    folding,
)
from starblend.llm.workers import Batches, map_batches, map_column

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# A block has at most 4,096 chunks, so a chunk index and a bucket can be packed into 32 bits.
MAX_BUCKET_BITS = 20
MAX_LANGUAGES = 1 << 12
# Caps the broadcast matrix at 128 MB, e.g. 256 languages at the default number of buckets.
MAX_MATRIX_CELLS = 1 << 25
MIN_FIT = 0.7

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _split_with_overlap(text: bytes) -> Iterator[bytes]:
    for chunk, next_chunk in pairwise(
        [*cut_before(text + b" " * MAX_NGRAM_LENGTH, CHARACTER_START), b""]
    ):
        overlap = (
            next_chunk[: 4 * MAX_NGRAM_LENGTH]
            .decode(errors="ignore")[: MAX_NGRAM_LENGTH - 1]
            .encode()
        )
        yield from (chunk + overlap, overlap)


def signed_blocks(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Like `blocks`, but also yield a sign per chunk for adding or subtracting its n-gram counts.

    Each chunk of a long text overlaps the next, and the overlap is then subtracted to avoid double counting. This also
    cancels the artificial word boundaries created by the split, so it is safe to split in the middle of a word.
    """
    row_signs = np.full(len(texts), -1)
    for rows, chunks in blocks(texts, _split_with_overlap):
        chunk_signs = np.empty(len(rows), int)
        for i, row in enumerate(rows):
            chunk_signs[i] = row_signs[row] = -row_signs[row]
        yield rows, chunks, chunk_signs


def ngram_counts(
    chunks: Sequence[bytes], group_ids: np.ndarray, bucket_bits: int
) -> tuple[np.ndarray, ...]:
    """Return sparse n-gram counts for the chunks as sorted arrays of group id, bucket and count.

    N-grams are extracted from each lowercased run of letters and marks, padded with a space on both sides.
    """
    code_points, offsets = to_code_points(chunks, " ", " ")
    folded = folding("LM")[code_points]
    is_letter = folded != SPACE
    group_prefixes = np.repeat(
        group_ids.astype(np.uint32) << bucket_bits, np.diff(offsets)
    )
    hashes = np.zeros(len(folded) + 1, np.uint32)
    within_word = is_letter
    packed_keys = []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ folded[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length == 2:
            within_word = is_letter[:-1] | is_letter[1:]
        elif length > 2:
            within_word = within_word[:-1] & is_letter[length - 2 : -1]
        packed_keys.append(
            (group_prefixes[: len(hashes)] | hashes >> 32 - bucket_bits)[within_word]
        )
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return packed_keys >> bucket_bits, packed_keys & (1 << bucket_bits) - 1, counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding the sorted languages, their log-priors and their per-bucket log-probabilities.

    Buckets unseen in every language store 0, so they don't affect the posterior. `levels` holds three reference
    log-probabilities per language: that of an unseen bucket, the mean over random buckets, and the mean over the
    language's own n-grams.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    levels: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language (`lang`), posterior probability (`score`) and `fit`."""
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        has_letter = np.zeros(len(texts), bool)
        bucket_bits, (n_ngrams, n_unseen, fits) = len(
            self.log_probabilities
        ).bit_length() - 1, np.zeros((3, len(texts)))
        for rows, chunks, signs in signed_blocks(texts) if self.languages else []:
            chunk_ids, buckets, counts = ngram_counts(
                chunks, np.arange(len(chunks)), bucket_bits
            )
            bounds = np.searchsorted(chunk_ids, np.arange(len(chunks) + 1))
            counts = counts.astype(np.float32)
            for row, chunk, sign, start, end in zip(
                rows, chunks, signs, bounds, bounds[1:]
            ):
                chunk_counts = counts[start:end]
                log_probs = self.log_probabilities.take(buckets[start:end], axis=0)
                log_likelihoods[row] += sign * (chunk_counts @ log_probs)
                n_ngrams[row] += sign * chunk_counts.sum()
                n_unseen[row] += sign * (chunk_counts @ (log_probs[:, 0] == 0))
                has_letter[row] |= end > start and any(map(str.isalpha, chunk.decode()))
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if has_letter.any():
            # Each character is counted once per n-gram length, so scale down to avoid an overconfident posterior.
            log_joint = log_likelihoods[has_letter] / MAX_NGRAM_LENGTH + self.log_priors
            lang_ids[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            unseen_log_prob, random_mean, training_mean = self.levels[
                :, lang_ids[has_letter]
            ]
            total_log_prob = (
                log_likelihoods[has_letter, lang_ids[has_letter]]
                + n_unseen[has_letter] * unseen_log_prob
            )
            fits[has_letter] = (
                total_log_prob / n_ngrams[has_letter] - random_mean
            ) / np.maximum(training_mean - random_mean, 1e-9)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores), pa.array(fits)], ["lang", "score", "fit"]
        )


def train_language_model(
    docs_df: DataFrame, bucket_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full `text` of every row with a non-null `lang`. Rows are not deduplicated."""
    if not 1 <= bucket_bits <= MAX_BUCKET_BITS or smoothing <= 0:
        raise ValueError(
            f"bucket_bits must lie in [1, {MAX_BUCKET_BITS}] and smoothing must be positive"
        )
    labelled_df = docs_df.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), clean_text().alias("text")
    )
    max_languages = min(MAX_LANGUAGES, MAX_MATRIX_CELLS >> bucket_bits)
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {bucket_bits} bucket bits"
        )
    languages = tuple(doc_counts)

    def count_partition_ngrams(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(1 << bucket_bits, np.int64))
        for batch in batches:
            lang_ids = pc.index_in(
                batch["lang"], pa.array(languages, batch["lang"].type)
            ).to_numpy()
            for rows, chunks, signs in signed_blocks(batch["text"]):
                lang_sign_ids = 2 * lang_ids[rows] + (signs < 0)
                group_ids, buckets, counts = ngram_counts(
                    chunks, lang_sign_ids, bucket_bits
                )
                for group_id in set(lang_sign_ids.tolist()):
                    span = slice(*np.searchsorted(group_ids, [group_id, group_id + 1]))
                    totals[group_id // 2][buckets[span]] += (
                        -counts[span] if group_id % 2 else counts[span]
                    )
        for lang_id, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": buckets * len(languages) + lang_id, "n": counts[buckets]}
            )

    cell_counts = (
        map_batches(labelled_df, count_partition_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    matrix = np.zeros((1 << bucket_bits, len(languages)), np.float32)
    matrix.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    seen = matrix.any(axis=1)
    smoothed = matrix[seen] + smoothing
    totals = smoothed.sum(axis=0, dtype=np.float64).clip(smoothing)
    matrix[seen], unseen_log_prob = np.log(smoothed / totals), np.log(
        smoothing / totals
    )
    random_mean = (
        matrix.mean(axis=0, dtype=np.float64) + (1 - seen.mean()) * unseen_log_prob
    )
    levels = np.array(
        [unseen_log_prob, random_mean, (smoothed / totals * matrix[seen]).sum(axis=0)]
    )
    return LanguageModel(
        languages,
        np.log([n / sum(doc_counts.values()) for n in doc_counts.values()]),
        matrix,
        levels,
    )


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct column of `lang`, `score` (0 to 1) and `fit` for the full text. Ties are broken alphabetically.

    Text that is null or has no letters gets `und` with a score of 0, as does all text if the model had no training data.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    schema = "lang string, score double, fit double"
    return map_column(
        clean_text(text), lambda texts: broadcast_model.value.predict(texts), schema
    )


def keep_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Return the rows classified as one of `languages` (default: all trained) that meet `min_score` and `min_fit`."""
    allowed_languages = (
        set(model.languages) - {UNDETERMINED} if languages is None else languages
    )
    prediction = identify_language(model)
    return docs_df.filter(
        prediction["lang"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
        & (prediction["fit"] >= min_fit)
    )
