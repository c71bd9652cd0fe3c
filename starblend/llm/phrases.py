"""Extract collocations from frequent phrases mined with Toivonen's algorithm (VLDB 1996).

A phrase's *prefix* omits its last word and its *suffix* omits its first. A phrase can only be frequent if both are.

1. Mine a sample of the documents at a lowered threshold. Phrases frequent in the sample are *candidates*. The *negative
   border* contains the non-candidates whose prefix and suffix are both candidates, plus all remaining single words.
2. Count the candidates and the negative border exactly in one pass over all documents. The border is never
   materialized, since it is quadratic in the vocabulary size. The union of the two sets is simply the phrases whose
   prefix and suffix are candidates, which tasks check during the scan.
3. A frequent phrase in the border is a *failure*, because longer phrases containing it may have been missed. Another
   pass counts only those whose prefix and suffix are now known to be frequent. Repeat until a pass has no failures.

Tasks look up candidate and frequent phrases in fixed-size Bloom filters. A false positive only causes that phrase's
extensions to be counted too, so neither the sample nor the filters affect the result. They determine how many
single-occurrence phrases are shuffled.

Those phrases still far outnumber the frequent ones, and shuffling a row for each would cost more than the counting.
Each task therefore pre-aggregates a block of text and emits one row of phrases and counts for each of 256 hash buckets.
If the corpus is too large for a bucket to fit in memory, multiple tasks each aggregate part of the bucket and split the
output into 256 sub-buckets, for as many levels as needed. This keeps rows densely packed at any scale.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from math import ceil, floor, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    replace,
)

from starblend.llm.documents import clean_text
from starblend.llm.key_filter import KeyFilter
from starblend.llm.language import UNDETERMINED
from starblend.llm.texts import (
    ODD_MULTIPLIER,
    SpanHasher,
    blocks,
    cut_before,
    lengths_to_offsets,
    mix64,
)
from starblend.llm.workers import Batches, map_batches, small_batches
from starblend.operators.joins import estimated_bytes, lookup_join, union_tables
from starblend.operators.ordering import balanced_running_totals, rank_within_groups
from starblend.session import shuffle_partitions
from starblend.sources.scratch import materialize, temporary_tables

# Scales down the sample's proportional support threshold, trading a larger first pass for fewer failures.
THRESHOLD_FACTOR = 0.8
COUNT_BATCH_BYTES = 1 << 19
FAN_OUT, MAX_LEVELS = 256, 4
# Maximum stored input size per leaf bucket, equivalent to about a million distinct phrases.
BUCKET_BYTES = 8 << 20
# Aggregate a bucket's counts whenever this many are buffered.
SUM_BATCH_ROWS = 1 << 19

# Delimiters that end a piece (a text segment that phrases can't cross), and those that only separate words.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_BLANKS = b" \t"
_IS_WORD_BYTE = bytes(byte not in _PIECE_ENDS + _BLANKS for byte in range(256))
_IS_PIECE_DELIMITER = bytes(byte in _PIECE_ENDS for byte in range(256))
_WORD_END = re.compile(b"[%s]" % (_PIECE_ENDS + _BLANKS))
# Sentinel token marking the end of a chunk's overlap with the previous chunk. This byte never occurs in valid UTF-8.
_REPEAT_MARKER = b"\xff"
_PACKED_SCHEMA = "lang string, bucket long, phrases string, counts array<long>"
_COUNTS_SCHEMA = "lang string, phrase string, n long"


def _split_with_overlap(text: bytes, max_words: int) -> Iterator[bytes]:
    """Split a long text at word boundaries, prefixing each chunk with the last words of any unfinished segment."""
    overlap = []
    for chunk in cut_before(text, _WORD_END):
        yield b" ".join([*overlap, _REPEAT_MARKER, chunk])
        last_delimiter = chunk.translate(_IS_PIECE_DELIMITER).rfind(1)
        words = (overlap if last_delimiter < 0 else []) + chunk[
            last_delimiter + 1 :
        ].split()
        overlap = words[max(len(words) - max_words + 1, 0) :]


def _hash_strings(strings: pa.LargeStringArray) -> np.ndarray:
    """Return a 64-bit hash of each string. The array must not be a slice of another array."""
    if not len(strings):
        return np.empty(0, np.uint64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
    return SpanHasher(np.pad(np.frombuffer(data, np.uint8, offsets[-1]), (0, 1)))(
        offsets[:-1], offsets[1:]
    )


class _EncodedWords:
    """Lowercased words from texts in one language, dictionary-encoded as `ids` into the `spellings` vocabulary."""

    def __init__(self, parts: Sequence[bytes], lang: str):
        text = b"\n".join([b"", *parts, b""]).lower()
        marker_offsets = np.flatnonzero(
            np.frombuffer(text, np.uint8) == ord(_REPEAT_MARKER)
        )
        text = text.replace(_REPEAT_MARKER, b" ")
        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(text.translate(_IS_WORD_BYTE), bool)))
            + 1
        )
        starts = boundaries[::2]
        data = pa.py_buffer(text.translate(None, _PIECE_ENDS + _BLANKS))
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(boundaries[1::2] - starts)),
            data,
        ]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(starts), buffers
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.spellings = encoded.dictionary
        self.firsts = np.searchsorted(
            starts, lengths_to_offsets([len(part) + 1 for part in parts])
        )
        # `continues`: the word is in the same segment as the previous word. `is_new`: no earlier chunk has counted it.
        self.continues = np.ones(len(starts) + 1, bool)
        self.is_new = np.ones(len(starts), bool)
        self.continues[
            np.searchsorted(
                starts,
                np.flatnonzero(
                    np.frombuffer(text.translate(_IS_PIECE_DELIMITER), bool)
                ),
            )
        ] = False
        for offset in marker_offsets:
            self.is_new[
                slice(*np.searchsorted(starts, [text.rfind(b"\n", 0, offset), offset]))
            ] = False
        self.keys = _hash_strings(self.spellings) ^ np.uint64(
            xxhash.xxh64_intdigest(lang.encode())
        )

    def extended(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the Bloom filter keys of the phrases after appending the words at `positions`."""
        return mix64(keys * ODD_MULTIPLIER + self.keys[self.ids[positions]])

    def count(
        self,
        max_words: int,
        current_filter: KeyFilter | None,
        previous_filters: Sequence[KeyFilter],
    ) -> Iterator[tuple]:
        """Yield phrases, counts and hashes where prefix and suffix both pass `current_filter` but no previous filter.

        Single words have no prefix or suffix, so the first pass counts them all, with their total as the empty phrase.
        """
        if not previous_filters:
            yield self.spellings, np.bincount(
                self.ids[self.is_new], minlength=len(self.spellings)
            ), self.keys
            yield pa.array([""]), np.array([self.is_new.sum()]), np.zeros(1, np.uint64)
        starts = np.arange(len(self.ids))
        keys = self.keys[self.ids]
        for length in range(2, max_words + 1):
            # `starts` indexes all phrases one word shorter, so each phrase's prefix and suffix are adjacent entries.
            selected = extensible = np.flatnonzero(self.continues[starts + length - 1])
            for key_filter in (
                [current_filter, *previous_filters] if current_filter else []
            ):
                selected = selected[
                    self._both_pass(key_filter, keys, selected, length)
                    == (key_filter is current_filter)
                ]
            selected = starts[selected]
            yield self._tally(selected[self.is_new[selected + length - 1]], length)
            if length < max_words:
                starts = starts[extensible]
                keys = self.extended(keys[extensible], starts + length - 1)

    def _both_pass(
        self,
        key_filter: KeyFilter,
        keys: np.ndarray,
        prefix_idx: np.ndarray,
        length: int,
    ) -> np.ndarray:
        if length == 2:
            passes = key_filter.passes(self.keys)[self.ids]
        else:
            passes = np.zeros(len(keys), bool)
            passes[prefix_idx] = passes[prefix_idx + 1] = True
            passes[passes] = key_filter.passes(keys[passes])
        return passes[prefix_idx] & passes[prefix_idx + 1]

    def _tally(
        self, starts: np.ndarray, length: int
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        phrase_ids = self.ids[starts]
        for offset in range(1, length):
            phrase_ids = (
                pa.array(phrase_ids * len(self.spellings) + self.ids[starts + offset])
                .dictionary_encode()
                .indices
            )
            phrase_ids = phrase_ids.to_numpy().astype(np.int64)
        counts = np.bincount(phrase_ids)
        phrase_starts = np.empty(len(counts), np.int64)
        phrase_starts[phrase_ids] = starts
        word_ids = [self.ids[phrase_starts + offset] for offset in range(length)]
        phrases = pc.binary_join_element_wise(
            *map(self.spellings.take, word_ids), pa.scalar(" ", pa.large_string())
        )
        return phrases, counts, sum(self.keys[ids] for ids in word_ids)


def _pack_buckets(
    lang: str,
    parent_bucket: int,
    phrases: pa.Array,
    counts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Pack newline-delimited phrases and their counts into one row per sub-bucket of `parent_bucket`."""
    buckets = (mix64(hashes + np.uint64(parent_bucket)) % FAN_OUT).astype(np.uint16)
    order = np.argsort(buckets, kind="stable")
    runs = pc.run_end_encode(buckets[order].astype(np.int64) + parent_bucket * FAN_OUT)
    offsets = np.append(np.int32(0), runs.run_ends)
    lines = pc.binary_join(
        pa.ListArray.from_arrays(offsets, phrases.cast(pa.string()).take(order)), "\n"
    )
    columns = {
        "phrases": lines,
        "counts": pa.ListArray.from_arrays(offsets, counts[order]),
    }
    return pa.record_batch(
        {"lang": pa.repeat(lang, len(lines)), "bucket": runs.values, **columns}
    )


def _unpack_buckets(
    batches: Batches,
) -> Iterator[tuple[tuple[str, int], pa.Array, np.ndarray]]:
    """Yield `((lang, bucket), phrases, counts)` for each run of sorted rows with the same key."""
    for batch in batches:
        for key, rows in groupby(
            enumerate(zip(batch["lang"].to_pylist(), batch["bucket"].to_pylist())),
            itemgetter(1),
        ):
            first, *rest = rows
            run = batch.slice(first[0], 1 + len(rest))
            phrases = (
                pc.split_pattern(run["phrases"], "\n").flatten().cast(pa.large_string())
            )
            yield key, phrases, run["counts"].flatten().to_numpy()


def _sum_counts(
    runs: Sequence[tuple[pa.Array, np.ndarray]],
) -> tuple[pa.Array, np.ndarray]:
    phrases, counts = zip(*runs)
    encoded = pa.concat_arrays(phrases).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), np.concatenate(counts))
    return encoded.dictionary, totals


def _partial_sums(
    batches: Batches,
) -> Iterator[tuple[tuple[str, int], tuple[pa.Array, np.ndarray]]]:
    """Yield partial sums of each bucket's counts using a bounded buffer."""
    for key, runs in groupby(_unpack_buckets(batches), itemgetter(0)):
        buffer, n_buffered = [], 0
        for _, phrases, counts in runs:
            if n_buffered > SUM_BATCH_ROWS:
                yield key, _sum_counts(buffer)
                buffer, n_buffered = [], 0
            buffer.append((phrases, counts))
            n_buffered += len(counts)
        yield key, _sum_counts(buffer)


def _split_buckets(batches: Batches) -> Batches:
    for (lang, bucket), (phrases, counts) in _partial_sums(batches):
        yield _pack_buckets(lang, bucket, phrases, counts, _hash_strings(phrases))


def _finalize_buckets(at_least: int, batches: Batches) -> Batches:
    for (lang, _), partial_counts in groupby(_partial_sums(batches), itemgetter(0)):
        phrases, counts = reduce(
            lambda *pair: _sum_counts(pair), map(itemgetter(1), partial_counts)
        )
        if len(frequent_idx := np.flatnonzero(counts >= at_least)):
            columns = {
                "phrase": phrases.take(frequent_idx).cast(pa.string()),
                "n": counts[frequent_idx],
            }
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(frequent_idx)), **columns}
            )
    pa.default_memory_pool().release_unused()


def _sum_buckets(packed: DataFrame, n_levels: int, at_least: int) -> DataFrame:
    key_cols = ["lang", "bucket"]
    for level in range(1, n_levels):
        salt = pmod(
            F.hash("phrases"),
            lit(ceil(shuffle_partitions(packed.sparkSession) / FAN_OUT**level)),
        )
        packed = map_batches(
            packed.repartition(*key_cols, salt).sortWithinPartitions(*key_cols),
            _split_buckets,
            _PACKED_SCHEMA,
        )
    return map_batches(
        packed.repartition(*key_cols).sortWithinPartitions(*key_cols),
        partial(_finalize_buckets, at_least),
        _COUNTS_SCHEMA,
    )


def _group_by_language(batches: Batches, column: str) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang.as_py(), batch[column].filter(pc.equal(batch["lang"], lang))


def _count_phrases(
    max_words: int, filters: Sequence[Broadcast], batches: Batches
) -> Batches:
    *previous_filters, current_filter = [filter_bc.value for filter_bc in filters] or [
        None
    ]
    for lang, texts in _group_by_language(batches, "text"):
        for _, parts in blocks(
            texts, partial(_split_with_overlap, max_words=max_words), COUNT_BATCH_BYTES
        ):
            for phrase_counts in _EncodedWords(parts, lang).count(
                max_words, current_filter, previous_filters
            ):
                yield _pack_buckets(lang, 1, *phrase_counts)
    # The Python worker outlives the task, and Arrow would otherwise hold its peak memory while the JVM runs scoring.
    pa.default_memory_pool().release_unused()


def _compute_filter_keys(filters: Sequence[Broadcast], batches: Batches) -> Batches:
    """Yield each phrase's Bloom filter `key` and a `missed` flag, set if the key is absent from the latest filter."""
    for lang, phrases in _group_by_language(batches, "phrase"):
        words = _EncodedWords(phrases.cast(pa.large_binary()).to_pylist(), lang)
        starts = words.firsts[:-1]
        lengths = np.diff(words.firsts)
        keys = words.keys[words.ids[starts]]
        for offset in range(1, lengths.max()):
            has_next_word = lengths > offset
            keys[has_next_word] = words.extended(
                keys[has_next_word], starts[has_next_word] + offset
            )
        missed = (
            ~filters[-1].value.passes(keys) if filters else np.ones(len(keys), bool)
        )
        yield pa.record_batch({"key": keys.view(np.int64), "missed": missed})


def _n_words() -> Column:
    return octet_length("phrase") - octet_length(replace("phrase", lit(" "))) + 1


@dataclass(frozen=True)
class FrequentPhrases:
    """`counts` has `lang`, `phrase` and `n`; the empty phrase holds the word total. `n_passes` counts full scans."""

    counts: DataFrame
    n_passes: int


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    sample_fraction: float = 0.25,
    filter_bits: int = 1 << 27,
    seed: int = 0,
) -> FrequentPhrases:
    """Find and count all phrases of up to `max_words` words that occur at least `min_count` times in a language.

    Only A to Z are lowercased. Texts are split into segments at `.,;:!?` and line breaks, then into words at spaces and
    tabs. A null `lang` becomes `und`, null and empty texts are ignored, and duplicate rows are each counted. Very long
    texts are processed in overlapping chunks. Only `text` and `lang` are read. Up to `max_words` Bloom filters of
    `filter_bits` bits are broadcast.
    """
    if min_count < 1 or max_words < 2 or not 0 <= sample_fraction <= 1:
        raise ValueError(
            "the count must be positive, phrases need two words, and the fraction must lie in [0, 1]"
        )
    spark = docs.sparkSession
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNDETERMINED)))
    texts = docs.select(lang.alias("lang"), clean_text().alias("text"))
    filters = []
    pass_results = []
    n_levels = min(
        ceil(log(estimated_bytes(docs) // BUCKET_BYTES + 2, FAN_OUT)), MAX_LEVELS
    )

    def count_frequent(df: DataFrame, max_length: int, at_least: int) -> DataFrame:
        packed = map_batches(
            df, partial(_count_phrases, max_length, tuple(filters)), _PACKED_SCHEMA
        )
        return _sum_buckets(packed, n_levels, at_least)

    with small_batches(spark):
        # Skip maximum-length phrases in the sample: they are never a prefix or suffix, so candidacy has no effect.
        sample_threshold = floor(THRESHOLD_FACTOR * sample_fraction * min_count)
        frequent_df = count_frequent(
            texts.sample(float(sample_fraction), seed), max_words - 1, sample_threshold
        )
        while len(pass_results) < max_words:
            extensible = frequent_df.filter(
                (col("phrase") != "") & (_n_words() < max_words)
            ).drop("n")
            with temporary_tables(spark) as store:
                # Counting and hashing in one task would need two Python workers, which both stay alive and hold memory.
                materialized = extensible if pass_results else store(extensible)
                keys = store(
                    map_batches(
                        materialized,
                        partial(_compute_filter_keys, tuple(filters)),
                        "key long, missed boolean",
                    )
                )
                if pass_results and keys.filter("missed").isEmpty():
                    break
                filters.append(
                    spark.sparkContext.broadcast(KeyFilter.with_bits(keys, filter_bits))
                )
            pass_results.append(
                materialize(
                    count_frequent(texts, max_words, min_count), "frequent-phrases"
                )
            )
            frequent_df = union_tables(*pass_results)
    for filter_bc in filters:
        filter_bc.destroy()
    return FrequentPhrases(frequent_df, len(pass_results))


def find_collocations(
    frequent: FrequentPhrases, per_language: int = 2_000, covered_percent: int = 50
) -> DataFrame:
    """Return the top collocations per language as `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    `score` is the minimum of floor(1,000,000 * a^2 / (l * r)) over all two-way splits of a phrase, where `a` counts the
    phrase and `l` and `r` count its left and right sides. Ties use the earliest split. `n` is the language's word count.
    A phrase is dropped if a longer frequent phrase containing it covers at least `covered_percent` of its occurrences.
    Rank ties are broken by descending `a`, then by the phrase's UTF-8 bytes. The result is empty if there are no
    frequent phrases, e.g. for an empty input table.
    """
    counts = frequent.counts
    key_cols = ["lang", "phrase"]
    candidates = counts.select(
        *key_cols, col("n").alias("a"), _n_words().alias("size")
    ).filter("size > 1")
    splits = candidates.selectExpr("*", "explode(sequence(1, size - 1)) AS k")
    split_counts = splits = splits.selectExpr(
        *key_cols,
        "a",
        "k",
        "substring_index(phrase, ' ', k) AS l_side",
        "substring_index(phrase, ' ', k - size) AS r_side",
    )
    for side in "lr":
        split_counts = lookup_join(
            split_counts,
            counts.toDF("lang", f"{side}_side", side),
            ["lang", f"{side}_side"],
            "inner",
            splits,
        )
    score_expr = (
        "cast(a AS decimal(19)) * a * 1000000 div (cast(l AS decimal(19)) * r) AS score"
    )
    min_scores = rank_within_groups(
        split_counts.selectExpr(*key_cols, "a", "k", "l", "r", score_expr),
        key_cols,
        ["score", "k"],
    ).filter("rank = 1")
    subphrases = (
        candidates.filter("size > 2")
        .selectExpr("*", "explode(sequence(2, size - 1)) AS length")
        .selectExpr("*", "explode(sequence(length, size)) AS last")
        .selectExpr(
            "lang",
            "substring_index(substring_index(phrase, ' ', last), ' ', -length) AS phrase",
            "a",
        )
    )
    with_coverage = min_scores.join(
        subphrases.groupBy(*key_cols).agg(F.max("a").alias("cover")), key_cols, "left"
    )
    filtered = materialize(
        with_coverage.filter(
            100 * coalesce("cover", lit(0)) < covered_percent * col("a")
        ),
        "candidates",
    )
    ranked = balanced_running_totals(
        filtered, ["lang"], [desc("score"), desc("a"), "phrase"], {"rank": lit(1)}
    )
    word_totals = materialize(
        counts.filter(col("phrase") == "").select("lang", "n"), "word-totals"
    )
    top_phrases = ranked.filter(col("rank") <= per_language).join(word_totals, "lang")
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
