"""Benchmark decontamination by size-partitioned MinHash containment search (based on Zhu et al., VLDB 2016).

A short test item has almost no Jaccard similarity with a long document that contains it. Items are therefore
partitioned by shingle count, in powers of two, and for each partition a document is sketched in windows of that many
shingles. If a document contains `s` of an item's `q` shingles, at any positions, each MinHash value of the item
collides with that of some window of `w` shingles with probability at least `s / (q + w - 1)`. This is about a quarter
regardless of length, and determines how many collisions a pair needs to become a candidate.

An item with fewer words than a shingle is treated as a single, shorter shingle. Each such length gets its own partition
with a window size of one, so the shingle's hash is the entire sketch.

The corpus is scanned once, and no document text is shuffled. Bounded-size Bloom filters prune MinHash values and
shingles that appear in no item. Spark joins the rest with the benchmark, which may be of any size, and verifies each
candidate pair with an exact count of shared shingles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, chain
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct, xxhash64

from starblend.llm.documents import clean_text, document_key, exclude_documents
from starblend.llm.key_filter import KeyFilter
from starblend.llm.texts import (
    ODD_MULTIPLIER,
    SpanHasher,
    Words,
    from_code_points,
    blocks,
    lengths_to_offsets,
    mix64,
    shingle_runs,
)
from starblend.llm.workers import Batches, map_batches
from starblend.operators.joins import many_to_many_join, lookup_join
from starblend.sources.scratch import materialize, temporary_tables

N_HASHES = 64
MIN_WINDOW_SIZE = 4
# Maximum false negative probability for a pair exactly at the threshold, provided there are enough hashes.
MISS_PROBABILITY = 1e-6

_PERMUTATIONS = mix64(np.arange(1, N_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
_ITEMS_SCHEMA = (
    "item struct<item_id:long,text_hash:long>, length int, window int, needed int, keys array<long>, "
    "shingles array<string>"
)
_PROBES_SCHEMA = "document struct<doc_id:long,text_hash:long>, keys array<long>, shingles array<string>"


@dataclass(frozen=True)
class _Shingles:
    """Word shingles of text chunks, each stored as a range of `words` and a hash. `offsets` marks chunk boundaries."""

    words: Words
    firsts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, length: int) -> "_Shingles":
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - length + 1, np.minimum(n_words, 1))
        offsets = lengths_to_offsets(counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            words.offsets[:-1] - offsets[:-1], counts
        )
        ends = starts + np.repeat(np.minimum(n_words, length), counts)
        word_hashes = SpanHasher(words.folded)(words.starts, words.ends)
        return cls(words, starts, ends, SpanHasher(word_hashes)(starts, ends), offsets)

    def spelled(self, indices: np.ndarray | slice) -> list[str]:
        return sorted(
            set(map(self.words.spelled, self.firsts[indices], self.ends[indices]))
        )

    def permuted(self) -> np.ndarray:
        """Return the permuted hashes, with one row per shingle and one column per MinHash permutation."""
        return self.hashes.astype(np.uint32)[:, None] * _PERMUTATIONS


def _keys(minhashes: np.ndarray, window: int) -> np.ndarray:
    """Encode MinHash values as join keys that can only match within the same size partition and permutation."""
    slots = np.arange(N_HASHES, dtype=np.uint64) + window.bit_length() * N_HASHES
    return ((minhashes | slots << 32) * ODD_MULTIPLIER).ravel()


def _window_keys(
    shingles: _Shingles, windows: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the join keys and per-chunk offsets for each window size. Windows are merged pairwise to get the next size."""
    minhashes = shingles.permuted()
    offsets = shingles.offsets
    size = 1
    while size < max(windows):
        counts = (np.diff(offsets) + 1) // 2
        merged_offsets = lengths_to_offsets(counts)
        left = 2 * np.arange(merged_offsets[-1]) + np.repeat(
            offsets[:-1] - 2 * merged_offsets[:-1], counts
        )
        right = np.minimum(left + 1, np.repeat(offsets[1:] - 1, counts))
        minhashes = np.minimum(
            minhashes.take(left, axis=0), minhashes.take(right, axis=0)
        )
        offsets = merged_offsets
        size = 2 * size
        if size in windows:
            yield _keys(minhashes, size), offsets * N_HASHES


@lru_cache(maxsize=4096)
def collisions_needed(n_shingles: int, window: int, threshold: float) -> int:
    """Return the number of MinHash collisions required for a candidate pair.

    This is the highest count that misses a pair at the threshold with at most `MISS_PROBABILITY`, but never below one.
    """
    prob = ceil(threshold * n_shingles - 1e-9) / (n_shingles + window - 1)
    pmf = (
        comb(N_HASHES, hits) * prob**hits * (1 - prob) ** (N_HASHES - hits)
        for hits in range(N_HASHES)
    )
    return max(1, sum(cdf <= MISS_PROBABILITY for cdf in accumulate(pmf)))


def _sketch_items(batches: Batches, shingle_words: int, threshold: float) -> Batches:
    for batch in batches:
        sketches = []
        for rows, chunks in blocks(batch["text"], lambda text: [text]):
            shingles = _Shingles.of(Words.of(chunks), shingle_words)
            permuted = shingles.permuted()
            for row, start, end in zip(rows, shingles.offsets, shingles.offsets[1:]):
                if not (shingle_texts := shingles.spelled(slice(start, end))):
                    continue
                if (
                    length := shingles.ends[start] - shingles.firsts[start]
                ) < shingle_words:
                    window = 1
                    min_collisions = 1
                    keys = shingles.hashes[start:end]
                else:
                    window = max(
                        MIN_WINDOW_SIZE, 1 << (len(shingle_texts) - 1).bit_length()
                    )
                    min_collisions = collisions_needed(
                        len(shingle_texts), window, threshold
                    )
                    keys = _keys(permuted[start:end].min(axis=0), window)
                sketches.append(
                    (
                        row,
                        keys.view(np.int64),
                        shingle_texts,
                        length,
                        window,
                        min_collisions,
                    )
                )
        if sketches:
            rows, keys, shingle_texts, *int_values = map(list, zip(*sketches))
            int_cols = {
                name: pa.array(values, pa.int32())
                for name, values in zip(("length", "window", "needed"), int_values)
            }
            yield pa.record_batch(
                {
                    "item": batch["item"].take(rows),
                    **int_cols,
                    "keys": keys,
                    "shingles": shingle_texts,
                }
            )


@dataclass(frozen=True)
class _BenchmarkFilter:
    """The benchmark's sketch parameters and Bloom filters, used to prefilter the corpus scan."""

    shingle_words: int
    windows: tuple[int, ...]
    short_lengths: tuple[int, ...]
    keys: KeyFilter
    shingles: KeyFilter

    def _split(self, text: bytes) -> Iterator[bytes]:
        runs = shingle_runs(
            text,
            self.shingle_words,
            lambda chunk: from_code_points(Words.of([chunk]).folded[1:-1]).encode(),
        )
        return map(b" ".join, runs)

    def _sketches(
        self, full_shingles: _Shingles, short_shingles: Sequence[_Shingles]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys that pass the Bloom filter, across all size partitions, and the chunk index of each."""
        keys, chunk_ids = [], []
        for partition_keys, offsets in chain(
            _window_keys(full_shingles, self.windows),
            ((s.hashes, s.offsets) for s in short_shingles),
        ):
            hit_indices = self.keys.passing(partition_keys)
            keys.append(partition_keys[hit_indices].view(np.int64))
            chunk_ids.append(np.searchsorted(offsets, hit_indices, side="right") - 1)
        return np.concatenate(keys), np.concatenate(chunk_ids)

    def _known(self, shingles: _Shingles, chunk_ids: np.ndarray) -> Iterator[list[str]]:
        """Yield the shingles that pass the Bloom filter for each of the given chunks."""
        hit_indices = self.shingles.passing(shingles.hashes)
        bounds = np.searchsorted(hit_indices, shingles.offsets)
        return (
            shingles.spelled(hit_indices[bounds[chunk_id] : bounds[chunk_id + 1]])
            for chunk_id in chunk_ids
        )

    def probe(self, batches: Batches) -> Batches:
        """Yield the keys and shingles that pass the Bloom filters, for each document or chunk that has both."""
        for batch in batches:
            for rows, chunks in blocks(batch["text"], self._split):
                words = Words.of(chunks)
                full_shingles, *short_shingles = all_shingles = [
                    _Shingles.of(words, n)
                    for n in (self.shingle_words, *self.short_lengths)
                ]
                keys, chunk_ids = self._sketches(full_shingles, short_shingles)
                candidate_ids = np.unique(chunk_ids)
                by_chunk = zip(
                    candidate_ids,
                    *(
                        self._known(shingles, candidate_ids)
                        for shingles in all_shingles
                    ),
                )
                if hits := {
                    chunk_id: list(chain(*matches))
                    for chunk_id, *matches in by_chunk
                    if any(matches)
                }:
                    yield pa.record_batch(
                        {
                            "document": batch["document"].take(rows[list(hits)]),
                            "keys": [
                                np.unique(keys[chunk_ids == chunk_id])
                                for chunk_id in hits
                            ],
                            "shingles": list(hits.values()),
                        }
                    )


def _hash_shingles(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        for _, chunks in blocks(batch["text"], lambda text: [text]):
            yield pa.record_batch(
                {
                    "key": _Shingles.of(Words.of(chunks), shingle_words).hashes.view(
                        np.int64
                    )
                }
            )


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the verified (`document`, `item`) pairs with their `containment`."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must lie in (0, 1]"
        )
    spark = docs_df.sparkSession
    item = struct(
        col("item_id").cast("long").alias("item_id"),
        xxhash64("text").alias("text_hash"),
    )
    texts_df = benchmark_df.select(
        item.alias("item"), clean_text().alias("text")
    ).distinct()
    with temporary_tables(spark) as materialize_temp:
        sketch = partial(
            _sketch_items, shingle_words=shingle_words, threshold=threshold
        )
        items_df = materialize_temp(map_batches(texts_df, sketch, _ITEMS_SCHEMA))
        partitions = items_df.groupBy("length", "window").count().collect()
        item_keys_df = items_df.select("item", "needed", explode("keys").alias("key"))
        hashes_df = map_batches(
            texts_df, partial(_hash_shingles, shingle_words=shingle_words), "key long"
        )
        prefilter = _BenchmarkFilter(
            shingle_words,
            tuple(window for length, window, _ in partitions if length == shingle_words)
            or (MIN_WINDOW_SIZE,),
            tuple(length for length, _, _ in partitions if length < shingle_words),
            KeyFilter.of(
                item_keys_df, N_HASHES * sum(count for _, _, count in partitions)
            ),
            KeyFilter.of(
                hashes_df, sum(window * count for _, window, count in partitions)
            ),
        )
        broadcast_filter = spark.sparkContext.broadcast(prefilter)
        corpus_df = docs_df.select(document_key(docs_df), clean_text().alias("text"))
        probes_df = materialize_temp(
            map_batches(
                corpus_df,
                lambda batches: broadcast_filter.value.probe(batches),
                _PROBES_SCHEMA,
            )
        )
        doc_keys_df = probes_df.select(
            "document", "document.doc_id", explode("keys").alias("key")
        )
        collisions_df = many_to_many_join(
            doc_keys_df, item_keys_df.select("*", "item.item_id"), ["key"]
        )
        counts_df = collisions_df.groupBy("document", "item", "needed").count()
        candidates_df = materialize_temp(
            counts_df.filter("count >= needed").select(
                "document", "document.doc_id", "item"
            )
        )
        return materialize(
            _verify_candidates(candidates_df, probes_df, items_df).filter(
                col("containment") >= threshold
            ),
            "matches",
        )


def _verify_candidates(
    candidates_df: DataFrame, probes_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Compute each candidate's exact containment by comparing the item's distinct shingles as strings."""
    item_shingles_df = lookup_join(
        candidates_df, items_df.select("item", "shingles"), ["item"], "inner"
    )
    item_shingles_df = item_shingles_df.select(
        "document",
        "item",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    doc_shingles_df = probes_df.select("document", explode("shingles").alias("shingle"))
    matched_df = item_shingles_df.join(
        doc_shingles_df, ["document", "shingle"], "left_semi"
    )
    return matched_df.groupBy("document", "item").agg(
        (F.count("*") / F.max("size")).alias("containment")
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` where a document has at least `threshold` of an item's shingles.

    `benchmark_df` must have `item_id` and `text`. Words are case-insensitive runs of letters and digits, or single
    characters in scripts without spaces. An item shorter than a shingle matches wherever all its words appear
    consecutively. Null texts and texts without words match nothing, and either table may be empty. Very long texts are
    searched in overlapping chunks. Duplicate documents or items are reported once, and null ids are treated like any
    other id.
    """
    return _find_matches(docs_df, benchmark_df, shingle_words, threshold).select(
        "document.doc_id", "item.item_id", "containment"
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    return exclude_documents(
        docs_df,
        _find_matches(docs_df, benchmark_df, shingle_words, threshold).select(
            "document"
        ),
    )
