"""Near-duplicate detection using 64-bit SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within the Hamming radius share a variant that is at most half the radius from each. Every distinct
fingerprint therefore emits its variants within half the radius, and one shuffle groups them by variant. Fingerprints
are deduplicated first, so group size is bounded by the size of a Hamming ball: 65 for a search radius of 2.

Each fingerprint in a group is paired with the one nearest to the variant. Whenever two fingerprints are within the
radius, both are within the radius of that nearest one, so these edges give the same connected components as an
all-pairs comparison.
"""

from collections.abc import Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    sequence,
    struct,
)
from xxhash import xxh64_intdigest

from starblend.llm.documents import document_key, only, exclude_documents
from starblend.llm.texts import shingle_runs
from starblend.llm.workers import map_column
from starblend.operators.components import connected_components
from starblend.operators.joins import lookup_join, repartition_if_small
from starblend.sources.scratch import materialize, temporary_tables

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Expanding to half of this Hamming distance generates 43,745 variants per fingerprint.
MAX_DISTANCE = 6


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary())):
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        n_shingles = 0
        for words in shingle_runs(text.as_py() or b"", shingle_words, bytes.lower):
            hashes = _hash_shingles(words, min(shingle_words, len(words)))
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.int32)
            )
            n_shingles += len(hashes)
        majority_bits[row] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(majority_bits).view("<i8"))


def _hash_shingles(words: Sequence[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the full text's SimHash as a signed long: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased, and every occurrence of a shingle counts. Text with fewer
    than `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_column(
        text.cast("string"),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )


def find_fingerprint_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`high` > `low`) between fingerprints within a Hamming distance of `max_distance`.

    Input `fingerprint` values must be distinct. The edges give the same connected components as all matching pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must lie in [0, {MAX_DISTANCE}], not {max_distance}"
        )
    masks_df = fingerprints_df.select(
        "fingerprint",
        lit(0).cast("long").alias("flips"),
        lit(FINGERPRINT_BITS).alias("bit"),
    )
    for _ in range((max_distance + 1) // 2):
        # Flip bits in descending order, with -1 as a stop sentinel, so each variant is generated exactly once.
        next_bit = explode(sequence(lit(-1), greatest(col("bit") - 1, lit(-1))))
        flip_mask = expr("IF(bit < 0, flips, flips | shiftleft(1L, bit))")
        masks_df = masks_df.withColumn("bit", next_bit).withColumn("flips", flip_mask)
    variants_df = masks_df.select(expr("fingerprint ^ flips").alias("variant"), "flips")
    nearest_first = Window.partitionBy("variant").orderBy(bit_count("flips"), "flips")
    candidates_df = variants_df.withColumn(
        "hub",
        first("flips").over(nearest_first.rowsBetween(Window.unboundedPreceding, 0)),
    )
    matches_df = candidates_df.filter(
        bit_count(expr("flips ^ hub")).between(1, max_distance)
    )
    endpoints = expr("variant ^ flips"), expr("variant ^ hub")
    return matches_df.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    ).distinct()


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document`, `fingerprint` and `keeper` (its component's first document, null for singletons)."""
    fingerprints_df = docs.select(
        document_key(docs),
        fingerprint(docs["text"], shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    with temporary_tables(docs.sparkSession) as materialize_temp:
        sort_key = struct(col("document.doc_id").isNull().alias("nameless"), "document")
        distinct_df = materialize_temp(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first"), count("*").alias("n")
            )
        )
        vertices_df = repartition_if_small(
            distinct_df.select("fingerprint"),
            growth=FINGERPRINT_BITS ** ((max_distance + 1) // 2),
        )
        roots_df = connected_components(
            find_fingerprint_edges(vertices_df, max_distance)
        ).toDF("fingerprint", "root")
        roots_df = roots_df.union(
            roots_df.select("root").distinct().select("root", "root")
        )
        duplicates_df = distinct_df.join(roots_df, "fingerprint", "left").filter(
            "n > 1 OR root IS NOT NULL"
        )
        components_df = materialize_temp(
            duplicates_df.select(
                "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
            )
        )
        representatives_df = components_df.groupBy("root").agg(
            F.min("first")["document"].alias("keeper")
        )
        representatives_df = materialize(
            lookup_join(components_df, representatives_df, ["root"]).select(
                "fingerprint", "keeper"
            ),
            "keepers",
        )
    return lookup_join(
        fingerprints_df.select("*", "document.*"), representatives_df, ["fingerprint"]
    )


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest `doc_id` in its connected component.

    Fingerprints, including those of blank texts, are connected if they differ in at most `max_distance` bits.
    Duplicate rows are preserved. A row with a null id gets its component's id, which is null only if no member has an
    id. Very long texts are hashed in overlapping chunks. Empty input returns an empty DataFrame.
    """
    component_id = coalesce("keeper.doc_id", "doc_id").alias("component_id")
    return _assign_representatives(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the row with the smallest `doc_id` and all its columns."""
    members_df = _assign_representatives(docs, shingle_words, max_distance).filter(
        col("keeper").isNotNull()
    )
    counts_df = members_df.groupBy(
        "document", (col("document") == col("keeper")).alias("stays")
    ).count()
    duplicates_df = materialize(
        counts_df.filter("NOT stays OR count > 1").drop("count"), "surplus"
    )
    unique_df = exclude_documents(docs, duplicates_df)
    repeated_representatives_df = duplicates_df.filter("stays")
    return (
        unique_df
        if repeated_representatives_df.isEmpty()
        else unique_df.union(
            only(docs, repeated_representatives_df).dropDuplicates(["doc_id", "text"])
        )
    )
