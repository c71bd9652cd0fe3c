"""Approximate maximum inner product search over learned partitions.

Each row is indexed in the partition that the router ranks highest. Each query probes several of its top-ranked
partitions and is scored exactly against their rows. The probe count is calibrated by running a brute-force search on a
sample of the queries and finding how many partitions they need to reach the target recall. Clustered vectors need few
probes, while unstructured vectors need many.

Adjacent partitions are grouped into *packs* of about one tile of rows. A query is shuffled once to each pack it probes,
along with the partitions to search there, and produces one neighbor list per pack. Large packs are split into multiple
tiles, as are their queries. Queries run in waves, so the query replicas in a shuffle never far outnumber the rows.
"""

import io
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from starblend.llm.routing import (
    BLOCK_CELLS,
    Router,
    fit_classifiers,
    rank_within_group,
    single_class_classifiers,
)
from starblend.llm.storage import create_output_folder
from starblend.llm.texts import lengths_to_offsets
from starblend.llm.workers import Batches, map_batches, map_column
from starblend.operators.joins import union_tables
from starblend.operators.ordering import top_k
from starblend.session import shuffle_partitions
from starblend.sources import files
from starblend.sources.scratch import materialize, temporary_tables

MIN_SAMPLE_ROWS_PER_PARTITION = 32
# Caps the broadcast router at about 128 MB, e.g. 21,800 partitions of 768-dimensional vectors.
MAX_ROUTER_CELLS = 1 << 24
TILE_BYTES = 16 << 20
# Query replicas allowed per indexed row in each wave. The limit is never less than one tile.
WAVE_COPIES_PER_ROW = 1

_NEIGHBORS_SCHEMA = "query_id long, vec_id long, partition int, score double"
_PROBES_TYPE = pa.list_(
    pa.struct({"pack": pa.int32(), "partitions": pa.list_(pa.int32())})
)


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for valid rows, deduplicated by id.

    Drops null ids and vectors that are null, all zeros, or contain a null or non-finite component. For duplicate ids,
    keeps the lexicographically greatest vector.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid_df = embeddings.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to `width`."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix[:, :width])


def _find_nearest(queries: pa.Table, rows: pa.Table, width: int, k: int) -> pa.Table:
    """Return `query_id`, `vec_id`, `partition` and `score` for each query's `k` nearest rows, excluding self-matches.

    Candidates are selected with a matrix product. Its rounding error depends on a row's position in the matrix, so
    the final scores are recomputed in component order to make identical vectors tie exactly.
    """
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors = _matrix(rows["embedding"], width)
    # Only the first k copies of a vector can be in the top k. Keep one extra in case one of them is the query itself.
    eligible = np.flatnonzero(
        rank_within_group(vectors.view(f"V{8 * width}").ravel()) <= k
    )
    ids, vectors = ids[eligible], vectors[eligible]
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _matrix(queries["embedding"], width)
    tolerance = (
        4
        * width
        * np.finfo(float).eps
        * np.abs(query_vectors).sum(axis=1)
        * np.abs(vectors).max(initial=0)
    )
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    block_size = max(1, BLOCK_CELLS // max(len(ids), 1))
    for start in range(0, len(query_vectors) if len(ids) else 0, block_size):
        block = slice(start, start + block_size)
        is_not_self = query_ids[block, None] != ids
        approx_scores = np.where(is_not_self, query_vectors[block] @ vectors.T, -np.inf)
        cutoff = (
            np.partition(approx_scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            - tolerance[block]
        )
        query_idx, row_idx = np.nonzero(
            is_not_self & (approx_scores >= cutoff[:, None])
        )
        query_idx, scores = query_idx + start, np.zeros(len(query_idx))
        for component in range(width):
            scores += query_vectors[query_idx, component] * vectors[row_idx, component]
        order = np.lexsort((row_idx, -scores, query_idx))
        top_idx = order[rank_within_group(query_idx[order]) < k]
        results.append(
            (query_idx[top_idx], eligible[row_idx[top_idx]], scores[top_idx])
        )
    query_idx, row_idx, scores = map(np.concatenate, zip(*results))
    neighbors = {name: rows[name].take(row_idx) for name in ("vec_id", "partition")}
    return pa.table({"query_id": query_ids[query_idx], **neighbors, "score": scores})


def _find_nearest_in_partitions(
    queries: pa.Table, rows: pa.Table, width: int, k: int
) -> pa.Table:
    """Like `_find_nearest`, but restrict each query to the rows in its `partitions`."""

    def merge_top_k(tables: list[pa.Table]) -> pa.Table:
        ordered = pa.concat_tables(tables).sort_by(
            [("score", "descending"), ("vec_id", "ascending")]
        )
        return ordered.filter(rank_within_group(ordered["query_id"].to_numpy()) < k)

    probe_lists = queries["partitions"].combine_chunks()
    row_partitions = rows["partition"].to_numpy()
    query_idx = probe_lists.value_parent_indices().to_numpy()
    probes = probe_lists.flatten().to_numpy()
    queries = queries.drop_columns("partitions").combine_chunks()
    rows = rows.combine_chunks()
    results = [_find_nearest(queries[:0], rows[:0], width, k)]
    for partition in np.intersect1d(probes, row_partitions):
        results.append(
            _find_nearest(
                queries.take(query_idx[probes == partition]),
                rows.filter(row_partitions == partition),
                width,
                k,
            )
        )
        if sum(map(len, results)) > BLOCK_CELLS:
            results = [merge_top_k(results)]
    return merge_top_k(results)


def _top_k_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k)


def _sample_sort_keys(salt: str, seed: int) -> list[Column]:
    """Return sort keys for a seeded pseudorandom ordering, so that any prefix is a random sample."""
    return [xxhash64(lit(salt), lit(seed), "vec_id"), col("vec_id")]


def _sample_vectors(vectors: DataFrame, n_rows: int, salt: str, seed: int) -> pa.Table:
    """Collect a seeded sample of at most `n_rows` materialized vectors. Only the ids are sorted."""
    ids = vectors.select("vec_id").orderBy(*_sample_sort_keys(salt, seed)).limit(n_rows)
    return (
        vectors.join(broadcast(ids), "vec_id")
        .select("vec_id", "embedding")
        .toArrow()
        .sort_by("vec_id")
    )


def _count_by(rows: DataFrame, number: str, n_groups: int) -> np.ndarray:
    group_counts = rows.groupBy(number).count().toArrow()
    counts = np.zeros(n_groups, np.int64)
    counts[group_counts[number].to_numpy()] = group_counts["count"].to_numpy()
    return counts


def _assign_partitions(vectors: DataFrame, router: Router) -> DataFrame:
    """Add a `partition` column with the router's assignment for each vector."""
    router_bc = vectors.sparkSession.sparkContext.broadcast(router)

    def assign_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            router_bc.value.place(_matrix(batch, router_bc.value.width)), pa.int32()
        )

    return vectors.withColumn(
        "partition", map_column(col("embedding"), assign_batch, "int")
    )


def _fit_regions(
    vectors: DataFrame,
    assignments: DataFrame,
    n_partitions: np.ndarray,
    width: int,
    sample_rows: int,
    seed: int,
) -> list[np.ndarray]:
    """Fit classifiers that split each region into its `n_partitions`, each in a task on up to `sample_rows` vectors."""
    classifiers = [single_class_classifiers(width)] * len(n_partitions)
    regions_to_split = np.flatnonzero(n_partitions > 1).tolist()

    def fit_region(sample: pa.Table) -> pa.Table:
        region = sample["partition"][0].as_py()
        fitted = fit_classifiers(
            _matrix(sample.sort_by("vec_id")["embedding"], width),
            n_partitions[region],
            seed,
        )
        return pa.table({"region": [region], "weights": [fitted.tobytes()]})

    if regions_to_split:
        members = assignments.filter(col("partition").isin(regions_to_split))
        samples = vectors.join(
            top_k(
                members, ["partition"], _sample_sort_keys("divide", seed), sample_rows
            ),
            "vec_id",
        )
        for region, weights in (
            samples.groupBy("partition")
            .applyInArrow(fit_region, "region long, weights binary")
            .collect()
        ):
            classifiers[region] = np.frombuffer(weights, np.float32).reshape(
                2, width + 1, -1
            )
    return classifiers


def _fit_router(vectors: DataFrame, sample_rows: int, seed: int) -> Router:
    """Fit regions on a sample, then split each into partitions in proportion to its row count."""
    n_rows, width = vectors.agg(
        count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    target_partitions = min(ceil(sqrt(n_rows) / 2), MAX_ROUTER_CELLS // (width + 1))
    sample = _matrix(
        _sample_vectors(vectors, sample_rows, "fit", seed)["embedding"], width
    )
    n_regions = max(
        1, min(target_partitions, len(sample) // MIN_SAMPLE_ROWS_PER_PARTITION)
    )
    regions = fit_classifiers(sample, n_regions, seed)
    with temporary_tables(vectors.sparkSession) as store:
        assignments = store(
            _assign_partitions(
                vectors,
                Router.of(regions, [single_class_classifiers(width)] * n_regions),
            ).drop("embedding")
        )
        sizes = _count_by(assignments, "partition", n_regions)
        max_partitions = np.minimum(sizes, sample_rows) // MIN_SAMPLE_ROWS_PER_PARTITION
        n_partitions = np.minimum(
            np.rint(sizes / max(n_rows, 1) * target_partitions).astype(int),
            max_partitions,
        )
        # Downsample each region to about twice the sample size so that no single task has to sort an entire region.
        sample_fraction = lit(2 * sample_rows / sizes.clip(1))[col("partition")]
        downsampled = assignments.filter(
            _sample_sort_keys("divide", seed)[0] / 2.0**64 + 0.5 <= sample_fraction
        )
        return Router.of(
            regions,
            _fit_regions(vectors, downsampled, n_partitions, width, sample_rows, seed),
        )


@dataclass(frozen=True)
class SearchResult:
    """Result of a vector search. `neighbors` has columns `query_id`, `rank`, `vec_id` and `score`.

    `recall` is exact for the queries used to calibrate `n_probes` and estimated from a holdout sample for the rest.
    """

    neighbors: DataFrame
    n_probes: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A vector index: materialized `rows` with their `partition`, the router that assigned it, and partition sizes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, sample_rows: int = 16_384, seed: int = 0
    ) -> "VectorIndex":
        """Index the output of `filter_valid_vectors`, fitting each router classifier on at most `sample_rows` vectors.

        The partition count grows with the square root of the row count, capped by `MAX_ROUTER_CELLS` and by the square
        of the count that one sample supports. Shorter vectors are treated as zero-padded.
        """
        with temporary_tables(embeddings.sparkSession) as store:
            vectors = store(filter_valid_vectors(embeddings))
            router = _fit_router(vectors, sample_rows, seed)
            rows = materialize(_assign_partitions(vectors, router), "vectors")
        return cls(rows, router, _count_by(rows, "partition", router.n_partitions))

    def save(self, folder: str) -> None:
        """Save the index to a new folder. The router is written last, so a partially written index can't be loaded."""
        spark = self.rows.sparkSession
        buffer = io.BytesIO()
        create_output_folder(spark, folder)
        self.rows.write.parquet(f"{folder}/rows")
        np.savez(buffer, sizes=self.sizes, **vars(self.router))
        files.write_bytes(spark, f"{folder}/router.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        """Load an index written by `save`."""
        arrays = dict(
            np.load(io.BytesIO(files.read_bytes(spark, f"{folder}/router.npz")))
        )
        sizes = arrays.pop("sizes")
        return cls(spark.read.parquet(f"{folder}/rows"), Router(**arrays), sizes)

    def exact_search(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact nearest neighbors of a small set of queries in one full scan."""
        queries_bc = self.rows.sparkSession.sparkContext.broadcast(queries)
        width = self.router.width

        def scan(batches: Batches) -> Batches:
            for batch in batches:
                yield from _find_nearest(
                    queries_bc.value, pa.table(batch), width, k
                ).to_batches()

        return _top_k_neighbors(map_batches(self.rows, scan, _NEIGHBORS_SCHEMA), k)

    def recall_by_probes(self, queries: pa.Table, k: int) -> np.ndarray:
        """Return the recall for a small set of queries when probing their top 1, 2, ... partitions."""
        ground_truth = (
            self.exact_search(queries, k).select("query_id", "partition").toArrow()
        )
        if not len(ground_truth):
            return np.ones(len(self.sizes))
        query_ids = ground_truth["query_id"].to_numpy()
        neighbor_partitions = ground_truth["partition"].to_numpy()
        rankings = self.router.rankings(
            _matrix(queries["embedding"], self.router.width)
        )
        hits_by_rank = sum(
            np.bincount(
                neighbor_partitions[query_ids == query_id], minlength=len(self.sizes)
            )[ranking]
            for query_id, ranking in zip(queries["vec_id"].to_numpy(), rankings)
        )
        return hits_by_rank.cumsum() / len(ground_truth)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        sample_queries: int = 512,
        seed: int = 0,
    ) -> SearchResult:
        """Find each valid query's `k` approximate nearest neighbors (all rows if fewer), excluding its own id.

        The score is the double-precision inner product, with ties broken by ascending `vec_id`. Only `vec_id` and
        `embedding` are read. Returns no neighbors if there are no valid queries or indexed rows.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and the recall must lie in (0, 1]")
        with temporary_tables(queries.sparkSession) as store:
            valid_queries = store(filter_valid_vectors(queries))
            calibration = _sample_vectors(valid_queries, sample_queries, "choose", seed)
            n_queries = valid_queries.count()
            recalls = self.recall_by_probes(calibration, k)
            n_probes = int(np.searchsorted(recalls, recall)) + 1
            if n_queries > len(calibration):
                holdout = valid_queries.filter(
                    ~col("vec_id").isin(calibration["vec_id"].to_pylist())
                )
                holdout_recalls = self.recall_by_probes(
                    _sample_vectors(holdout, sample_queries, "measure", seed), k
                )
                recalls = np.average(
                    [recalls, holdout_recalls],
                    axis=0,
                    weights=[len(calibration), n_queries - len(calibration)],
                )
            tile_rows = max(1, TILE_BYTES // (8 * max(self.router.width, 4 * k)))
            packs = np.unique(
                lengths_to_offsets(self.sizes)[:-1] // tile_rows, return_inverse=True
            )[1].astype(np.int32)
            routed = materialize(
                valid_queries.withColumn("probes", self._route(packs, n_probes, k)),
                "queries",
            )
        n_replicas = routed.agg(F.sum(size("probes"))).first()[0] or 1
        n_waves = ceil(
            n_replicas / max(WAVE_COPIES_PER_ROW * self.sizes.sum(), tile_rows)
        )
        wave_col = pmod(xxhash64(lit("wave"), "vec_id"), lit(n_waves))
        results = []
        for wave_id in range(n_waves):
            probes = routed.filter(wave_col == wave_id).select(
                "vec_id", "embedding", inline("probes")
            )
            results.append(
                materialize(
                    _top_k_neighbors(self._compare(probes, packs, tile_rows, k), k),
                    "neighbors",
                )
            )
        neighbors = union_tables(*results).select("query_id", "rank", "vec_id", "score")
        return SearchResult(neighbors, n_probes, float(recalls[n_probes - 1]))

    def _route(self, packs: np.ndarray, n_probes: int, k: int) -> Column:
        """Group each query's top `n_probes` partitions by `pack`, adding more if needed to cover `k` other rows."""
        routing_bc = self.rows.sparkSession.sparkContext.broadcast(
            (self.router, self.sizes, packs)
        )

        def route_batch(batch: pa.Array) -> pa.Array:
            (router, sizes, partition_to_pack), probes = routing_bc.value, []
            for ranking in router.rankings(_matrix(batch, router.width)):
                top_partitions = ranking[
                    : max(
                        n_probes,
                        np.searchsorted(sizes[ranking].cumsum(), k, side="right") + 1,
                    )
                ]
                top_partitions = np.sort(
                    top_partitions[sizes[top_partitions] > 0]
                ).astype(np.int32)
                pack_ids, starts = np.unique(
                    partition_to_pack[top_partitions], return_index=True
                )
                probes.append(list(zip(pack_ids, np.split(top_partitions, starts[1:]))))
            return pa.array(probes, _PROBES_TYPE)

        return map_column(
            col("embedding"),
            route_batch,
            "array<struct<pack:int,partitions:array<int>>>",
        )

    def _compare(
        self, probes: DataFrame, packs: np.ndarray, tile_rows: int, k: int
    ) -> DataFrame:
        """Score every query tile against every row tile in each probed pack. Rows in other packs aren't shuffled."""
        spark = probes.sparkSession
        width = self.router.width
        sizes = np.bincount(packs, self.sizes).astype(np.int64)
        query_counts = _count_by(probes, "pack", len(sizes))[packs]
        n_tiles = {
            "query_tile": query_counts // tile_rows + 1,
            "row_tile": np.maximum(sizes[packs] // tile_rows, 1),
        }
        # Safe to broadcast: one small row per partition, and the router's partition count is bounded.
        plan = pa.table(
            {
                "partition": np.arange(len(packs), dtype=np.int32),
                "pack": packs,
                **n_tiles,
            }
        )
        plan = spark.createDataFrame(plan.filter(query_counts > 0))

        def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
            df = df.withColumn(salt_col, pmod(xxhash64("vec_id"), col(salt_col)))
            df = df.withColumn(
                replica_col, explode(sequence(lit(0), col(replica_col) - 1))
            )
            return df.repartition(shuffle_partitions(spark), "pack", *n_tiles).groupBy(
                "pack", *n_tiles
            )

        query_groups = group_by_tile(
            probes.join(broadcast(plan.drop("partition").distinct()), "pack"),
            "query_tile",
            "row_tile",
        )
        cogrouped = query_groups.cogroup(
            group_by_tile(
                self.rows.join(broadcast(plan), "partition"), "row_tile", "query_tile"
            )
        )
        return cogrouped.applyInArrow(
            lambda queries, rows: _find_nearest_in_partitions(queries, rows, width, k),
            _NEIGHBORS_SCHEMA,
        )
