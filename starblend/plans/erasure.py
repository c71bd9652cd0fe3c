"""Erase users from the stored activity tables and remove their contribution to the stored business metrics.

The tables are sorted by user, so a user's rows span few files. An erasure rewrites only those files and the metrics
(copy-on-write), then commits a new manifest listing the live files. Erasures are atomic for readers, and one that
fails before the manifest is replaced can safely be retried.
"""

import posixpath
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index

from starblend.operators.features import item_reaction_means, item_tip_features
from starblend.operators.joins import lookup_join, union_tables
from starblend.operators.ratings import ITEM, PAIR, USER, mean_ratings
from starblend.session import side_by_side
from starblend.sources import files
from starblend.sources.scratch import temporary_tables

ACTIVITY_TABLES = ("ratings", "score_pairs", "reviews", "tips")
METRICS_TABLE = "figures"

_MATCH_FLAG = "is_listed"


def compute_business_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each business's total row count (`n_kept`), mean rating and votes, and tip and tipper counts."""
    metrics = union_tables(
        union_tables(*(tables[name].select(ITEM) for name in ACTIVITY_TABLES))
        .groupBy(ITEM)
        .agg(count("*").alias("n_kept")),
        mean_ratings(tables["ratings"], ITEM).drop("n_ratings"),
        item_reaction_means(tables["reviews"]).drop("n_reviews"),
        item_tip_features(tables["tips"]),
    )
    return metrics.groupBy(ITEM).agg(
        *(F.max(name).alias(name) for name in metrics.columns if name != ITEM)
    )


def _filter_by_ids(df: DataFrame, ids: DataFrame, wanted: bool = True) -> DataFrame:
    """Semi-join `df` to a stored table of distinct ids, or anti-join if `wanted` is false. Null ids never match."""
    flagged = lookup_join(df, ids.withColumn(_MATCH_FLAG, lit(True)), ids.columns)
    return flagged.filter(col(_MATCH_FLAG).isNotNull() == wanted).drop(_MATCH_FLAG)


class ActivityStore:
    """A directory holding the `ACTIVITY_TABLES` and their `METRICS_TABLE`. Supports one writer at a time.

    Files superseded by an erasure still contain the erased rows. Those written by this instance are deleted
    immediately. Files from other runs are never deleted; `superseded_files` lists them for the storage administrator.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir.rstrip("/")
        self._manifest = f"{base_dir}/manifest.json"
        self._own_versions: dict[str, files.Workspace] = {}

    def exists(self) -> bool:
        """Return whether the store has been created."""
        return files.exists(self._spark, self._manifest)

    def create(self, tables: Mapping[str, DataFrame]) -> None:
        """Write all rows and columns of the four tables, along with their derived metrics."""
        if self.exists():
            raise FileExistsError(f"{self._folder} holds a store already")
        sorted_tables = {name: tables[name].orderBy(*PAIR) for name in ACTIVITY_TABLES}
        metrics = compute_business_metrics(tables)
        metrics = metrics.select(
            ITEM, lit(0).cast("bigint").alias("n_erased"), *metrics.columns[1:]
        )
        self._commit(
            self._write({**sorted_tables, METRICS_TABLE: metrics}), superseded=[]
        )

    def read(self, name: str) -> DataFrame:
        """Read an activity table or the metrics table, where `n_erased` is the cumulative count of erased rows."""
        return self._scan(files.read_json(self._spark, self._manifest)["live"][name])

    def superseded_files(self) -> list[str]:
        """List the superseded files that still exist. An erasure is physically complete once none remain."""
        paths = (
            f"{self._folder}/{name}"
            for name in files.read_json(self._spark, self._manifest)["superseded"]
        )
        return [path for path in paths if files.exists(self._spark, path)]

    def users_without_account(self, user_profiles: DataFrame) -> DataFrame:
        """Return the stored `user_id`s that have no matching profile."""
        active_users = (
            union_tables(*(self.read(name).select(USER) for name in ACTIVITY_TABLES))
            .dropna()
            .distinct()
        )
        return active_users.join(
            user_profiles.select(USER).distinct(), USER, "left_anti"
        )

    def erase(self, users: DataFrame) -> None:
        """Delete all rows for the given `user_id`s. Idempotent: nothing is written if no rows match."""
        live = files.read_json(self._spark, self._manifest)["live"]
        with temporary_tables(self._spark) as write_temp:
            ids = write_temp(users.select(USER).dropna().distinct())
            file_col = substring_index("_metadata.file_path", "/", -3).alias("file")
            matches = union_tables(
                *(
                    _filter_by_ids(self._scan(live[name]).select(*PAIR, file_col), ids)
                    for name in ACTIVITY_TABLES
                )
            )
            matches = write_temp(matches.groupBy("file", ITEM).count())
            if not (
                affected_files := {
                    row.file for row in matches.select("file").distinct().collect()
                }
            ):
                return
            stale = {
                name: paths
                for name in ACTIVITY_TABLES
                if (paths := sorted(affected_files.intersection(live[name])))
            }
            rewritten = self._write(
                {
                    name: _filter_by_ids(self._scan(paths), ids, wanted=False)
                    for name, paths in stale.items()
                }
            )
            new_live = {
                name: sorted(set(live[name]) - affected_files) + rewritten.get(name, [])
                for name in ACTIVITY_TABLES
            }
            erased_counts = write_temp(
                matches.groupBy(ITEM).agg(F.sum("count").alias("n_lost"))
            )
            new_live |= self._write(
                {
                    METRICS_TABLE: self._figures_after(
                        erased_counts, self._scan(live[METRICS_TABLE]), new_live
                    )
                }
            )
        self._commit(
            new_live,
            [
                path
                for paths in (*stale.values(), live[METRICS_TABLE])
                for path in paths
            ],
        )

    def _figures_after(
        self,
        erased_counts: DataFrame,
        old_metrics: DataFrame,
        live: Mapping[str, list[str]],
    ) -> DataFrame:
        """Recompute the affected businesses' metrics. Subtracting an extreme value would leave rounding error."""
        affected_ids = erased_counts.select(ITEM)
        recomputed = compute_business_metrics(
            {
                name: _filter_by_ids(self._scan(live[name]), affected_ids)
                for name in ACTIVITY_TABLES
            }
        )
        erased_totals = old_metrics.join(erased_counts, ITEM).select(
            ITEM, (col("n_erased") + col("n_lost")).alias("n_erased")
        )
        updated = erased_totals.join(recomputed, ITEM, "left").fillna({"n_kept": 0})
        return old_metrics.join(affected_ids, ITEM, "left_anti").unionByName(updated)

    def _scan(self, relative_paths: list[str]) -> DataFrame:
        return self._spark.read.parquet(
            *(f"{self._folder}/{path}" for path in relative_paths)
        )

    def _write(self, tables: Mapping[str, DataFrame]) -> dict[str, list[str]]:
        """Write the tables to a new version and return their file paths as `version/table/file`."""
        workspace = files.Workspace(self._spark, self._folder, "version")
        self._own_versions[posixpath.basename(workspace.path)] = workspace

        def write_table(name: str) -> list[str]:
            tables[name].write.parquet(table_dir := f"{workspace.path}/{name}")
            return [
                path.removeprefix(f"{self._folder}/")
                for path in files.list_part_files(self._spark, table_dir)
            ]

        return dict(
            zip(
                tables,
                side_by_side(
                    self._spark, (partial(write_table, name) for name in tables)
                ),
            )
        )

    def _commit(self, live: Mapping[str, list[str]], superseded: list[str]) -> None:
        pending_deletion = self.superseded_files() if superseded else []
        manifest = {
            "live": live,
            "superseded": [
                path.removeprefix(f"{self._folder}/") for path in pending_deletion
            ]
            + superseded,
        }
        with files.Workspace.beside(self._spark, self._manifest) as staging:
            files.write_json(self._spark, f"{staging.path}/manifest.json", manifest)
            files.replace_file(
                self._spark, f"{staging.path}/manifest.json", self._manifest
            )
        for version, name in (path.split("/", 1) for path in superseded):
            if version in self._own_versions:
                self._own_versions[version].discard_file(name)
