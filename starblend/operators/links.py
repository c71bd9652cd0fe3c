"""Links: pairs of businesses with two or more common raters, whose similarity is computed from those raters' stars.

When very long histories barely overlap, links are sparse: each rating contributes to at most one block of them. They
are then computed once and materialized. But two users link every pair of businesses that both have rated, so when long
histories do overlap, only the links that requests need are computed, and links that come solely from long histories are
stored per class.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from starblend.functions.similarity import co_rating_similarity
from starblend.operators.classes import Classes
from starblend.operators.joins import fits_broadcast
from starblend.operators.overlaps import Overlaps, cell_of, aggregate_pairs
from starblend.session import side_by_side
from starblend.sources.scratch import materialize

MIN_COMMON_RATERS = 2


@dataclass(frozen=True)
class LinkTable:
    """Materialized links `a <= b`, their `similarity` expression, and the link count `n_links` per `target`."""

    rows: DataFrame
    similarity: Column
    counts: DataFrame

    @classmethod
    def of(cls, links: DataFrame, similarity: Column) -> "LinkTable":
        """Build a `LinkTable` from materialized links, counting the links per target."""
        counts = (
            symmetrize_links(links).groupBy("target").agg(count("*").alias("n_links"))
        )
        return cls(links, similarity, materialize(counts, "link-counts"))

    @property
    def both_ways(self) -> DataFrame:
        """The links in both directions, as (`target`, `other`) rows."""
        return symmetrize_links(self.rows)


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return the links `a <= b` in both directions, as (`target`, `other`) rows."""
    reversed_links = links.filter(col("a") != col("b")).withColumnsRenamed(
        {"b": "target", "a": "other"}
    )
    return links.withColumnsRenamed({"a": "target", "b": "other"}).unionByName(
        reversed_links
    )


def prefilter_links(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter materialized links at scan time to a superset of those with an endpoint in the `target` column."""
    if fits_broadcast(links):
        return links
    target_cells = broadcast(targets.select(cell_of("target").alias("cell")).distinct())
    a_matches, b_matches = (cell_of(endpoint) == col("cell") for endpoint in "ab")
    b_only_links = links.join(target_cells, a_matches, "left_anti").join(
        target_cells, b_matches, "left_semi"
    )
    return links.join(target_cells, a_matches, "left_semi").unionByName(b_only_links)


class Links:
    """Builds tables of links `a <= b` with the columns that `similarity` requires."""

    def __init__(self, overlaps: Overlaps):
        self._overlaps = overlaps

    @property
    def are_sparse(self) -> bool:
        """Whether all links can be enumerated by pairing each rating with at most one block of others."""
        return not self._overlaps.needs_tiles

    @property
    def similarity(self) -> Column:
        """The column expression for a link's similarity."""
        return col("link")

    @cached_property
    def stored(self) -> DataFrame:
        """All links, materialized on first access."""
        return materialize(self._every_link(self._overlaps), "links")

    @cached_property
    def counted(self) -> LinkTable:
        """All links, with the link count per business."""
        return LinkTable.of(self.stored, self.similarity)

    @cached_property
    def classes(self) -> Classes:
        """Businesses grouped into classes by their ratings from the users with the longest histories."""
        return Classes.of(self._overlaps, self._presence)

    def among(self, pairs: DataFrame) -> DataFrame:
        """Return the links among the materialized pairs `a <= b`."""
        return self._summarize(
            self._overlaps.shared_values_of(pairs.select("a", "b").distinct())
        )

    def of(self, targets: DataFrame) -> list[LinkTable]:
        """Return the individual and class-level links for the businesses in the `target` column."""
        members = materialize(
            targets.select(col("target").alias("member")).distinct(), "targets"
        )
        classes = self.classes.wanting(members)

        def build_link_table(pair_source: Overlaps | Classes, label: str) -> LinkTable:
            return LinkTable.of(
                materialize(self._every_link(pair_source), label), self.similarity
            )

        jobs = [
            lambda: build_link_table(classes, "links"),
            lambda: build_link_table(classes.between, "class-links"),
        ]
        return side_by_side(targets.sparkSession, jobs)

    @staticmethod
    def _presence(value: Column) -> Column:
        """Return the property of a rating, besides its user, that determines whether it counts as a co-rating."""
        return lit(True)

    def _every_link(self, pair_source: Overlaps | Classes) -> DataFrame:
        return self._from_sums(pair_source.sums())

    def _summarize(self, co_ratings: DataFrame) -> DataFrame:
        return self._from_sums(
            aggregate_pairs(co_ratings).filter(col("n_common") >= MIN_COMMON_RATERS)
        )

    @staticmethod
    def _from_sums(sums: DataFrame) -> DataFrame:
        return sums.select("a", "b", co_rating_similarity().alias("link"))
