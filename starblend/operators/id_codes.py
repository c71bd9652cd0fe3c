"""Encode ids as integers for jobs that shuffle the same ids repeatedly and do not output them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from starblend.operators.joins import lookup_join, union_tables
from starblend.session import side_by_side
from starblend.sources.scratch import materialize

_CODE_COLUMN = "id_code"


def encode_ids(tables: Sequence[DataFrame], keys: Sequence[str]) -> list[DataFrame]:
    """Return materialized copies of the tables with any `keys` columns replaced by bigint codes.

    The encoding preserves equality and sort order across all tables, so joins and tie-breaks give the same results.
    Null ids stay null.
    """
    spark = tables[0].sparkSession

    def build_id_mapping(key: str) -> DataFrame:
        ids = (
            union_tables(
                *(table.select(key) for table in tables if key in table.columns)
            )
            .dropna()
            .distinct()
        )
        return materialize(
            ids.orderBy(key).withColumn(_CODE_COLUMN, monotonically_increasing_id()),
            "id-codes",
        )

    id_mappings = dict(
        zip(keys, side_by_side(spark, (partial(build_id_mapping, key) for key in keys)))
    )

    def encode_table(table: DataFrame) -> DataFrame:
        df = table
        for key in (key for key in keys if key in table.columns):
            df = (
                lookup_join(df, id_mappings[key], [key], skewed_like=table)
                .withColumn(key, col(_CODE_COLUMN))
                .drop(_CODE_COLUMN)
            )
        return materialize(df, "coded-ids")

    return side_by_side(spark, (partial(encode_table, table) for table in tables))
