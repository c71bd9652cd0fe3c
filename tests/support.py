"""Helpers that build small tables and compare results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from starblend.sources.tables import SCHEMAS


def make_arrow_table(rows, ddl):
    """Build an Arrow table from tuples or dicts using a Spark DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, ddl):
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def table(spark, name, rows):
    """Build a DataFrame with the named input table's schema, filling missing columns with nulls."""
    return make_df(spark, rows, SCHEMAS[name])


def make_ratings_df(spark, ratings):
    """Build a ratings DataFrame from `(user, business, stars)` tuples, assigning `seq` in input order."""
    return table(
        spark, "ratings", [(seq, *rating) for seq, rating in enumerate(ratings, 1)]
    )


def make_pairs_df(spark, pairs):
    rows = [(seq, *pair) for seq, pair in enumerate(pairs, 1)]
    return make_df(spark, rows, "seq bigint, user_id string, business_id string")


def write_tables(data_dir, tables, **schema_overrides):
    """Write all nine input tables as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in {**SCHEMAS, **schema_overrides}.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_tuples(result):
    """Return the rows of a DataFrame or Arrow table as a list of tuples."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, (float, list))]
    floats = [round(value, 6) for value in row if isinstance(value, float)]
    return exact, floats, [repr(value) for value in row if isinstance(value, list)]


def assert_same_rows(actual, expected):
    """Assert that two results or lists of tuples match, ignoring row order and allowing a float tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right)
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {mismatches[:3]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ: {mismatches[:3]}"


def assert_matches_sql(result_df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    schemas = (
        result_df.schema.simpleString(),
        from_arrow_schema(expected.schema).simpleString(),
    )
    assert schemas[0] == schemas[1], schemas
    assert_same_rows(result_df, expected)


def run_concurrently(cases, run_case):
    """Run cases concurrently, since small Spark jobs mostly wait. Return the completed futures keyed by case."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def _capture_parquet_writes(note):
    captured = []
    original_write = DataFrameWriter.parquet

    def write_and_capture(writer, path, **options):
        original_write(writer, path, **options)
        captured.append(note(writer._df, path))

    with patch.object(DataFrameWriter, "parquet", write_and_capture):
        yield captured


def capture_write_plans():
    """Capture the physical plan of each Parquet write within a `with` block."""
    return _capture_parquet_writes(lambda df, path: get_physical_plan(df))


def capture_write_row_counts():
    """Capture the table label and per-file row counts of each Parquet write within a `with` block."""

    def get_row_counts(df, path):
        label = Path(path).name.rpartition("-")[0]
        return label, [
            pq.read_metadata(part_file).num_rows
            for part_file in Path(path).rglob("*.parquet")
        ]

    return _capture_parquet_writes(get_row_counts)


def collect_shuffle_metrics(df, metric="shuffleRecordsWritten"):
    """Execute a query and return the given metric for each shuffle exchange."""

    def collect_metrics(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return collect_metrics(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return collect_metrics(node.plan())
        node_metrics = (
            [node.metrics().apply(metric).value()]
            if name == "ShuffleExchangeExec"
            else []
        )
        children = node.children()
        return node_metrics + [
            value
            for i in range(children.size())
            for value in collect_metrics(children.apply(i))
        ]

    plan = df.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return collect_metrics(plan)


def capture_write_shuffle_sizes(metric="shuffleRecordsWritten"):
    """Capture the size of the largest shuffle for each Parquet write within a `with` block."""
    return _capture_parquet_writes(
        lambda df, path: max(collect_shuffle_metrics(df, metric), default=0)
    )


@contextmanager
def session_setting(spark, key, value):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
