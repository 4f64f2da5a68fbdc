"""Test data builders and assertion helpers."""

import datetime as dt
import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsieve.catalog import discover_queries
from claimsieve.operators.staging import materialize
from claimsieve.schemas import CLAIMS_SCHEMA, HITS_SCHEMA, TABLE_SCHEMAS, to_ddl
from claimsieve.session import build_session
from claimsieve.sources import store

MONDAY, SATURDAY = "2016-03-07", "2016-03-05"


def create_local_session(scratch_dir):
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "4m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def configured(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_before_commit(table_name):
    """Inject and expect a failure after the table's files are written but before the commit."""
    original_new_version = store.new_version

    @contextmanager
    def failing_new_version(spark, path, number=None):
        with original_new_version(spark, path, number) as version_dir:
            yield version_dir
            if Path(path).name.startswith(table_name):
                raise RuntimeError("stopped on purpose")

    with mock.patch.object(store, "new_version", failing_new_version), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def queries_run_ahead(request, test, spark, data_dir, queries=None):
    """Submit the queries for the selected cases of ``test`` and yield futures keyed by ``name``.

    On small datasets each query uses only about one core, so several run concurrently.
    """

    def run_query(name):
        return materialize((queries or discover_queries())[name](spark, data_dir))

    selected_items = [item for item in request.session.items if item.function is test]
    query_names = [item.callspec.params["name"] for item in selected_items]
    pool = ThreadPoolExecutor(3)
    try:
        yield {name: pool.submit(run_query, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


def day(text):
    return text and dt.date.fromisoformat(text)


def to_decimal(amount):
    return None if amount is None else Decimal(str(amount))


def claim_line(
    provider=1,
    member=1,
    code="A1",
    paid=10,
    treated=MONDAY,
    billed=None,
    specialism=1,
    party="Provider",
):
    """Build a claim line tuple, using typical valid values for unspecified fields."""
    dates = day(treated), day(billed or treated)
    return member, provider, code, to_decimal(paid), *dates, specialism, party


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def table(spark, name, rows):
    return frame(spark, rows, to_ddl(TABLE_SCHEMAS[name]))


def make_claims_df(spark, lines):
    return frame(spark, lines, to_ddl(CLAIMS_SCHEMA))


def make_hits_df(spark, hits):
    return frame(spark, hits, to_ddl(HITS_SCHEMA))


def make_points_df(spark, matrix):
    """Return a DataFrame of the matrix rows keyed by ``id``, and its coordinate column names."""
    axis_columns = [f"axis{i}" for i in range(len(matrix[0]))]
    rows = [(i, *map(float, row)) for i, row in enumerate(matrix)]
    return (
        frame(
            spark,
            rows,
            to_ddl({"id": "bigint"} | dict.fromkeys(axis_columns, "double")),
        ),
        axis_columns,
    )


def add_parquet_file(data_dir, name, rows):
    """Append a Parquet part file to a table in ``data_dir`` and return the table path."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(rows, to_ddl(TABLE_SCHEMAS[name]))
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(table_dir)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df, *columns):
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans():
    """Capture the physical plan of every DataFrame checkpointed or written within the block."""
    plans = []
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    patches = {
        "checkpoint": with_plan_capture(checkpoint),
        "write": property(with_plan_capture(write)),
    }
    with mock.patch.multiple(DataFrame, **patches):
        yield plans


def assert_scalable(plan):
    """Assert no cross join, row-at-a-time Python UDF, exact percentile or unpartitioned window."""
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython|percentile\(", plan
    ), plan
    assert not re.search(
        r"windowspecdefinition\(([^,]* (ASC|DESC)|specifiedwindow)", plan
    ), plan


def assert_rows(df, expected, columns=(), tolerance=1e-6):
    """Assert ``df`` has exactly the expected rows in any order, with doubles within tolerance."""
    actual, expected = collect_rows(df, *columns), [tuple(row) for row in expected]
    if sorted(map(repr, actual)) == sorted(map(repr, expected)):
        return
    actual, expected = sorted(actual, key=_row_sort_key), sorted(
        expected, key=_row_sort_key
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:10]}"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _rows_close(
            row, expected_row, tolerance
        ), f"{row} is not {expected_row}"


def assert_matches_sql(df, connection, sql):
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall(), tolerance=1e-8)


def _row_sort_key(row):
    non_numeric = [
        repr(value) for value in row if not isinstance(value, (int, float, Decimal))
    ]
    return non_numeric, [
        round(value, 4) for value in row if isinstance(value, (int, float, Decimal))
    ]


def _rows_close(row, expected_row, tolerance):
    return all(
        (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(row, expected_row, strict=True)
    )
