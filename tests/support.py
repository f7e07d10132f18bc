"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridgap.definitions import build_dataset_sql
from gridgap.sources.schemas import SCHEMAS
from gridgap.sources.tables import table_path


def arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from dicts whose missing columns default to null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping] = ()
) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of a raw table."""
    return spark.createDataFrame(
        arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def write_data_folder(
    folder: Path, tables: Mapping[str, Sequence], part: int = 0
) -> str:
    """Write one Parquet file to each raw table in ``folder``; tables missing from ``tables`` get an empty file."""
    for name in SCHEMAS:
        path = Path(table_path(str(folder), name))
        path.mkdir(parents=True, exist_ok=True)
        # Write to a temporary name and rename, so a running stream never reads a partial file.
        pq.write_table(arrow_table(name, tables.get(name, ())), path / "_incoming")
        (path / "_incoming").rename(path / f"part-{part}.parquet")
    return str(folder)


def run_sql(query: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(table_path(data_dir, name))
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return all rows as tuples, sorting by float columns last so rounding errors do not affect the order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    table = table.select(columns) if columns else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
):
    """Assert that both inputs have the same rows, ignoring order; doubles may differ by ``tolerance``."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ):
            assert actual_row == expected_row


def assert_matches_definition(df: DataFrame, name: str, data_dir: str):
    """Assert that the columns, types and rows of ``df`` match the output of the dataset's SQL definition."""
    actual = df.toArrow()
    expected = run_sql(build_dataset_sql(name), data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def task_totals(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the ``shuffled_rows`` and ``working_memory`` of the block's tasks.

    The task metrics come from an event log written to ``folder``, which must not exist yet.
    """
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    totals = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "log").open(encoding="utf-8") as events:
        task_metrics = [
            task for event in events if (task := json.loads(event).get("Task Metrics"))
        ]
    assert task_metrics
    totals["shuffled_rows"] = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    totals["working_memory"] = sum(
        task["Peak Execution Memory"] for task in task_metrics
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected
