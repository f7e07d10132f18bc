"""Strict reader for CSV files with a header row."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridgap.sources.schemas import SCHEMAS
from gridgap.sources.warehouse import Warehouse

_DIALECT = {"escape": '"'}


def csv_path(csv_dir: str, name: str) -> str:
    """Return the file or directory path of table ``name`` in a directory of CSV exports."""
    return f"{csv_dir}/{name}.csv"


def read_csv(
    spark: SparkSession, path: str, schema: str, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV file or directory without altering any value. Empty fields become null.

    Each record may end in LF or CRLF. A header or type mismatch fails the job. With ``line_breaks``, quoted fields may
    span multiple lines; reassembling those records requires two scans and a shuffle.
    """
    if not line_breaks:
        return spark.read.csv(
            path, schema, header=True, enforceSchema=False, mode="FAILFAST", **_DIALECT
        )

    names = StructType.fromDDL(schema).names
    text = F.col("text")
    is_header = F.col("number") == 1
    fields = F.from_csv(
        text,
        f"{schema}, _unfit string",
        {**_DIALECT, "columnNameOfCorruptRecord": "_unfit"},
    )
    header_matches = F.lower(F.replace(text, F.lit('"'))) == ",".join(names).lower()
    is_valid = F.when(is_header, header_matches).otherwise(
        F.col("fields._unfit").isNull()
    )
    error = F.raise_error(
        F.format_string(
            f"Record %d of %s does not fit ({schema}): %s", "number", "file", text
        )
    )
    parsed_df = _read_records(spark, path).withColumn(
        "fields", F.explode(F.array(fields))
    )
    return parsed_df.where(F.when(is_valid, ~is_header).otherwise(error)).select(
        *(f"fields.{name}" for name in names)
    )


def load_csv_tables(
    csv_dir: str, names: Iterable[str], warehouse: Warehouse, line_breaks: bool = True
) -> dict[str, DataFrame]:
    """Overwrite raw tables from their ``<table>.csv`` files or directories and return the stored tables.

    If any file has a header or type mismatch, the job fails and all tables are left unchanged.
    """
    return warehouse.publish(
        {
            name: read_csv(
                warehouse.spark, csv_path(csv_dir, name), SCHEMAS[name], line_breaks
            )
            for name in names
        }
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file``, ``number`` and ``text`` of each non-blank CSV record.

    Spark's multi-line parser assumes one line ending per file or table and may rewrite it inside quotes, so records
    are reassembled here instead: a line starts a record if an even number of quotes precedes it in the file.
    Quotes and records are counted per file split, and only the split totals are accumulated across the file.
    """
    file = F.col("_metadata.file_path").alias("file")
    block = F.col("_metadata.file_block_start").alias("block")
    row_id = F.monotonically_increasing_id().alias("place")
    quotes = F.regexp_count("value", F.lit('"')).alias("quotes")
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value", file, block, row_id, quotes
    )
    running_window = (
        Window.partitionBy("file", "block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    parity_df = lines_df.withColumn(
        "is_even", (F.sum("quotes").over(running_window) - F.col("quotes")) % 2 == 0
    )

    # Records start on lines with even quote parity, or odd parity if the split starts inside a quoted field.
    counts = {"even": F.count_if("is_even"), "odd": F.count_if(~F.col("is_even"))}
    record_count = F.when(F.col("in_quotes"), F.col("odd")).otherwise(F.col("even"))
    totals = [
        F.sum("quotes").alias("quotes"),
        *(count.alias(name) for name, count in counts.items()),
    ]
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = parity_df.groupBy("file", "block").agg(*totals)
    splits_df = splits_df.withColumn(
        "in_quotes",
        F.coalesce(F.sum("quotes").over(preceding_window), F.lit(0)) % 2 == 1,
    )
    offset = F.coalesce(F.sum(record_count).over(preceding_window), F.lit(0)).alias(
        "offset"
    )

    counts_df = parity_df.withColumns(
        {name: count.over(running_window) for name, count in counts.items()}
    )
    joined_df = counts_df.join(
        F.broadcast(splits_df.select("file", "block", "in_quotes", offset)),
        ["file", "block"],
    )
    numbered_df = joined_df.withColumn("number", F.col("offset") + record_count)
    raw_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "place", "value")))["value"], "\n"
    )
    text = F.regexp_replace(raw_text, r"\r\z", "").alias("text")
    return numbered_df.groupBy("file", "number").agg(text).where(F.length("text") > 0)
