"""Synthetic text helpers and edge-case rows for the corpus tests."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.sources.tables import table_path
from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "row",
    "slot",
    "shard",
    "ids",
    "tokens",
    "others",
    "n_shingles",
    "candidates",
    "a.b",
    "c`d",
)

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (None, "a text without an id"),
    (None, None),
    (-4, "the same row twice"),
    (-4, "the same row twice"),
    (-5, "one id"),
    (-5, "with two texts"),
    (
        -6,
        "Ünï cödé 名前 \U0001f30d é ́ ΟΔΟΣ İ \x00\x1c\x85 it's ~ 1234 <|endoftext|>  \n\n x  ",
    ),
    (-7, "long " * 60_000 + "end"),
    (2**62, "a" * 30_000),
]


def prose(seed: int, n_words: int) -> list[str]:
    """Generate a reproducible list of random three-syllable words."""
    rng = Random(seed)
    return [
        "".join(rng.choices(["ba", "de", "ki", "lo", "mu", "na", "po", "ri"], k=3))
        for _ in range(n_words)
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, prepending extra columns with conflicting names."""
    return create_df(spark, DOCS_SCHEMA, rows).select(
        *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES), "*"
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as a list of tuples."""
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_null_safe(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` so that nulls can be compared."""
    return sorted(map(tuple, rows), key=repr)
