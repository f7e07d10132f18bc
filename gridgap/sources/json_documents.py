"""Strict JSON parsing for string columns."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark limits a parsed value to 128 MiB, and parsing expands the input by at most a factor of four.
MAX_SAFE_PARSE_BYTES = 32 << 20


def with_json_document(df: DataFrame, column_name: str, text: Column) -> DataFrame:
    """Parse ``text`` into the variant column ``column_name``, or null if it is not exactly one complete JSON value.

    Duplicate keys resolve to the last value. This requires a Spark setting, which is enabled here for the session.
    Input that may have failed to parse only because of its size fails the job instead of being treated as malformed.

    Spark's parser ignores trailing content after the first value. To detect it without a second pass, the input is
    wrapped in an array and followed by a random sentinel that the input cannot spoof.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = f"end {uuid4().hex}"
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f', "{sentinel}"]'))
    )
    is_valid = F.try_variant_get("_enclosed", "$[1]", "string") == sentinel
    size_error = F.raise_error(
        f"A JSON text of over {MAX_SAFE_PARSE_BYTES} bytes is malformed or too large to parse"
    )
    document = F.when(is_valid, F.try_variant_get("_enclosed", "$[0]", "variant"))
    document = document.when(F.octet_length(text) > MAX_SAFE_PARSE_BYTES, size_error)
    return (
        df.withColumn("_enclosed", parsed_array)
        .withColumn(column_name, document)
        .drop("_enclosed")
    )
