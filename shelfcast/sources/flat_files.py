"""Lossless reading and writing of CSV tables with a header row.

Commas, quotes, line breaks, leading and trailing whitespace and Unicode survive a round trip. A null
is an empty field and an empty string is ``""``. Each output is a directory of part files, each with its
own header; for a sorted table, file name order matches the sort order.
"""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, replace
from pyspark.sql.types import StructField, StructType

from shelfcast import schemas
from shelfcast.session import run_concurrently
from shelfcast.sources.folders import require_safe_overwrite, require_path_exists

# Files with multiline fields are not splittable, so keep part files small.
ROWS_PER_FILE = 1_000_000

# Embedded quotes are escaped by doubling. At its default, charToEscapeQuoteEscaping drops NUL characters.
QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# With Spark's default nullValue, the empty string, a quoted "" would also be read as null.
_NULL_MARKER = "\x00null\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with headers, overwriting previous output. Fail if ``path`` has other files."""
    path = require_safe_overwrite(df.sparkSession, path)
    writer = df.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **QUOTING
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path, mode="overwrite", header=True
    )


def write_csv_tables(tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write the tables concurrently, each under its name in ``output_dir``."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        ),
    )


def _has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Return whether any line has unbalanced quotes, indicating a multiline field."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read CSV into ``schema``, matching columns by header name.

    A column in ``defaults`` takes its default value if missing from the file. A missing file, any
    other missing column or a value of the wrong type raises an error. Files are split across tasks
    unless there are multiline fields.
    """
    defaults = defaults or {}
    is_multiline = _has_multiline_fields(spark, require_path_exists(spark, path))
    reader = spark.read.options(
        header=True,
        multiLine=is_multiline,
        nullValue=_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
        **QUOTING,
    )
    header = reader.csv(path).columns
    missing_columns = [name for name in schema.names if name not in header]
    if missing_required := [name for name in missing_columns if name not in defaults]:
        raise ValueError(f"{path} lacks the columns {missing_required}")
    file_fields = [
        schema[name] if name in schema.names else StructField(name, schemas.STRING)
        for name in header
    ]
    default_columns = {
        name: lit(defaults[name]).cast(schema[name].dataType)
        for name in missing_columns
    }
    return (
        reader.schema(StructType(file_fields))
        .csv(path)
        .withColumns(default_columns)
        .select(schema.names)
    )


def read_weekly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read saved weekly demand. Missing discount or late delivery columns default to 0."""
    return read_csv(
        spark, path, schemas.WEEKLY, {"avg_discount_rate": 0, "late_delivery_pct": 0}
    )
