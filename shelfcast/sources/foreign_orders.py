"""Readers for order exports from external systems, with their own column names, encodings and formats."""

import json
import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    decode,
    get,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    to_csv,
    transform,
    translate,
    try_to_timestamp,
    when,
)

from shelfcast import schemas
from shelfcast.functions.columns import lookup, alias_columns
from shelfcast.operators.enrichment import complete_order_columns
from shelfcast.operators.ranking import deduplicate_by_key
from shelfcast.scratch import materialize
from shelfcast.session import override_sql_conf
from shelfcast.sources.extract import FILE_ARRIVAL, Extract, file_origin
from shelfcast.sources.flat_files import QUOTING
from shelfcast.sources.folders import require_path_exists
from shelfcast.sources.order_files import NUMBER_PATTERNS, read_lines

# Order columns that cannot be derived from others and are needed for a line to count toward weekly demand.
REQUIRED_COLUMNS = (
    "order_id",
    "order_item_id",
    "order_date",
    "order_status",
    "shipping_mode",
    "product_id",
    "product_name",
    "category",
    "unit_price",
    "unit_cost",
    "order_item_quantity",
    "order_item_discount_rate",
    "region",
    "market",
    "customer_segment",
)

_CORRUPT_RECORD_COLUMN = "_unsplit_record"
# By default Spark supports only seven charsets and fails on undecodable bytes.
_LEGACY_CHARSET_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def _quoted_column(header: str) -> Column:
    return col("`{}`".format(header.replace("`", "``")))


@dataclass(frozen=True)
class ExportFormat:
    """The file format of an external system's order export.

    ``columns`` maps order columns to the export's headers; unmapped export columns are ignored.
    ``labels`` holds per-column value mappings, such as ``{"order_status": {"VOID": "Cancelled"}}``.
    ``date_format`` is a Spark datetime pattern and may include a time of day. ``encoding`` is any
    charset name supported by Java.

    Files are split across tasks and may differ in their columns and column order. Neither holds with
    ``line_breaks_in_fields``, UTF-16 or UTF-32, where record boundaries cannot be found from mid-file.
    """

    columns: Mapping[str, str]
    labels: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    encoding: str = "UTF-8"
    delimiter: str = ","
    date_format: str = "yyyy-MM-dd"
    decimal_mark: str = "."
    line_breaks_in_fields: bool = False

    def __post_init__(self) -> None:
        if unknown := [
            name
            for name in (*self.columns, *self.labels)
            if name not in schemas.ORDER_LINES.names
        ]:
            raise ValueError(f"Not order columns: {unknown}")
        if missing := [name for name in REQUIRED_COLUMNS if name not in self.columns]:
            raise ValueError(f"The export must supply {missing}")

    @classmethod
    def from_json(cls, text: str) -> "ExportFormat":
        """Build a format from a JSON object with the same field names."""
        return cls(**json.loads(text))

    def parse(self, name: str) -> Column:
        """Parse an order column from a string to its declared type. Invalid values become null."""
        text = col(name)
        data_type = schemas.ORDER_LINES[name].dataType
        if self.labels.get(name):
            text = lookup(text, self.labels[name], default=text)
        if data_type == schemas.DATE:
            return try_to_timestamp(text, lit(self.date_format)).cast(data_type)
        if data_type == schemas.STRING:
            return text
        # Swap both ways so that "1.234" in a decimal-comma file is rejected rather than misparsed.
        text = translate(text, f"{self.decimal_mark}.", f".{self.decimal_mark}")
        number = text.try_cast(data_type)
        return when(
            text.rlike(rf"\A{NUMBER_PATTERNS[data_type]}\z")
            & (F.abs(number) < math.inf),
            number,
        )


def _read_whole_file_records(
    spark: SparkSession, path: str, export: ExportFormat, charset: str
) -> DataFrame:
    """Read non-splittable files with identical headers, returning the same columns as ``_read_line_records``."""
    dialect = {"sep": export.delimiter, **QUOTING}
    reader = spark.read.options(
        header=True, encoding=charset, multiLine=True, **dialect
    )
    file_schema = reader.csv(require_path_exists(spark, path)).schema
    if missing := [
        name for name in export.columns.values() if name not in file_schema.names
    ]:
        raise ValueError(f"{path} lacks the columns {missing}")
    read_schema = schemas.build_schema(
        *file_schema, **{_CORRUPT_RECORD_COLUMN: schemas.STRING}
    )
    raw_df = reader.schema(read_schema).csv(
        path, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, enforceSchema=False
    )
    # Re-serializing every field also prevents column pruning, which would skip Spark's field count check.
    record = coalesce(
        _CORRUPT_RECORD_COLUMN,
        to_csv(struct(*map(_quoted_column, file_schema.names)), dialect),
    )
    raw_values = {
        name: _quoted_column(header) for name, header in export.columns.items()
    }
    metadata = alias_columns(
        record=record,
        fits=isnull(_CORRUPT_RECORD_COLUMN),
        lacking=array().cast("array<string>"),
    )
    return raw_df.select(*alias_columns(**raw_values), *metadata, *file_origin())


def _unquote_field(piece: Column) -> Column:
    unquoted = replace(substring(piece, 2, length(piece) - 2), lit('""'), lit('"'))
    return nullif(when(piece.startswith('"'), unquoted).otherwise(piece), lit(""))


def _read_line_records(
    spark: SparkSession, path: str, export: ExportFormat, charset: str
) -> DataFrame:
    """Read one ``record`` per line and extract the mapped columns as strings.

    ``fits`` is true if the record is well formed and has as many fields as its file's header.
    ``lacking`` lists the mapped columns missing from that header.
    """
    record = regexp_replace(
        decode(col("value").cast("binary"), charset), "\\A\ufeff", ""
    )
    lines_df = (
        read_lines(spark, path).withColumn("record", record).filter("record != ''")
    )
    escaped_delimiter = re.escape(export.delimiter)
    field_pattern = rf'\G("[^"]*+(?:""[^"]*+)*+"|(?!")(?s:.*?)){escaped_delimiter}'
    lines_df = lines_df.withColumn(
        "pieces",
        regexp_extract_all(concat("record", lit(export.delimiter)), lit(field_pattern)),
    )

    first_lines_df = deduplicate_by_key(
        lines_df.filter("file_position.split_start = 0"),
        ["file_key"],
        ["file_position"],
    )
    header_names = transform("pieces", _unquote_field)
    positions = struct(
        *(
            array_position(header_names, header).alias(name)
            for name, header in export.columns.items()
        )
    )
    missing_columns = array_compact(
        array(*(when(col("places")[name] == 0, name) for name in export.columns))
    )
    headers_df = first_lines_df.select(
        "file_key",
        *alias_columns(header=col("record"), width=size("pieces"), places=positions),
    )
    headers_df = materialize(headers_df.withColumn("lacking", missing_columns))
    if invalid_header := headers_df.filter(
        arrays_overlap("lacking", lit(list(REQUIRED_COLUMNS)))
    ).first():
        raise ValueError(
            f"{invalid_header.file_key} lacks the columns {[export.columns[name] for name in invalid_header.lacking]}"
        )

    records_df = lines_df.join(headers_df, "file_key").filter("record != header")
    raw_values = {
        name: _unquote_field(get("pieces", col("places")[name].cast("int") - 1))
        for name in export.columns
    }
    is_well_formed = (size("pieces") == col("width")) & (
        array_join("pieces", export.delimiter) == col("record")
    )
    return records_df.select(
        *alias_columns(**raw_values, fits=is_well_formed),
        "record",
        "lacking",
        *FILE_ARRIVAL,
    )


def read_external_orders(
    spark: SparkSession, path: str, export: ExportFormat
) -> Extract:
    """Read export files with header rows as an order extract, deriving any columns missing from a file.

    Records with the wrong field count or an unparseable value are routed to the extract's ``malformed``.
    """
    charset = spark._jvm.java.nio.charset.Charset.forName(export.encoding).name()
    is_unsplittable = (
        export.line_breaks_in_fields or "UTF-16" in charset or "UTF-32" in charset
    )
    parsed = {name: export.parse(name) for name in export.columns}
    is_valid = reduce(
        and_,
        (isnull(name) | value.isNotNull() for name, value in parsed.items()),
        col("fits"),
    )
    columns = alias_columns(**parsed, line_text=when(~is_valid, col("record")))
    missing_flags = {name: array_contains("lacking", name) for name in export.columns}
    with override_sql_conf(spark, _LEGACY_CHARSET_CONF):
        records_df = (
            _read_whole_file_records if is_unsplittable else _read_line_records
        )(spark, path, export, charset)
        return Extract.of_parsed(
            complete_order_columns(
                records_df.select(*columns, "lacking", *FILE_ARRIVAL), missing_flags
            )
        )
