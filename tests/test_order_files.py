import csv
import re
from dataclasses import replace
from datetime import date, datetime
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from shelfcast import schemas
from shelfcast.operators import cleaning
from shelfcast.sources.foreign_orders import (
    REQUIRED_COLUMNS,
    ExportFormat,
    read_external_orders,
)
from tests.builders import (
    DEFAULT_ORDER_LINE,
    collect_column,
    make_df,
    collect_sorted_tuples,
)

HEADER = ",".join(schemas.ORDER_LINES.names)


def make_csv_line(**overrides):
    fields = {**DEFAULT_ORDER_LINE, "order_item_id": 1, **overrides}
    return ",".join(str(fields.get(name, "")) for name in schemas.ORDER_LINES.names)


EXTERNAL_FORMAT = ExportFormat(
    columns={name: f"Feld.{i} ü" for i, name in enumerate(REQUIRED_COLUMNS)},
    labels={"order_status": {"storniert": "Cancelled"}},
    encoding="ISO-8859-1",
    delimiter=";",
    date_format="M/d/yyyy H:mm",
    decimal_mark=",",
)


@pytest.mark.parametrize("name", ["Größe; M", "Größe; M\nneu"])
def test_external_export_is_normalized_to_order_lines_schema(spark, tmp_path, name):
    template = (
        'x;1;{};{};{};Same Day;lamp;"' + name + '";Sports;{};6;3;0,1;Süd;Hafen;Trade'
    )
    # Synthetic records; the last four are intentionally malformed.
    records = [
        template.format(1, "1/31/2018 22:56", "offen", "10,50"),
        template.format(1, "2/1/2018 0:05", "offen", "99"),
        template.format(2, "2/1/2018 0:05", "storniert", "10"),
        template.format(3, "31/1/2018 0:05", "offen", "10"),
        template.format(4, "2/1/2018 0:05 or so", "offen", "10"),
        template.format(5, "2/1/2018 0:05", "offen", "1.234"),
        template.format(6, "2/1/2018 0:05", "offen", "10") + ";extra",
    ]
    header = ";".join(["unused", *EXTERNAL_FORMAT.columns.values()])
    (tmp_path / "export.csv").write_bytes(
        "\r\n".join([header, *records]).encode("latin-1")
    )
    extract = read_external_orders(
        spark,
        str(tmp_path),
        replace(EXTERNAL_FORMAT, line_breaks_in_fields="\n" in name),
    )
    assert (
        extract.lines.drop(*extract.arrival).schema.simpleString()
        == schemas.ORDER_LINES.simpleString()
    )
    assert (extract.lines.count(), extract.malformed.count()) == (3, 4)
    fact_df = cleaning.fact_order_lines(extract.lines, extract.arrival)
    actual = collect_sorted_tuples(
        fact_df,
        "order_date",
        "region",
        "line_total",
        "profit_ratio",
        "days_for_shipment_scheduled",
    )
    assert actual == [(date(2018, 1, 31), "Süd", 28.35, 0.3651, 1)]
    products = cleaning.dim_products(extract.lines, extract.arrival)
    assert collect_sorted_tuples(products, "product_name", "margin_pct") == [
        (name, 0.4286)
    ]


def test_export_format_rejects_missing_or_unknown_columns():
    with pytest.raises(ValueError, match="order_date"):
        ExportFormat.from_json('{"columns": {"order_id": "Id"}}')
    with pytest.raises(ValueError, match="colour"):
        ExportFormat({**EXTERNAL_FORMAT.columns, "colour": "Farbe"})


def make_export_lines(export_format, columns, *row_overrides):
    """Return a header line followed by one synthetic record per dict of overrides."""
    defaults = {**DEFAULT_ORDER_LINE, "order_item_id": 1, "order_date": "1/4/2021 8:00"}
    defaults = {name: str(value).replace(".", ",") for name, value in defaults.items()}
    records = [
        ";".join(str({**defaults, **overrides}[name]) for name in columns)
        for overrides in row_overrides
    ]
    return [";".join(export_format.columns[name] for name in columns), *records]


@pytest.mark.parametrize(
    ("encoding", "name"),
    [
        ("windows-1252", "„Œuvre“ €"),
        ("latin1", "Größe"),
        ("Shift_JIS", "表ソ"),
        ("UTF-16", "ਊ一🌿"),
    ],
)
def test_reads_export_with_configured_encoding(spark, tmp_path, encoding, name):
    export_format = replace(
        EXTERNAL_FORMAT,
        encoding=encoding,
        columns={column: column for column in REQUIRED_COLUMNS},
    )
    lines = make_export_lines(export_format, REQUIRED_COLUMNS, {"product_name": name})
    (tmp_path / "export.csv").write_bytes("\n".join(lines).encode(encoding))
    assert collect_sorted_tuples(
        read_external_orders(spark, str(tmp_path), export_format).lines, "product_name"
    ) == [(name,)]


def test_large_export_is_split_and_headers_are_resolved_per_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    export_format = replace(
        EXTERNAL_FORMAT, columns={**EXTERNAL_FORMAT.columns, "margin_pct": "Spanne"}
    )
    large_lines = make_export_lines(
        export_format,
        [*REQUIRED_COLUMNS, "margin_pct"],
        *[{"margin_pct": "0,25"}] * 500,
    )
    small_lines = make_export_lines(
        export_format,
        REQUIRED_COLUMNS[::-1],
        {"product_name": '"a; ""b"""'},
        {"unit_price": "1,5E+2"},
    )
    (tmp_path / "large.csv").write_text(
        "\n".join([*large_lines, "", *large_lines]), encoding="latin-1"
    )
    (tmp_path / "small.csv").write_text("\n".join(small_lines), encoding="latin-1")
    extract = read_external_orders(session, str(tmp_path), export_format)
    counts = extract.lines.groupBy("file_name", "product_name", "margin_pct").count()
    assert collect_sorted_tuples(counts) == [
        ("large.csv", "Desk Lamp", 0.25, 1000),
        ("small.csv", 'a; "b"', 0.4, 1),
    ]
    assert collect_sorted_tuples(extract.malformed) == [("small.csv", small_lines[-1])]
    assert extract.lines.select("file_position.split_start").distinct().count() > 4

    (tmp_path / "short.csv").write_text(
        make_export_lines(export_format, REQUIRED_COLUMNS[1:])[0], encoding="latin-1"
    )
    with pytest.raises(ValueError, match="short.csv lacks"):
        read_external_orders(session, str(tmp_path), export_format)


def parse_german_value(column_name, text):
    data_type = schemas.ORDER_LINES[column_name].dataType
    if not text or data_type == schemas.STRING:
        return text or None
    if data_type == schemas.DATE:
        return datetime.strptime(
            text, "%d.%m.%Y %H:%M" if " " in text else "%d.%m.%Y"
        ).date()
    if not re.fullmatch(r"-?\d+(,\d+)?", text):
        raise ValueError(text)
    return float(text.replace(",", ".")) if data_type == schemas.DOUBLE else int(text)
