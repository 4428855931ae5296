import pytest
from shelfcast.sources import folders
from shelfcast.sources.flat_files import read_csv, read_weekly_csv, write_csv
from shelfcast.sources.inputs import read_catalog
from tests.builders import (
    EDGE_CASE_STRINGS,
    INF,
    NAN,
    monday,
    random_strings,
    make_df,
    collect_sorted_tuples,
    weekly_demand,
)
from tests.comparing import assert_tables_equal, read_csv_records


def test_round_trip_preserves_edge_case_values(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-9, -1e300, NAN, INF, None]
    texts = [
        *EDGE_CASE_STRINGS,
        "x" * 5000,
        None,
        *random_strings(5000, 'a ,""\\\r\n\t#\x00\ufeff'),
    ]
    rows = [(text, n, numbers[n % 6], monday(n), text) for n, text in enumerate(texts)]
    df = make_df(spark, "first string, n int, x double, day date, last string", rows)
    write_csv(df.repartition(3), str(tmp_path))
    assert_tables_equal(read_csv(spark, str(tmp_path), df.schema), df, tolerance=0)
    assert sorted(record["last"] for record in read_csv_records(tmp_path)) == sorted(
        row[0] or "" for row in rows
    )


def test_empty_export_overwrites_previous_export(spark, tmp_path):
    df = make_df(spark, "name string", [("old",)])
    write_csv(df, str(tmp_path))
    write_csv(df.limit(0), str(tmp_path))
    assert read_csv(spark, str(tmp_path), df.schema).isEmpty()


@pytest.mark.parametrize("target", [".", "notes", "notes/plan.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "plan.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes" / "plan.txt").read_text() == "keep"


def test_weekly_csv_requires_all_columns_except_discount_and_late_delivery(
    spark, tmp_path
):
    weekly_df = weekly_demand(spark, hose=[3])
    write_csv(
        weekly_df.select(weekly_df.columns[::-1]).drop(
            "avg_discount_rate", "late_delivery_pct"
        ),
        f"{tmp_path}/slim",
    )
    loaded_df = read_weekly_csv(spark, f"{tmp_path}/slim")
    assert collect_sorted_tuples(
        loaded_df, "total_quantity", "avg_discount_rate", "late_delivery_pct"
    ) == [(3, 0.0, 0.0)]
    write_csv(weekly_df.drop("region"), f"{tmp_path}/keyless")
    with pytest.raises(ValueError, match="region"):
        read_weekly_csv(spark, f"{tmp_path}/keyless")
    with pytest.raises(FileNotFoundError):
        read_weekly_csv(spark, f"{tmp_path}/nothing")


def test_reads_catalog_exported_from_spreadsheet(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    text = (
        'product_id,buyer,product_name,unit_cost\r\nhose,Sam,"Hose, 12"" wide",2.5\r\n'
    )
    path.write_bytes(text.encode("utf-8-sig"))
    assert collect_sorted_tuples(read_catalog(spark, str(path))) == [
        ("hose", 'Hose, 12" wide', None, None, 2.5, None, None, None)
    ]


def test_type_mismatch_raises_instead_of_defaulting(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_text("product_id,unit_cost\nhose,cheap\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_catalog(spark, str(path)).collect()


def test_aborted_export_is_reported_incomplete(spark, tmp_path):
    export_path = f"{tmp_path}/export"
    manual_csv = tmp_path / "by_hand.csv"
    manual_csv.write_text("id\n1\n")
    write_csv(spark.range(3), export_path)
    assert folders.is_complete(spark, export_path) and folders.is_complete(
        spark, str(manual_csv)
    )
    with pytest.raises(Exception, match="disk full"):
        write_csv(
            spark.range(3).selectExpr("if(id = 2, raise_error('disk full'), id)"),
            export_path,
        )
    assert not folders.is_complete(spark, export_path)


def test_large_file_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    texts = random_strings(3000, 'a ,""\\\t#\x00')
    for name, last_text, is_split in (
        ("plain", "end", True),
        ("broken", "two\nlines", False),
    ):
        df = make_df(
            session,
            "first string, n int, last string",
            [(text, 1, text) for text in [*texts, last_text]],
        )
        write_csv(df.coalesce(1), f"{tmp_path}/{name}")
        loaded_df = read_csv(session, f"{tmp_path}/{name}", df.schema)
        assert_tables_equal(loaded_df, df)
        assert (
            loaded_df.selectExpr("spark_partition_id()").distinct().count() > 1
        ) == is_split
