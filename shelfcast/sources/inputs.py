"""Job input readers. A path is read as Parquet if it or its files end in ``.parquet``, otherwise as CSV."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.sources.extract import Extract
from shelfcast.sources.flat_files import read_csv
from shelfcast.sources.folders import exists, require_path_exists
from shelfcast.sources.order_files import read_order_files

# Schemas of the tables in a data directory, keyed by table name.
INPUT_TABLES = {
    "raw_orders": schemas.RAW_ORDERS,
    "later_orders": schemas.INCREMENTAL_ORDERS,
    "order_csv_lines": schemas.ARCHIVED_LINES,
    "foreign_order_lines": schemas.ARCHIVED_BYTES,
    "foreign_order_columns": schemas.COLUMN_MAPPING,
    "partner_orders": schemas.PARTNER_ORDERS,
    "sku_catalog": schemas.CATALOG,
    "outside_forecasts": schemas.SUBMITTED_FORECASTS,
    "trade_holidays": schemas.HOLIDAYS,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``INPUT_TABLES`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_path(data_dir, name))


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or exists(
        spark, f"{path}/{{*,*/*,*/*/*}}.parquet"
    )


def read_extract(spark: SparkSession, path: str) -> Extract:
    """Read order lines. Ingestion order is given by ``ingest_seq`` for Parquet, and by file and position for CSV."""
    if _is_parquet(spark, path):
        return Extract(
            spark.read.schema(schemas.RAW_ORDERS).parquet(
                require_path_exists(spark, path)
            )
        )
    return read_order_files(spark, path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a product catalog. All columns except ``product_id`` are optional and default to null."""
    if _is_parquet(spark, path):
        return spark.read.schema(schemas.CATALOG).parquet(
            require_path_exists(spark, path)
        )
    optional_columns = [name for name in schemas.CATALOG.names if name != "product_id"]
    return read_csv(spark, path, schemas.CATALOG, dict.fromkeys(optional_columns))


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """Read company-specific holidays (trade fairs, clearance sales, closures). The window columns are optional."""
    if _is_parquet(spark, path):
        return spark.read.schema(schemas.HOLIDAYS).parquet(
            require_path_exists(spark, path)
        )
    return read_csv(
        spark, path, schemas.HOLIDAYS, {"lower_window": 0, "upper_window": 0}
    )
