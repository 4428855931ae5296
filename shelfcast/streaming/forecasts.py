"""Incrementally maintain forecast accuracy from a stream of submissions and revisions."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.operators import accuracy
from shelfcast.operators.accuracy import REVISION_ORDER
from shelfcast.schemas import BIGINT, DATE, DOUBLE, FORECAST_KEY, STRING, build_schema
from shelfcast.sources.folders import is_complete
from shelfcast.sources.ranges import within_ranges_of
from shelfcast.sources.stored_table import PeriodTable
from shelfcast.streaming.versions import VersionedTable

_SCORED_SCHEMA = build_schema(*schemas.SUBMITTED_FORECASTS, y_true=BIGINT)
_ACCURACY_SCHEMA = build_schema(
    model=STRING,
    week_start=DATE,
    n_series=BIGINT,
    mape=DOUBLE,
    rmse=DOUBLE,
    bias=DOUBLE,
)
_ACCURACY_KEY = ["model", "week_start"]


class ForecastAccuracy:
    """Weekly accuracy per model, measured against a static ``weekly`` demand table.

    Weeks affected by a micro-batch are recomputed in full. Subtracting a retracted outlier from
    running sums instead would leave a permanent floating-point error.
    """

    schema = schemas.SUBMITTED_FORECASTS

    def __init__(self, spark: SparkSession, root: str, weekly: DataFrame) -> None:
        self.spark = spark
        self.root = root
        self._weekly = weekly
        self._scored = VersionedTable(
            spark,
            f"{root}/scored",
            _SCORED_SCHEMA,
            FORECAST_KEY,
            REVISION_ORDER,
            latest_wins=True,
            rising="week_start",
        )
        self._accuracy = PeriodTable(
            spark,
            f"{root}/accuracy",
            _ACCURACY_SCHEMA,
            _ACCURACY_KEY,
            "week_start",
            grain="year",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return accuracy.filter_valid_forecasts(df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch may have failed midway through swapping partitions of the accuracy table.
        is_replay = self._scored.has_seen(batch_id)
        week_filter = within_ranges_of(batch_df, "week_start")
        forecasts = accuracy.with_actuals(
            accuracy.get_latest_forecasts(batch_df), self._weekly.filter(week_filter)
        )
        self._scored.record(forecasts, batch_id)
        scores = accuracy.weekly_accuracy(self._scored.current())
        if is_replay or not is_complete(self.spark, self._accuracy.path):
            self._accuracy.overwrite(scores)
        else:
            self._accuracy.upsert(scores.filter(week_filter))

    def result(self) -> DataFrame:
        return self._accuracy.read()
