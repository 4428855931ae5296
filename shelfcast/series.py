"""Time series definitions over weekly tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec

from shelfcast.schemas import SERIES_KEY


@dataclass(frozen=True)
class Series:
    """A time series identified by ``key`` and ordered by ``week_start``, with a non-null ``target`` to forecast.

    ``labels`` are columns functionally dependent on the key, passed through to the results. A series
    has at most one row per week, so its length is bounded by the date range regardless of sales volume.
    """

    key: Sequence[str]
    target: str
    labels: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The key and label columns."""
        return [*self.key, *self.labels]

    @property
    def backtest_columns(self) -> list[str]:
        """The columns every model outputs for a holdout week."""
        return ["model", *self.columns, "week_start", "train_size", "y_true", "y_pred"]

    def window(self) -> WindowSpec:
        """Return a window partitioned by the series key and ordered by week."""
        return Window.partitionBy(*self.key).orderBy("week_start")


PRODUCT_UNITS = Series(SERIES_KEY, "total_quantity", labels=["category"])
CATEGORY_REVENUE = Series(["category", "region"], "total_revenue")
