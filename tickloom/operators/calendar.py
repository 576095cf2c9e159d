"""Trading calendar derived from the dates that have trades, so no holiday list is needed."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def trade_dates(df: DataFrame) -> list[date]:
    """Return the distinct non-null trade dates of ``df`` in ascending order."""
    date_rows = df.select("trade_dt").dropna().distinct().collect()
    return sorted(row.trade_dt for row in date_rows)


def last_trade_date(df: DataFrame) -> date | None:
    return df.agg(F.max("trade_dt")).first()[0]


class TradingCalendar:
    """An ordered list of trading days.

    It has a few hundred entries per year regardless of data volume, so its tables are broadcast.
    """

    def __init__(self, spark: SparkSession, days: Iterable[date]):
        self.spark = spark
        self.days = sorted(days)

    @classmethod
    def of(cls, trades: DataFrame) -> TradingCalendar:
        return cls(trades.sparkSession, trade_dates(trades))

    def prior_day(self, day: date) -> date | None:
        """Return the last trading day before ``day``, which need not be a trading day itself."""
        index = bisect_left(self.days, day)
        return self.days[index - 1] if index else None

    def prior_days(self, days: Iterable[date] | None = None) -> DataFrame:
        """Map ``trade_dt`` to ``prior_dt`` for each of ``days`` (default: all) that has one."""
        days = [
            day for day in (self.days if days is None else days) if self.prior_day(day)
        ]
        return self._table(
            trade_dt=pa.array(days, pa.date32()),
            prior_dt=pa.array(map(self.prior_day, days), pa.date32()),
        )

    def day_numbers(self) -> DataFrame:
        """Map each ``trade_dt`` to ``day_nb``, its zero-based index in the calendar."""
        return self._table(
            trade_dt=pa.array(self.days, pa.date32()),
            day_nb=pa.array(range(len(self.days)), pa.int32()),
        )

    def _table(self, **columns: pa.Array) -> DataFrame:
        return F.broadcast(self.spark.createDataFrame(pa.table(columns)))
