"""Trailing time periods for filtering reports."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame

from ledgersieve.functions.clock import (
    day_order,
    epoch_micros,
    timestamp_literal,
    duration_micros,
    format_utc_date,
)
from ledgersieve.functions.sql import extend

ONE_DAY = timedelta(days=1)
ONE_WEEK = timedelta(days=7)


@dataclass(frozen=True)
class Period:
    """A time range of the given ``length`` ending at ``anchor``, with both bounds inclusive.

    The anchor is a constant in epoch microseconds, which allows predicate pushdown to the scan.
    It is None for a table with no timestamps, in which case the period is empty.
    """

    anchor: int | None
    length: timedelta = ONE_WEEK

    @classmethod
    def up_to_latest(
        cls, transactions: DataFrame, length: timedelta = ONE_WEEK
    ) -> Self:
        """Create a period ending at the table's latest timestamp, suitable for historical data."""
        return cls(
            transactions.selectExpr("unix_micros(max(timestamp))").first()[0], length
        )

    @classmethod
    def up_to(cls, anchor: datetime, length: timedelta = ONE_WEEK) -> Self:
        """Create a period ending at a fixed timestamp, such as the current time."""
        return cls(epoch_micros(anchor), length)

    @property
    def start(self) -> int | None:
        return (
            None if self.anchor is None else self.anchor - duration_micros(self.length)
        )

    @property
    def first_day(self) -> tuple[int, ...]:
        """The period's UTC start date as a ``day_order`` sort key."""
        return day_order(format_utc_date(self.start or 0))

    def last(self, length: timedelta) -> Self:
        """Return a period with the same anchor and the given length."""
        return type(self)(self.anchor, length)

    def rows(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a timestamp within the period."""
        return self._since(df, self.start)

    def whole_days(self, transactions: DataFrame) -> DataFrame:
        """Filter to the period, extended back to midnight UTC on its first day.

        Validation results within the period depend on that day's earlier rows.
        """
        midnight = (
            None
            if self.start is None
            else self.start - self.start % duration_micros(ONE_DAY)
        )
        return self._since(transactions, midnight)

    def before(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a timestamp before the start of the period."""
        return df.where(f"timestamp < {timestamp_literal(self.start)}")

    def _since(self, df: DataFrame, start: int | None) -> DataFrame:
        return df.where(
            f"timestamp BETWEEN {timestamp_literal(start)} AND {timestamp_literal(self.anchor)}"
        )


def filter_trailing_period(
    results: DataFrame, period: Period | None = None
) -> DataFrame:
    """Filter to a period (default: the last seven days) and add ``anchor`` and ``in_last_24h``."""
    period = period or Period.up_to_latest(results)
    return extend(
        period.rows(results),
        anchor=timestamp_literal(period.anchor),
        in_last_24h=f"timestamp >= {timestamp_literal(period.last(ONE_DAY).start)}",
    )
