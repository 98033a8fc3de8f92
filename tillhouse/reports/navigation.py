"""Roll-up, drill-down and slicing over the year, month and day hierarchy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ("year", "month", "day")
DATE_COLUMNS = {"order_date", "counted_on"}
LEVEL_STEPS = {"roll_up": -1, "drill_down": 1, "slice_dice": 0}
DEFAULT_OPERATION = "roll_up"
DEFAULT_LEVEL = "month"


@dataclass(frozen=True)
class Timeframe:
    """A report's time grain (`level`) and drill-down filter (`path`): empty, a year, or a year and a month."""

    level: str = "year"
    path: Sequence[int] = ()

    def __post_init__(self) -> None:
        if self.level not in LEVELS:
            raise ValueError(f"the level must be one of {LEVELS}, got {self.level!r}")
        if len(self.path) > 2 or not all(1 <= month <= 12 for month in self.path[1:]):
            raise ValueError(
                f"a path is empty, a year, or a year and a month, got {self.path}"
            )

    @classmethod
    def after(
        cls,
        operation: str = DEFAULT_OPERATION,
        level: str = DEFAULT_LEVEL,
        path: Sequence[int] = (),
    ) -> Timeframe:
        """Return the timeframe after applying `operation` to `level`, clamped between year and day."""
        if operation not in LEVEL_STEPS:
            raise ValueError(
                f"the operation must be one of {tuple(LEVEL_STEPS)}, got {operation!r}"
            )
        depth = len(cls(level).columns) + LEVEL_STEPS[operation]
        return cls(LEVELS[min(max(depth, 1), len(LEVELS)) - 1], path)

    @classmethod
    def inside(cls, *path: int) -> Timeframe:
        """Return the timeframe one level below `path`: all years, the months of a year, or the days of a month."""
        return cls(LEVELS[min(len(path), len(LEVELS) - 1)], path)

    @property
    def columns(self) -> list[str]:
        """The columns that identify a period at this level."""
        return list(LEVELS[: LEVELS.index(self.level) + 1])

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Filter rows to `path`. Year and month enable partition pruning; the date range is pushed down to raw scans."""
        if not self.path:
            return rows
        for column, value in zip(LEVELS, self.path):
            rows = rows.filter(F.col(column) == value)
        year, month, num_months = (
            (*self.path, 1) if len(self.path) == 2 else (*self.path, 1, 12)
        )
        start_date = F.make_date(F.lit(year), F.lit(month), F.lit(1))
        for column in DATE_COLUMNS.intersection(rows.columns):
            rows = rows.filter(
                (F.col(column) >= start_date)
                & (F.col(column) < F.add_months(start_date, num_months))
            )
        return rows


ALL_YEARS = Timeframe.after()
