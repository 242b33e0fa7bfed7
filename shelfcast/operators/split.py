"""Out-of-time split of the model frame.

The cut is the 0.8 quantile of the week's day number over frame *rows* (busy
weeks weigh more), linearly interpolated. Rows are first counted per week, a
partial aggregate whose output is bounded by the number of weeks, and the
exact weighted percentile is taken over those counts. History is every week
with day number <= cut, holdout every later week; a week is never split.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import day_number
from shelfcast.session import materialize

EPOCH = dt.date(1970, 1, 1)


@dataclass(frozen=True)
class TimeCut:
    """A time cut: history is ``day <= cut_day``, holdout ``day > cut_day``."""

    cut_day: float | None

    @property
    def last_history_date(self) -> dt.date | None:
        """The last calendar date in history, for filters that reach the Parquet scan."""
        if self.cut_day is None:
            return None
        return EPOCH + dt.timedelta(days=math.floor(self.cut_day))

    def history(self, frame: DataFrame, date_col: str = "week_end_date") -> DataFrame:
        if self.cut_day is None:
            return frame.limit(0)
        return frame.filter(F.col(date_col) <= F.lit(self.last_history_date))

    def holdout(self, frame: DataFrame, date_col: str = "week_end_date") -> DataFrame:
        if self.cut_day is None:
            return frame.limit(0)
        return frame.filter(F.col(date_col) > F.lit(self.last_history_date))

    def part(self, date_col: str = "week_end_date"):
        return F.when(F.col(date_col) <= F.lit(self.last_history_date), "history").otherwise("holdout")


def weekly_counts(frame: DataFrame, date_col: str = "week_end_date") -> DataFrame:
    """Frame rows per week (day number ``x``)."""
    return frame.groupBy(date_col).agg(F.count(F.lit(1)).alias("rows")).withColumn("x", day_number(date_col))


def cut_day_of(weeks: DataFrame, q: float = 0.8) -> float | None:
    """Exact row-weighted, linearly interpolated ``q`` quantile of the day number."""
    row = weeks.agg(F.percentile(F.col("x"), F.lit(q), F.col("rows")).alias("cut")).first()
    return None if row is None or row["cut"] is None else float(row["cut"])


@dataclass(frozen=True)
class Fold:
    """A cut with the rows up to it and those after it, up to the next cut."""

    percent: int
    last_history_week: dt.date
    history_rows: int
    history: DataFrame
    test: DataFrame


def growing_histories(frame: DataFrame, shares: Sequence[float], date_col: str = "week_end_date") -> list[Fold]:
    """A fold for each row quantile of the week, all found in one pass; without test rows there is no fold.

    Each fold is tested on the rows up to the next cut, the last one on all that remain.
    """
    weeks = materialize(weekly_counts(frame, date_col), "weekly-counts")
    days = weeks.agg(F.percentile(F.col("x"), F.array(*map(F.lit, shares)), F.col("rows")).alias("cuts")).first()["cuts"]
    counts = [(r[date_col], r["rows"]) for r in weeks.orderBy(date_col).collect()]  # one row per week
    cuts = [TimeCut(day) for day in days or []]
    folds = []
    for share, cut, end in zip(shares, cuts, [*cuts[1:], None]):
        last, until = cut.last_history_date, None if end is None else end.last_history_date
        if any(w > last and (until is None or w <= until) for w, _ in counts):
            test = cut.holdout(frame, date_col)
            folds.append(Fold(round(100 * share), max(w for w, _ in counts if w <= last), sum(n for w, n in counts if w <= last),
                              cut.history(frame, date_col), test if end is None else end.history(test, date_col)))
    return folds


def time_cutoff(frame: DataFrame, q: float = 0.8, date_col: str = "week_end_date") -> TimeCut:
    """Compute the time cut of a frame (one small aggregate job)."""
    return TimeCut(cut_day_of(weekly_counts(frame, date_col), q))


def cutoff_summary(frame: DataFrame, q: float = 0.8, date_col: str = "week_end_date") -> DataFrame:
    """One row: cut_day, cut_week (last week <= cut), history_rows and holdout_rows.

    The per-week counts are written once and both the cut and the summary read
    that small copy, so the frame is scanned once.
    """
    weeks = materialize(weekly_counts(frame, date_col), "weekly-counts")
    cut = cut_day_of(weeks, q)
    cut_lit = F.lit(cut).cast("double")
    return weeks.agg(
        F.max(F.when(F.col("x") <= cut_lit, F.col(date_col))).alias("cut_week"),
        F.coalesce(F.sum(F.when(F.col("x") <= cut_lit, F.col("rows"))), F.lit(0)).cast("bigint").alias("history_rows"),
        F.coalesce(F.sum(F.when(F.col("x") > cut_lit, F.col("rows"))), F.lit(0)).cast("bigint").alias("holdout_rows"),
    ).select(cut_lit.alias("cut_day"), "cut_week", "history_rows", "holdout_rows")


def split_weeks(frame: DataFrame, q: float = 0.8, date_col: str = "week_end_date") -> DataFrame:
    """One row per week: part ('history' or 'holdout') and its frame rows."""
    weeks = materialize(weekly_counts(frame, date_col), "weekly-counts")
    cut = TimeCut(cut_day_of(weeks, q))
    return weeks.select(date_col, cut.part(date_col).alias("part"), "rows")


def approx_cutoff(frame: DataFrame, q: float = 0.8, accuracy: int = 10_000,
                  date_col: str = "week_end_date") -> DataFrame:
    """Approximate row quantile from a mergeable sketch; rank error at most n / accuracy.

    holdout_rows is exact for the returned cut. The frame is computed once; both steps read a written copy of its days.
    """
    x = materialize(frame.select(day_number(date_col).alias("x")), "days")
    cut = x.agg(F.percentile_approx("x", q, accuracy).alias("c")).first()["c"]
    cut_lit = F.lit(cut).cast("double")
    return x.agg(F.count(F.when(F.col("x") > cut_lit, 1)).alias("holdout_rows")).select(
        cut_lit.alias("cut_day"), "holdout_rows"
    )
