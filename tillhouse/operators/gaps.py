"""Gap filling for daily and monthly totals.

The input has one row per group and period, so window partitions are bounded by the date range,
however many lines were aggregated. Each row is exploded into one row per period up to the next
input row, which avoids a join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from tillhouse.functions.calendar import months_apart


def fill_missing_days(
    totals: DataFrame,
    day_col: str,
    group_cols: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Zero-fill missing days from each group's first day to its last, or to `through` if given."""
    return _fill_missing_periods(
        totals, day_col, group_cols, through, datediff, date_add
    )


def fill_missing_months(
    totals: DataFrame,
    month_col: str,
    group_cols: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Zero-fill missing months like `fill_missing_days`; `month_col` holds month start dates."""
    return _fill_missing_periods(
        totals, month_col, group_cols, through, months_apart, add_months
    )


def _fill_missing_periods(
    totals: DataFrame,
    period_col: str,
    group_cols: Sequence[str],
    through: Column | None,
    periods_between: Callable[[Column, str], Column],
    add_periods: Callable[[str, Column], Column],
) -> DataFrame:
    next_period = lead(period_col).over(
        Window.partitionBy(*group_cols).orderBy(period_col)
    )
    last_span = lit(1) if through is None else periods_between(through, period_col) + 1
    spans = totals.withColumn(
        "_span", coalesce(periods_between(next_period, period_col), last_span)
    )
    exploded = spans.withColumn("_step", explode(sequence(lit(0), col("_span") - 1)))
    offset = col("_step")
    measure_cols = [
        name for name in totals.columns if name != period_col and name not in group_cols
    ]
    return exploded.select(
        *group_cols,
        add_periods(period_col, offset).alias(period_col),
        *(
            when(offset == 0, col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )
