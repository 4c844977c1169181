"""Time-based splits into training and holdout periods."""

from pyspark.sql import DataFrame

from tillbook.functions.expressions import with_columns
from tillbook.model.lines import fact_lines

HOLDOUT_DAYS = 90


def with_holdout_day(df: DataFrame, lines: DataFrame, days: int) -> DataFrame:
    """Add ``holdout_day``, the offset of ``day`` from the holdout's first day (negative before it).

    The holdout is the last ``days`` calendar days up to the latest fact line of any kind.
    """
    (last_day,) = (
        fact_lines(lines).selectExpr("coalesce(unix_date(max(day)), 0)").first()
    )
    return with_columns(df, holdout_day=f"unix_date(day) - ({last_day - days + 1})")


def explode_cutoffs(df: DataFrame, time_column: str, period: int) -> DataFrame:
    """Repeat each row for every later cutoff and for the cutoff that starts its own period.

    ``time_column`` is 0 at the holdout cutoff. The other cutoffs are ``periods_back`` whole periods
    before it, going as far back as the data does.
    """
    (min_time,) = df.selectExpr(f"least(min({time_column}), 0)").first()
    max_periods_back = (
        f"least(-floor({time_column} / {period}), {max(-min_time - 1, 0) // period})"
    )
    in_range_df = df.filter(f"{time_column} < {period}")
    return with_columns(
        in_range_df, periods_back=f"explode(sequence(0, int({max_periods_back})))"
    )
