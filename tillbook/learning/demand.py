"""Weekly demand forecasts for every product, for stock planning.

Most products have intermittent demand with occasional bulk orders. A product's level is therefore
the squared exponentially weighted mean of the square roots of its weekly units, which is close to
the weekly median. The smoothing and scale factors are shared by all products and selected by grid
search to minimize absolute error in a rolling-origin backtest over all earlier weeks.
"""

from itertools import product

from pyspark.sql import DataFrame

from tillbook.functions.expressions import with_columns, named
from tillbook.functions.money import total, round_units
from tillbook.learning.holdout import explode_cutoffs
from tillbook.model.lines import merchandise_sales, sales
from tillbook.operators.partitioning import spread
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.scratch import materialize, stage

# Hyperparameter grid. The first value of each is used if history is too short to backtest.
SMOOTHING = (0.1, 0.05, 0.2, 0.35)
SCALES = (1.0, 0.6, 0.8, 1.2, 1.4, 1.6)


def product_demand_forecast(
    lines: DataFrame,
    weeks: int = 4,
    backtest: bool = True,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return forecast and actual units per product for the ``weeks`` before the last sale's week.

    ``last_week_units`` is the naive baseline. Forecasts use only data from before the horizon.
    With ``backtest=False`` the horizon starts in the last sale's week, which may be incomplete.
    """
    (last_monday,) = (
        sales(lines).selectExpr("unix_date(trunc(max(day), 'week'))").first()
    )
    first_monday = (last_monday or 0) - (7 * weeks if backtest else 0)
    weekly_sales = (
        merchandise_sales(lines, rules)
        .groupBy(
            "product_id", *named(week=f"floor((unix_date(day) - ({first_monday})) / 7)")
        )
        .agg(*named(units="sum(units)"))
    )
    origins = stage(_backtest_smoothing(weekly_sales, weeks))
    forecast_expr = _select_best_forecast(origins.filter("periods_back > 0"), weeks)
    return (
        origins.filter("periods_back = 0")
        .selectExpr("*", "posexplode(actuals) AS (week, actual_units)")
        .select(
            "product_id",
            *named(week_start=f"date_from_unix_date({first_monday} + 7 * week)"),
            "actual_units",
            "last_week_units",
            *named(forecast_units=f"round({forecast_expr}, 4)"),
        )
    )


def _backtest_smoothing(weekly_sales: DataFrame, weeks: int) -> DataFrame:
    """Compute each smoothing factor's level and the actuals per product and forecast origin."""

    def build_units_expr(week: int) -> str:
        return round_units(total(f"if(at = {week}, units, NULL)"))

    def build_level_expr(smoothing: float) -> str:
        # Scale terms by 1e9 and sum as integers so the result is independent of summation order.
        term = (
            f"floor(1e9 * {smoothing}D * pow({1 - smoothing}D, -1 - at) * sqrt(units))"
        )
        return f"pow(sum({term}) FILTER (WHERE at < 0) / 1e9, 2)"

    # Partition by product (at most one row per week each) so the exploded rows need no shuffle.
    weekly_sales = materialize(weekly_sales)
    exploded = explode_cutoffs(
        spread(weekly_sales, ["product_id"], weekly_sales.count()), "week", weeks
    )
    return (
        with_columns(exploded, at=f"week + periods_back * {weeks}")
        .groupBy("product_id", "periods_back")
        .agg(
            *named(
                has_history="min(at) < 0",
                levels=f"array({', '.join(map(build_level_expr, SMOOTHING))})",
                actuals=f"array({', '.join(map(build_units_expr, range(weeks)))})",
                last_week_units=build_units_expr(-1),
            )
        )
        .filter("has_history")
    )


def _select_best_forecast(backtests: DataFrame, weeks: int) -> str:
    candidates = [
        f"{scale}D * levels[{i}]" for i, scale in product(range(len(SMOOTHING)), SCALES)
    ]
    errors = backtests.selectExpr(
        *(
            total(
                " + ".join(
                    f"abs(actuals[{week}] - {forecast_expr})" for week in range(weeks)
                )
            )
            for forecast_expr in candidates
        )
    ).first()
    return candidates[errors.index(min(errors))]
