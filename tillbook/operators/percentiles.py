"""Exact percentiles of groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillbook.functions.expressions import with_columns, named

# Log-scale buckets preserve value order and are about 0.1% wide at any magnitude.
_VALUE_BUCKET = "coalesce(floor(signum(_value) * log1p(abs(_value)) * 1024), 0)"


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Compute a linearly interpolated percentile per named level for each group with a value.

    Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory. This
    builds a histogram first, uses it to find the buckets containing the target ranks, and sorts
    only those buckets. ``weight`` is a SQL expression for each row's frequency.
    """
    keys_sql = ", ".join(keys)
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in [*keys, value])
    value_counts = df.filter(not_null).groupBy(*keys, *named(_value=value))
    value_counts = with_columns(
        value_counts.agg(*named(_rows=f"sum({weight})")), _band=_VALUE_BUCKET
    )

    ranks = {name: f"({level}BD * (_total - 1))" for name, level in levels.items()}
    target_buckets = with_columns(
        value_counts.groupBy(*keys, "_band").agg(*named(_band_rows="sum(_rows)")),
        _before=f"sum(_band_rows) OVER (PARTITION BY {keys_sql} ORDER BY _band) - _band_rows",
        _total=f"sum(_band_rows) OVER (PARTITION BY {keys_sql})",
    ).filter(
        " OR ".join(
            f"(_before <= ceil({rank}) AND floor({rank}) < _before + _band_rows)"
            for rank in ranks.values()
        )
    )

    candidates = with_columns(
        value_counts.join(target_buckets, [*keys, "_band"]),
        _through=f"_before + sum(_rows) OVER (PARTITION BY {keys_sql}, _band ORDER BY _value)",
    )
    percentile_exprs = {name: _interpolate(rank) for name, rank in ranks.items()}
    return (
        candidates.groupBy(*keys, "_total")
        .agg(*named(**percentile_exprs))
        .drop("_total")
    )


def _interpolate(rank: str) -> str:
    low, high = (
        f"CAST(min(_value) FILTER (WHERE _through > {round_fn}({rank})) AS DOUBLE)"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"CAST({rank} % 1 AS DOUBLE)"
    return f"if({low} = {high}, {low}, {low} * (1 - {fraction}) + {high} * {fraction})"
