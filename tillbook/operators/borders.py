"""Approximate ntile using quantile sketch boundaries, for tables that are too large to sort."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame


class _TileBoundary(NamedTuple):
    """The first row of a tile: its position in the sorted column and its value as a SQL literal."""

    column: str
    position: int
    value: str


def approximate_tiles(
    df: DataFrame,
    columns: Sequence[str],
    tiebreaker: str,
    tiles: int,
    accuracy: int = 10_000,
) -> dict[str, str]:
    """Build SQL per numeric column to estimate ``ntile(tiles) OVER (ORDER BY column, tiebreaker)``.

    A quantile sketch alone would put all rows with equal values in one tile. After finding each
    boundary value, this counts the rows below and equal to it, then uses a second sketch to find
    the integer ``tiebreaker`` at which to split the ties. Each boundary has a relative rank error
    of about ``1 / accuracy``. ``df`` is scanned four times, so it should be materialized.
    """
    row_count = df.count()
    size, remainder = divmod(row_count, tiles)
    starts = [
        tile * size + min(tile, remainder) + 1
        for tile in range(1, min(tiles, row_count))
    ]
    if not starts:
        return dict.fromkeys(columns, "1L")

    quantiles = ", ".join(_quantile_literal(position, row_count) for position in starts)
    sketches = (
        f"percentile_approx({col}, array({quantiles}), {accuracy})" for col in columns
    )
    bounds = [
        _TileBoundary(column, position, f"{value!r}D")
        for column, values in zip(
            columns, df.selectExpr(*sketches).first(), strict=True
        )
        for position, value in zip(starts, values, strict=True)
    ]

    def build_tie_stats_expr(bound: _TileBoundary) -> str:
        below, tie = (f"{bound.column} {op} {bound.value}" for op in "<=")
        return f"array(count_if({below}), count_if({tie}), min({tiebreaker}) FILTER (WHERE {tie}))"

    def build_cutoff_expr(
        bound: _TileBoundary, num_below: int, num_tied: int, min_id: int
    ) -> str:
        # The sketch uses doubles, so subtract the minimum to avoid losing precision on large IDs.
        offset = f"double(CAST({tiebreaker} AS DECIMAL(20,0)) - {min_id})"
        quantile = _quantile_literal(bound.position - num_below, num_tied)
        sketch = f"percentile_approx({offset}, {quantile}, {accuracy})"
        cutoff_offset = f"{sketch} FILTER (WHERE {bound.column} = {bound.value})"
        return f"CAST({cutoff_offset} AS DECIMAL(21,0)) + {min_id}"

    tie_stats = df.selectExpr(*map(build_tie_stats_expr, bounds)).first()
    cutoffs = (
        build_cutoff_expr(b, *stats) for b, stats in zip(bounds, tie_stats, strict=True)
    )
    tile_exprs = dict.fromkeys(columns, "1L")
    for (column, _, value), cutoff in zip(
        bounds, df.selectExpr(*cutoffs).first(), strict=True
    ):
        at_or_above = (
            f"{column} > {value} OR ({column} = {value} AND {tiebreaker} >= {cutoff})"
        )
        tile_exprs[column] += f" + int({at_or_above})"
    return tile_exprs


def _quantile_literal(position: int, row_count: int) -> str:
    return f"{min(max((position - 0.5) / row_count, 0.0), 1.0)!r}D"
