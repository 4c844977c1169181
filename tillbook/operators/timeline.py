"""As-of lookups: point-in-time aggregates of each key's events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillbook.functions.dates import to_day
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.storage.scratch import materialize


def totals_as_of(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """For each distinct row of ``probes``, aggregate its key's events at or before its timestamp.

    Both DataFrames need the key columns and a non-null timestamp ``moment``. ``aggregates`` maps
    columns of ``events`` to ``sum``, ``min`` or ``max``; results are null if no events qualify.
    Taking the ``max`` of a struct whose first field is the timestamp gives an as-of join, and
    subtracting two sums gives the total for a time range.

    Probes are unioned with events rather than joined. Each key's rows are partitioned by hour, with
    one row per hour carrying forward the earlier aggregates, so a hot key is split across tasks.
    """
    keys_sql = ", ".join(keys)

    def build_aggs(window: str = "") -> dict[str, str]:
        return {
            column: f"{agg_fn}({column}) {window}"
            for column, agg_fn in aggregates.items()
        }

    agg_columns = named(**build_aggs(), _probed="bool_or(_probed)")
    timeline = union_all(
        [
            events.select(*keys, "moment", *aggregates),
            probes.select(*keys, "moment", *named(_probed="true")),
        ]
    )
    timeline = with_columns(
        materialize(timeline.groupBy(*keys, "moment").agg(*agg_columns)),
        _hour=f"unix_date({to_day('moment')}) * 24L + hour(moment)",
    )

    prior_hours = "ORDER BY _hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    hourly = timeline.groupBy(*keys, "_hour").agg(*agg_columns)
    carryover = with_columns(
        hourly, **build_aggs(f"OVER (PARTITION BY {keys_sql} {prior_hours})")
    )

    cumulative = with_columns(
        union_all([timeline, carryover.filter("_probed").drop("_probed")]),
        **build_aggs(
            f"OVER (PARTITION BY {keys_sql}, _hour ORDER BY moment NULLS FIRST)"
        ),
    )
    return cumulative.filter("_probed").select(*keys, "moment", *aggregates)
