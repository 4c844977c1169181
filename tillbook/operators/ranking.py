"""Row numbers, ntiles and running sums over whole tables, without a single-partition window.

Rows are range-partitioned, sorted and tagged with a partition ID and a row ID. A checkpoint keeps
these IDs stable across later reads and task retries. Only the per-partition totals go through a
global window, which computes each partition's offset.

``groups`` is intended for a few large groups, such as quarters or strata: the offsets table is
broadcast, and has at most one row per partition plus one per group. Group keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.session import get_broadcast_threshold
from tillbook.storage.scratch import materialize, stage, stage_with_size

_WORKING_COLUMNS = ("_slice", "_stamp", "_first_stamp", "_before", "_total")
_POSITION = "_before + _stamp - _first_stamp + 1"


def count_rows_by_file(
    table: DataFrame, kept: str, by: Sequence[str] = (), **others: str
) -> tuple[DataFrame, int]:
    """Return the staged per-file row counts for ``number_stored_rows``, along with their size.

    ``by`` adds grouping columns and ``others`` adds aggregates to compute in the same scan.
    """
    files = _with_file_position(table, kept).groupBy("_file", *by)
    return stage_with_size(
        files.agg(*named(_rows="count(*)", _count="count_if(_kept)", **others))
    )


def number_stored_rows(
    table: DataFrame,
    kept: str,
    id_col: str,
    file_stats: tuple[DataFrame, int] | None = None,
) -> DataFrame:
    """Assign IDs from 1 to a whole Parquet table's rows matching ``kept``, without a copy or sort.

    A row's file path and row index define a global position that is stable across splits and
    retries. If n rows match, those at positions up to n use their position as their ID. The rest
    fill the gaps left by filtered-out rows, so no more rows are reassigned than are filtered out.
    After the per-file counts, one scan finds both the gaps and the rows to reassign, reading full
    rows only from files that extend past position n.
    """
    counts, size = file_stats or count_rows_by_file(table, kept)
    files = running_totals(counts, size, "_file", "sum(_rows)", _count="sum(_count)")
    files = stage(files.selectExpr("_file", "_count", "running_sum - value AS _before"))
    files_with_total = files.withColumn(
        "_total", files.selectExpr("sum(_count)").scalar()
    )
    boundary_file, max_id, file_count = files_with_total.selectExpr(
        "max(if(_before <= _total, _file, NULL))",
        "coalesce(max(_total), 0)",
        "count(*)",
    ).first()

    # Keyed by a hash of the file path, each offset row takes 16 bytes.
    offsets = files.selectExpr("xxhash64(_file) AS _file_key", "_before")
    if 16 * file_count <= get_broadcast_threshold(table.sparkSession):
        offsets = F.broadcast(offsets)
    indexed = with_columns(
        _with_file_position(table, kept), _file_key="xxhash64(_file)"
    )
    indexed = with_columns(
        indexed.join(offsets, "_file_key"), **{id_col: "_before + _index + 1"}
    )
    misplaced = indexed.filter(f"_kept = ({id_col} > {max_id})")
    head = misplaced.filter(F.col("_file") < boundary_file).select("_kept", id_col)
    tail = misplaced.filter(F.col("_file") >= boundary_file).select(
        "_kept", id_col, *table.columns
    )
    ranked = _with_partition_offsets(
        stage(_with_partition_row_ids(union_all([head, tail]))), "1L", ["_kept"]
    )
    ranked = with_columns(ranked, _turn=_POSITION)
    reassigned = (
        ranked.filter("_kept")
        .drop(id_col)
        .join(ranked.filter("NOT _kept")[["_turn", id_col]], "_turn")
    )
    in_range = indexed.filter(f"_kept AND {id_col} <= {max_id}")
    return union_all(df.select(*table.columns, id_col) for df in (in_range, reassigned))


def running_totals(
    table: DataFrame, size: int, key: str, value: str, **others: str
) -> DataFrame:
    """Aggregate ``value`` per key of a materialized table and add its ``running_sum`` in key order.

    Runs in a single task if the table's measured ``size`` is within the broadcast threshold.
    """
    aggregates = named(value=value, **others)
    if size > get_broadcast_threshold(table.sparkSession):
        return with_running_sum(table.groupBy(key).agg(*aggregates), "value", [key])
    totals = table.coalesce(1).groupBy(key).agg(*aggregates)
    return with_columns(totals, running_sum=f"sum(value) OVER (ORDER BY {key})")


def with_position(
    df: DataFrame, order_by: Sequence[str | Column], groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    For a deterministic result, ``order_by`` must not leave ties.
    """
    ranked = _with_partition_offsets(
        materialize(_with_partition_row_ids(df.orderBy(*groups, *order_by))),
        "1L",
        groups,
    )
    return with_columns(ranked, position=_POSITION, group_size="_total").drop(
        *_WORKING_COLUMNS
    )


def tile_start(tile: int, tiles: int, size: str) -> str:
    """Build SQL for a tile's start position. The first ``size % tiles`` tiles get an extra row."""
    return (
        f"({tile - 1} * ({size} div {tiles}) + least({tile - 1}, {size} % {tiles}) + 1)"
    )


def with_tile(
    df: DataFrame,
    tiles: int,
    order_by: Sequence[str | Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``tile``, equal to SQL's ``ntile(tiles)`` in the given order."""
    boundary_flags = (
        f"CAST(position >= {tile_start(tile, tiles, 'group_size')} AS BIGINT)"
        for tile in range(1, tiles + 1)
    )
    ranked = with_position(df, order_by, groups)
    return with_columns(ranked, tile=" + ".join(boundary_flags)).drop(
        "position", "group_size"
    )


def with_running_sum(
    df: DataFrame, value: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add the ``running_sum`` (current row included) and ``grand_total`` of a non-null value."""
    with_offsets = _with_partition_offsets(
        materialize(_with_partition_row_ids(df.orderBy(*order_by))), value, ()
    )
    return with_columns(
        with_offsets,
        running_sum=f"_before + sum({value}) OVER (PARTITION BY _slice ORDER BY _stamp)",
        grand_total="_total",
    ).drop(*_WORKING_COLUMNS)


def top_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number as ``position``.

    Spark applies the limit on the map side too, so a group's task gets ``n`` rows per partition.
    """
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def _with_file_position(table: DataFrame, kept: str) -> DataFrame:
    metadata = table.metadataColumn("_metadata")
    df = table.withColumns(
        {"_file": metadata["file_path"], "_index": metadata["row_index"]}
    )
    return with_columns(df, _kept=f"({kept}) IS TRUE")


def _with_partition_row_ids(df: DataFrame) -> DataFrame:
    return with_columns(
        df, _slice="spark_partition_id()", _stamp="monotonically_increasing_id()"
    )


def _with_partition_offsets(
    df: DataFrame, weight: str, groups: Sequence[str]
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(groups)}" if groups else ""
    partition_totals = df.groupBy(*groups, "_slice").agg(
        *named(_weight=f"sum({weight})", _first_stamp="min(_stamp)")
    )
    offsets = with_columns(
        partition_totals.coalesce(1),
        _before=f"sum(_weight) OVER ({partition_clause} ORDER BY _slice) - _weight",
        _total=f"sum(_weight) OVER ({partition_clause})",
    )
    return df.join(F.broadcast(offsets.drop("_weight")), [*groups, "_slice"])
