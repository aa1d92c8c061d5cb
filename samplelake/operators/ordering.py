"""Distributed row numbering that avoids sorting a whole table, or one large group, in a single task.

Rows are range-partitioned and numbered within each partition. Computing the partition offsets takes only one
summary row per partition. The partitioned table is materialized because range boundaries are sampled and would
change on recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from samplelake.sources.scratch import materialize_with_metric


def with_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a consecutive, 1-based ``position`` ordered by ``order_by``, which must uniquely identify a row."""
    partitioned, has_multiple_partitions = _range_partition(df, order_by)
    if not has_multiple_partitions:
        return partitioned.selectExpr(*df.columns, "place AS position")
    offsets = (
        partitioned.groupBy("slice")
        .agg(expr("count(*) AS n"))
        .selectExpr("slice", "sum(n) OVER (ORDER BY slice) - n AS carried")
    )
    # Safe to broadcast: one row per shuffle partition.
    return partitioned.join(broadcast(offsets), "slice").selectExpr(
        *df.columns, "carried + place AS position"
    )


def with_row_number_and_lead(
    df: DataFrame, group_col: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add each row's ``position`` within its group, and the next row's ``value_col`` as ``next_value``.

    ``order_by`` must uniquely identify a row within its group, and ``value_col`` must not contain nulls.
    """
    partitioned, has_multiple_partitions = _range_partition(df, [group_col, *order_by])
    local_window = f"OVER (PARTITION BY slice, {group_col} ORDER BY place)"
    numbered = partitioned.selectExpr(
        "*",
        f"CAST(row_number() {local_window} AS BIGINT) AS position",
        f"lead({value_col}) {local_window} AS next_value",
    )
    if not has_multiple_partitions:
        return numbered.drop("slice", "place")

    group_window = f"OVER (PARTITION BY {group_col} ORDER BY slice)"
    offsets = (
        partitioned.groupBy("slice", group_col)
        .agg(expr("count(*) AS n"), expr(f"min_by({value_col}, place) AS opening"))
        .selectExpr(
            "slice",
            group_col,
            f"sum(n) {group_window} - n AS carried",
            f"lead(opening) {group_window} AS beyond",
        )
        .filter("carried > 0 OR beyond IS NOT NULL")
    )
    # Safe to broadcast: only groups that span partitions remain, giving at most two rows per shuffle partition.
    return numbered.join(broadcast(offsets), ["slice", group_col], "left").selectExpr(
        *df.columns,
        "position + coalesce(carried, 0) AS position",
        "coalesce(next_value, beyond) AS next_value",
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, bool]:
    """Range-partition rows, adding the partition id (``slice``) and the row number within it (``place``).

    Returns the materialized rows and whether they span more than one partition.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
    numbered = ordered.selectExpr(
        "*",
        "spark_partition_id() AS slice",
        f"(monotonically_increasing_id() & {2**33 - 1}) + 1 AS place",
    )
    return materialize_with_metric(numbered, "coalesce(min(slice) < max(slice), false)")
