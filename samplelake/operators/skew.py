"""Skew-resistant joins for data where one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. That does not
hold when one side is aggregated by the join key, the usual case here, so these joins salt hot keys explicitly.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from samplelake.sources.scratch import materialize, materialize_with_metric

# Maximum number of salt buckets per key in a lookup join.
SALT_BUCKETS = 1024

# Fraction of rows sampled to detect hot keys, and the per-key count up to which hits are treated as noise.
_SAMPLE_FRACTION = 0.02
_SAMPLING_NOISE_HITS = 4

# Target rows per key and side in one tile of a many-to-many join.
TILE_ROWS = 1024


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the combined inputs of ``df`` fit within Spark's broadcast threshold. Triggers no job."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
        <= threshold
    )


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a potentially small result of large inputs so that the join planner sees its actual size."""
    return df if is_broadcastable(df) else materialize(df)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of up to ``SALT_BUCKETS`` keys that have more rows than an average shuffle partition.

    Counts are estimated from a sample of the key columns. The estimate affects only the plan, never the result.
    """
    sample = df.select(xxhash64(*keys).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    top_counts = (
        sample.rollup("key")
        .count()
        .orderBy(desc("count"))
        .limit(SALT_BUCKETS + 1)
        .collect()
    )
    avg_partition_rows = max(
        (n for _, n in top_counts), default=0
    ) / shuffle_partitions(df)
    return [
        key
        for key, n in top_counts
        if key is not None and n > max(avg_partition_rows, _SAMPLING_NOISE_HITS)
    ]


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup``, which has at most a few rows per key.

    A small lookup table is left for Spark to broadcast. Otherwise rows with hot keys are salted with a hash of
    ``salt_by``, and only the lookup rows for those keys are replicated, once per salt bucket.

    Args:
        salt_by: SQL for the columns of ``df`` that distinguish rows with the same join key.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        hot_hashes: Precomputed result of ``find_hot_keys``, for callers that join the same DataFrame repeatedly.
    """
    keys = list(keys)
    if is_broadcastable(lookup) or not (
        hot_hashes := find_hot_keys(df, keys) if hot_hashes is None else hot_hashes
    ):
        return df.join(lookup, keys, how)
    n_salts = when(xxhash64(*keys).isin(hot_hashes), SALT_BUCKETS).otherwise(1)
    salted = df.withColumn("salt", pmod(expr(f"xxhash64({salt_by})"), n_salts))
    # Align the key types, since equal values of different types can hash differently.
    lookup = lookup.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys}
    )
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if the keys can be broadcast, dropping unmatched rows before a shuffle.

    This is only an optimization: with too many keys ``df`` is returned unfiltered, so callers must not rely on it.
    """
    return (
        df.join(keys_df.select(key), key, "left_semi")
        if is_broadcastable(keys_df)
        else df
    )


class Tiling(NamedTuple):
    """The ``keys`` of a many-to-many join, each with its ``left_tiles`` and ``right_tiles`` counts."""

    keys: DataFrame
    has_crowded_keys: bool


def plan_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_rows: int = TILE_ROWS,
    having: str = "true",
) -> Tiling:
    """Count the rows of each join key present on both sides to determine how many tiles it needs.

    Args:
        having: A SQL aggregate condition on a key's rows from both sides. Keys that fail it are not joined.
    """
    if right is left:
        tagged = left.selectExpr("*", "true AS on_left", "true AS on_right")
    else:
        tagged = left.selectExpr("*", "true AS on_left", "false AS on_right")
        tagged = tagged.unionByName(
            right.selectExpr("*", "false AS on_left", "true AS on_right")
        )
    tile_counts = (
        tagged.groupBy(key)
        .agg(
            expr(f"ceil(count_if(on_left) / {tile_rows}) AS left_tiles"),
            expr(f"ceil(count_if(on_right) / {tile_rows}) AS right_tiles"),
            expr(f"{having} AS is_wanted"),
        )
        .filter("is_wanted AND left_tiles > 0 AND right_tiles > 0")
        .drop("is_wanted")
    )
    return Tiling(
        *materialize_with_metric(
            tile_counts, "count_if(left_tiles > 1 OR right_tiles > 1) > 0"
        )
    )


def assign_tiles(
    df: DataFrame, side: str, key: str, tiling: Tiling, salt_by: str
) -> DataFrame:
    """Add ``left_tile`` and ``right_tile`` to the ``left`` or ``right`` side, replicating rows along the other axis."""
    # The keys are materialized, so AQE can still split a hot key when there are too many to broadcast.
    tile_counts = (
        broadcast(tiling.keys)
        if is_broadcastable(tiling.keys)
        else tiling.keys.hint("merge")
    )
    other_side = "right" if side == "left" else "left"
    return df.join(tile_counts, key).selectExpr(
        *df.columns,
        f"pmod(xxhash64({salt_by}), {side}_tiles) AS {side}_tile",
        f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile",
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tiling: Tiling, salt_by: str
) -> DataFrame:
    """Run a many-to-many equi-join, returning each side's non-key columns as the structs ``a`` and ``b``.

    A hot key's matches are split into a grid of tiles distributed across tasks. Each match appears exactly once.
    """
    join_keys = [key, "left_tile", "right_tile"]

    def tile_side(df: DataFrame, side: str, alias: str) -> DataFrame:
        payload = struct(*(column for column in df.columns if column != key))
        return assign_tiles(df, side, key, tiling, salt_by).select(
            *join_keys, payload.alias(alias)
        )

    return (
        tile_side(left, "left", "a")
        .join(tile_side(right, "right", "b"), join_keys)
        .select(key, "a", "b")
    )
