"""Mix sources to target weights by entropy balancing (Hainmueller, "Entropy balancing for causal effects", 2012).

Among all capped sampling rates that meet every source's token target, those with the lowest relative entropy to
sampling each document once are ``min(cap, exp(tilt * size))``, with one ``tilt`` per source. The tilts minimise the
convex dual. Its gradient is the sampled token count minus the target, and its Hessian is diagonal because each
document belongs to one source, so a Newton step is a single grouped aggregation. Rates deviate most from 1 for long
documents, since resampling those meets a target while affecting the fewest documents.

Rates are rounded to copy counts by order sampling (Rosén, "On sampling with probability proportional to size", 1997):
extra copies are assigned in a pseudo-random order that favours large fractional parts, until the target is reached.

The fitted parameters are stored as a table with one row per source. No task ever holds or sorts an entire source.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from samplelake.llm.documents import WORD_PATTERN, hash_uniform
from samplelake.operators.ordering import with_row_number
from samplelake.operators.skew import skew_join
from samplelake.sources.scratch import materialize, materialize_with_metric

# Convergence tolerance for Newton's method, relative to the target. The rounding step absorbs the remaining error.
_TOLERANCE = 1e-4

Weights = DataFrame | Mapping[str | None, float]


def word_count(text: Column) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0))


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = docs.select(col(source_column).cast("string").alias("source")).distinct()
    ranked = with_row_number(
        sources.selectExpr("source IS NULL AS is_null", "source"), ["is_null", "source"]
    )
    return ranked.select(
        "source", lit(list(cycle))[(col("position") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    size: Callable[[Column], Column] = word_count,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute the sampling rate and number of copies for each row.

    The token budget, ``volume`` times the total size, is split across sources by weight. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed to the other sources. A source misses
    its target by at most half a document, and copy counts are deterministic regardless of input partitioning.

    Null is treated as a regular source. Sources without a positive weight get no copies, nor do documents of size 0,
    such as those with null text. Rows with the same id and text are all counted, and are rounded together as one
    document. Ids may be null. Other columns are ignored.

    Args:
        weights: A mapping, or a DataFrame of ``source`` and ``weight``. Weights of duplicate sources are summed.
        size: A function that returns the token count of a text column.

    Returns:
        ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, ``rate`` and ``copies`` per row.
    """
    doc_sizes = materialize(
        docs.select(
            *_sampling_columns(id_column, text_column, source_column, size, seed)
        )
    )
    plan = _with_copies(
        doc_sizes,
        _solve_sampling_params(doc_sizes, weights, volume, max_copies),
        max_copies,
    )
    return plan.select(
        "doc_id", "key.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    size: Callable[[Column], Column] = word_count,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Repeat each row as many times as ``plan_mix`` specifies, preserving all columns.

    Texts are read twice, and are not shuffled as long as the sources table can be broadcast. Each partition is
    sorted in pseudo-random order to spread out the copies of a document.
    """
    sampling_columns = _sampling_columns(
        id_column, text_column, source_column, size, seed
    )
    sources = _solve_sampling_params(
        materialize(docs.select(*sampling_columns)), weights, volume, max_copies
    )
    plan = _with_copies(
        docs.select(*sampling_columns, struct("*").alias("row")), sources, max_copies
    )
    repeated = plan.selectExpr(
        "row", "draw", "posexplode(array_repeat(true, int(copies))) AS (copy, unused)"
    )
    return repeated.sortWithinPartitions(xxhash64("draw", "copy")).select("row.*")


def _sampling_columns(
    id_column: str,
    text_column: str,
    source_column: str,
    size: Callable[[Column], Column],
    seed: int,
) -> list[Column]:
    """Build the columns needed for sampling. Wrapping the source in the struct ``key`` makes joins null-safe."""
    doc_id = col(id_column).cast("long")
    text = col(text_column)
    return [
        doc_id.alias("doc_id"),
        struct(col(source_column).cast("string").alias("source")).alias("key"),
        greatest(size(text).cast("long"), lit(0)).alias("size"),
        hash_uniform(lit(seed), doc_id, text).alias("draw"),
    ]


def _solve_sampling_params(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_copies: int
) -> DataFrame:
    """Solve for the per-source parameters that determine each document's copy count."""
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "volume must not be negative, and max_copies must be at least 1"
        )
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = doc_sizes.sparkSession.createDataFrame(
            weight_rows, "source STRING, weight DOUBLE"
        )
    size_counts = materialize(
        doc_sizes.groupBy("key", "size").agg(expr("count(*) AS n"))
    )
    sources = _solve_tilts(
        size_counts,
        _compute_targets(size_counts, weights, volume, max_copies),
        max_copies,
    )
    return materialize(
        sources.join(_compute_cutoffs(doc_sizes, sources, max_copies), "key", "left")
    )


def _compute_targets(
    size_counts: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's size statistics and token ``target``.

    Uses water-filling: the tokens per unit of weight are increased until no additional source reaches its cap.
    """
    weights = weights.groupBy(expr("struct(string(source) AS source) AS key")).agg(
        expr("sum(weight) AS weight")
    )
    sources = size_counts.groupBy("key").agg(
        expr("sum(n * size) AS source_size"),
        expr("ceil(sqrt(sum(n))) AS n_bands"),
        expr("min(nullif(size, 0)) AS shortest"),
        expr(
            "double(sum(CAST(n * size AS DECIMAL(20)) * size)) / nullif(sum(n * size), 0) AS typical"
        ),
    )
    sources = sources.join(weights, "key", "left").withColumn(
        "weight", expr("greatest(double(weight), 0D)")
    )
    sources, total_size = materialize_with_metric(
        sources, "coalesce(sum(source_size), 0)"
    )
    level = 0.0
    cap = col("source_size") * max_copies
    weight = col("weight")
    while True:
        is_capped = cap <= weight * level
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), _deterministic_sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (volume * total_size - (capped_size or 0))
                / uncapped_weight
            )
            <= level
        ):
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * level)
            )
        level = next_level


def _solve_tilts(
    size_counts: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual for all sources at once by Newton's method, bisecting when a step leaves its bracket."""
    fixed_columns = ["key", "source_size", "target", "n_bands"]
    log_ratio = "ln(target / nullif(source_size, 0))"
    state = sources.selectExpr(
        *fixed_columns,
        f"""CASE WHEN target = 0 THEN double('-inf') WHEN target >= {max_copies} * source_size THEN double('inf')
            ELSE {log_ratio} / typical END AS tilt""",
        f"least({log_ratio} / shortest, 0D) AS low",
        f"ln({max_copies}) / shortest AS high",
    )
    expected_tokens = col("n") * col("size") * _sampling_rate(max_copies)
    curvature = when(
        _sampling_rate(max_copies) < max_copies, expected_tokens * col("size")
    )
    n_unconverged = True
    while n_unconverged:
        sums = (
            skew_join(size_counts, state, ["key"], "size", "inner")
            .groupBy(*fixed_columns, "tilt", "low", "high")
            .agg(
                _deterministic_sum(expected_tokens).alias("taken"),
                _deterministic_sum(curvature).alias("hessian"),
            )
        )
        steps = sums.selectExpr(
            *fixed_columns,
            "tilt",
            "if(taken < target, tilt, low) AS low",
            "if(taken > target, tilt, high) AS high",
            "tilt - try_divide(taken - target, hessian) AS step",
            f"coalesce(abs(taken - target) > greatest({_TOLERANCE} * target, 0.25), false) AS is_open",
        )
        tilt = "CASE WHEN NOT is_open THEN tilt WHEN step > low AND step < high THEN step ELSE (low + high) / 2 END"
        state, n_unconverged = materialize_with_metric(
            steps.withColumn("tilt", expr(tilt)), "count_if(is_open)"
        )
    return state.select(*fixed_columns, "tilt")


def _compute_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Compute each source's priority ``cutoff`` for extra copies, and the ``last_band`` that contains it.

    A source with n documents is split into sqrt(n) priority bands. Tokens are summed per band, and only the band in
    which the target is reached is sorted.
    """
    prioritised = _with_priorities(doc_sizes, sources, max_copies)
    bands = prioritised.groupBy("key", "target", "band").agg(
        expr("sum(floor(rate) * size) AS sure"),
        expr("sum(if(band IS NULL, 0, size)) AS offered"),
    )
    prefix_sum = "sum(offered) OVER (PARTITION BY key ORDER BY band) - offered"
    last_bands = materialize(
        bands.selectExpr(
            "key",
            "band",
            f"target - sum(sure) OVER (PARTITION BY key) - ({prefix_sum}) AS lacking",
        )
        .filter("band IS NOT NULL AND lacking >= 0")
        .groupBy("key")
        .agg(expr("max(band) AS band"), expr("min(lacking) AS lacking"))
    )
    return (
        skew_join(
            prioritised.filter("band IS NOT NULL"),
            last_bands,
            ["key", "band"],
            "draw",
            "inner",
        )
        .groupBy("key", "band", "lacking", "priority")
        .agg(expr("sum(size) AS offered"))
        .selectExpr(
            "*",
            "sum(offered) OVER (PARTITION BY key ORDER BY priority) - offered / 2 <= lacking AS is_taken",
        )
        .groupBy("key")
        .agg(
            expr("max(band) AS last_band"),
            expr("max(priority) FILTER (WHERE is_taken) AS cutoff"),
        )
    )


def _with_priorities(
    doc_sizes: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``rate`` and, for non-integer rates, a ``band`` and a ``priority`` that favours large fractional parts."""
    draw = col("draw")
    fraction = expr("nullif(rate - floor(rate), 0D)")
    return (
        skew_join(doc_sizes, sources, ["key"], "draw")
        .withColumn("rate", _sampling_rate(max_copies))
        .withColumn(
            "priority",
            draw * (1 - fraction) / (draw * (1 - fraction) + (1 - draw) * fraction),
        )
        .withColumn("band", expr("floor(priority * n_bands)"))
    )


def _with_copies(
    doc_sizes: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    copies = "floor(rate) + if(band < last_band OR priority <= cutoff, 1, 0)"
    return _with_priorities(doc_sizes, sources, max_copies).withColumn(
        "copies", expr(copies)
    )


def _sampling_rate(max_copies: int) -> Column:
    return expr(f"if(size > 0, least(exp(tilt * size), {max_copies}D), 0D)")


def _deterministic_sum(values: Column) -> Column:
    """Sum doubles as decimals so that the result does not depend on task completion order."""
    return F.sum(values.cast("decimal(38, 12)")).cast("double")
