"""Score download tasks by the probability that their URL returns a file."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from samplelake.functions.text import host_of
from samplelake.operators.downloads import get_pending_url_tasks
from samplelake.operators.queue_history import (
    INTERVAL_KEY,
    finished_task_intervals,
    aggregate_sources_by_interval,
)
from samplelake.operators.skew import skew_join

# Features use only information available at task creation time.
_FEATURE_EXPRESSIONS = {
    "host": "host",
    "domain": "substring_index(host, '.', -2)",
    "top_level": "substring_index(host, '.', -1)",
    "scheme": r"regexp_extract(url, r'^(\w+)://', 1)",
    "port": r"regexp_extract(url, r'://[^/]*:(\d+)', 1)",
    "folder": r"regexp_extract(url, r'://[^/]*/([^/?]*)/', 1)",
    "extension": r"regexp_extract(substring_index(url, '?', 1), r'[^/]/[^/]*\.(\w+)$', 1)",
    "has_query": "contains(url, '?')",
    "time_of_day": "hour(created_at) div 4",
    "weekend": "weekday(created_at) >= 5",
    "fetchall": "fetchall",
}


def labelled_tasks(tasks: DataFrame, sources: DataFrame, test_start: int) -> DataFrame:
    """Return finished and pending tasks with their features (``traits``), ``split`` and, if finished, ``label``.

    The label is true if a sample was recorded from the URL while the task ran. Tasks started at or after
    ``test_start`` are held out, so the model is evaluated on later data, as it would be in production.
    """
    finished = finished_task_intervals(tasks)
    positives = (
        aggregate_sources_by_interval(finished, sources, count("*"))
        .selectExpr(*INTERVAL_KEY, "true AS label")
        .distinct()
    )
    labelled = skew_join(finished, positives, INTERVAL_KEY, "id").selectExpr(
        *tasks.columns,
        f"if(began < {test_start}, 'train', 'test') AS split",
        "label IS NOT NULL AS label",
    )
    pending = get_pending_url_tasks(tasks).selectExpr("*", "'waiting'", "NULL")
    features_sql = ", ".join(
        f"concat_ws(' ', '{name}', string({expr}))"
        for name, expr in _FEATURE_EXPRESSIONS.items()
    )
    return (
        labelled.union(pending)
        .withColumn("host", host_of("url"))
        .selectExpr("id", "split", "label", f"array({features_sql}) AS traits")
    )


def train(
    examples: DataFrame, n_examples: int, n_features: int = 1 << 18, max_iter: int = 200
) -> PipelineModel:
    """Fit a logistic regression with L2 regularization, so a host seen only once has little influence.

    Args:
        n_features: Number of feature hashing buckets. Increase it if there are many more hosts than buckets.
        max_iter: Maximum number of iterations. A warning is logged if training reaches this limit.
    """
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=n_features
    )
    classifier = LogisticRegression(
        regParam=1 / n_examples, standardization=False, maxIter=max_iter, tol=1e-3
    )
    model = classifier.fit(
        hashing_tf.transform(examples.selectExpr("traits", "double(label) AS label"))
    )
    if model.summary.totalIterations >= max_iter:
        logging.getLogger("samplelake").warning(
            "The task model has not converged in %d steps", max_iter
        )
    return PipelineModel([hashing_tf, model])


def with_score(tasks: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the predicted probability from 0 to 1. Requires a ``traits`` column."""
    return model.transform(tasks).select(
        *tasks.columns, vector_to_array("probability")[1].alias("score")
    )


def compute_auc(scored: DataFrame, n_bins: int = 1_000_000) -> float | None:
    """Compute ROC AUC: the fraction of positive-negative pairs in which the positive row scores higher.

    Scores are binned at a resolution of ``1 / n_bins``, and ties count as half.
    """
    # Aggregate to one row per score bin to bound the size of the unpartitioned window.
    return (
        scored.groupBy(F.expr(f"floor(score * {n_bins}) AS step"))
        .agg(
            F.expr("double(count_if(label)) AS hits"),
            F.expr("double(count_if(NOT label)) AS misses"),
        )
        .selectExpr("*", "sum(misses) OVER (ORDER BY step) - misses / 2 AS outranked")
        .selectExpr("try_divide(sum(hits * outranked), sum(hits) * sum(misses))")
        .first()[0]
    )
