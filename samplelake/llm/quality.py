"""Score document quality from text and source site using hierarchical empirical Bayes.

A logistic regression on the full text gives each document's evidence as a log likelihood ratio. Its prior is the
proportion of good documents under its path, shrunk toward the host's proportion, which is in turn shrunk toward the
corpus proportion. The shrinkage strength at each level is estimated from the between-group variance, using the
beta-binomial method of moments (Kleinman, "Proportions with extraneous variance", 1973). As a result, a large site's
prior is dominated by its own data, a sparse site falls back to the global prior, and when sites do not differ the
score depends only on the text.

Texts are scored without a shuffle. The statistics for each level are grouped sums over all documents.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    nullif,
    regexp_extract,
    struct,
)

from samplelake.llm.arrays import chunks, lengths_to_offsets
from samplelake.llm.documents import (
    WORD_PATTERN,
    document_key,
    with_document_key,
    join_on_document_key,
    split_by_ids,
    text_bytes,
    hash_uniform,
    iter_word_blocks,
)
from samplelake.llm.url_filter import url_host, url_path
from samplelake.operators.skew import skew_join
from samplelake.sources.scratch import materialize, materialize_with_metric

# Maximum number of labelled documents used to fit the classifier.
MAX_TRAINING_ROWS = 10_000

_WORD_HASH_BUCKETS = 256
_N_FEATURES = 256 + _WORD_HASH_BUCKETS + 4

# Distinct words are counted per segment of this many words, so that the distinct ratio does not fall with text length.
_SEGMENT_WORDS = 128

# Added to each feature's standard deviation before scaling, to avoid amplifying rare bytes.
_MIN_STDDEV = 0.05
_RIDGE_PENALTY = 1.0

# Bounds on each level's prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e9


class TextModel(NamedTuple):
    """A logistic quality model: log odds are ``prior_log_odds`` plus the evidence ``features @ weights + intercept``."""

    weights: np.ndarray
    intercept: float
    prior_log_odds: float


def site_levels(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory, each null if absent."""
    directory = regexp_extract(url_path(url), "^(/[^/]*/)", 1)
    return nullif(url_host(url), lit("")), nullif(directory, lit(""))


def fit_text_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TextModel:
    """Fit the classifier on at most ``max_training_rows`` documents labelled good (1) or bad (0) in ``labels``.

    Documents are sampled by a hash of their ids. Null labels, null ids and texts without words are excluded, and
    multiple labels for one id are averaged. With no labels, the model gives zero evidence and keeps every text that
    contains words.
    """
    doc_id = col(id_column).cast("long").alias("doc_id")
    label = col(label_column).cast("double")
    texts = docs.select(doc_id, col(text_column).alias("text"))
    doc_labels = (
        labels.filter(label.between(0, 1))
        .groupBy(doc_id)
        .agg(avg(label).alias("label"))
    )
    doc_labels, n_labels = materialize_with_metric(
        doc_labels.join(texts.select("doc_id"), "doc_id", "left_semi"), "count(*)"
    )
    draw = hash_uniform(col("doc_id"))
    sampled_labels = (
        doc_labels.filter(draw * n_labels <= 2 * max_training_rows)
        .orderBy(draw)
        .limit(max_training_rows)
    )

    @arrow_udf("array<float>")
    def compute_features(values: pa.Array) -> pa.Array:
        rows = np.array(
            [_extract_features(value.as_py()) for value in values], np.float32
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.full(len(rows), _N_FEATURES)), rows.ravel()
        )

    examples = texts.join(broadcast(sampled_labels), "doc_id").filter(
        col("text").rlike(WORD_PATTERN)
    )
    key = document_key(col("doc_id"), col("text"))
    with_features = examples.select(
        *key, "label", compute_features(text_bytes("text")).alias("features")
    )
    training_data = (
        with_features.orderBy("doc_id", "variant").limit(max_training_rows).toArrow()
    )
    feature_matrix = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    return _fit_logistic_regression(feature_matrix, training_data["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    model: TextModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute ``quality``, the probability that a row is good, and set ``keep`` if it is at least ``threshold``.

    The output also includes ``doc_id``, ``variant``, ``host``, ``path``, the classifier-only ``text_score``, and the
    leave-one-out ``host_prior`` and ``path_prior``, which exclude the document's own score.

    A text that is null or has no words gets quality 0 and null scores, and does not affect its site's priors. A null
    host or path forms its own group. Duplicate rows are all counted, ids may be null, and other columns are ignored.
    """

    @arrow_udf("double")
    def compute_evidence(values: pa.Array) -> pa.Array:
        texts = (value.as_py() for value in values)
        return pa.array(
            [_evidence(model, text) if text.strip() else None for text in texts],
            pa.float64(),
        )

    site = struct(host.cast("string").alias("host"), path.cast("string").alias("path"))
    key = document_key(col(id_column), col(text_column))
    scored = materialize(
        docs.select(
            *key,
            site.alias("site"),
            compute_evidence(text_bytes(text_column)).alias("evidence"),
        )
    )
    scored = scored.withColumn(
        "text_score", _sigmoid(col("evidence") + model.prior_log_odds)
    )

    by_site = scored.filter("evidence IS NOT NULL").groupBy("site")
    paths = by_site.agg(
        expr("count(*) AS n"), expr("sum(CAST(text_score AS DECIMAL(13, 12))) AS good")
    )
    paths = materialize(paths.selectExpr("*", "struct(site.host) AS host"))
    hosts = paths.groupBy("host").agg(
        expr("sum(n) AS host_n"), expr("sum(good) AS host_good")
    )
    hosts, (corpus_n, corpus_good) = materialize_with_metric(
        hosts, "array(double(sum(host_n)), double(sum(host_good)))"
    )
    sites = materialize(skew_join(paths, hosts, ["host"], "site").drop("host"))
    host_strength = _prior_strength(
        hosts.select("host_n", "host_good", lit(corpus_n), lit(corpus_good))
    )
    path_strength = _prior_strength(sites.select("n", "good", "host_n", "host_good"))

    def posterior(prior: Column, strength: float, n_good: Column, n: Column) -> Column:
        return (prior * strength + n_good.cast("double") - col("text_score")) / (
            n + strength - 1
        )

    corpus_prior = posterior(
        _sigmoid(lit(model.prior_log_odds)),
        _MIN_STRENGTH,
        lit(corpus_good),
        lit(corpus_n),
    )
    clipped_prior = greatest(lit(1e-9), least(col("path_prior"), lit(1 - 1e-9)))
    return (
        skew_join(scored, sites, ["site"], "doc_id, variant")
        .withColumn(
            "host_prior",
            posterior(corpus_prior, host_strength, col("host_good"), col("host_n")),
        )
        .withColumn(
            "path_prior",
            posterior(col("host_prior"), path_strength, col("good"), col("n")),
        )
        .withColumn(
            "quality",
            coalesce(
                _sigmoid(col("evidence") + log(clipped_prior / (1 - clipped_prior))),
                lit(0.0),
            ),
        )
        .withColumn("keep", col("quality") >= threshold)
        .select(
            "doc_id",
            "variant",
            "site.*",
            "text_score",
            "host_prior",
            "path_prior",
            "quality",
            "keep",
        )
    )


def drop_rejected(
    docs: DataFrame,
    scores: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows rejected by ``score_quality``, preserving all columns.

    Rows with the same id and text are kept or dropped together.
    """
    rejected = materialize(
        scores.filter("NOT keep").select("doc_id", "variant").distinct()
    )
    unmatched, candidates = split_by_ids(
        with_document_key(docs, id_column, text_column), rejected
    )
    return unmatched.union(
        join_on_document_key(candidates, rejected, "left_anti")
    ).select("row.*")


def _prior_strength(groups: DataFrame) -> float:
    """Estimate the parent prior's pseudo-count from the total and good document counts of each group and its parent."""
    groups = groups.toDF("n", "good", "parent_n", "parent_good").selectExpr(
        "n",
        "double(good) / n AS share",
        "double(parent_good) / parent_n AS mean",
        "1 - n / parent_n AS freedom",
    )
    observed, expected, upper_bound = groups.selectExpr(
        "sum(n * pow(share - mean, 2))",
        "sum(mean * (1 - mean) * freedom)",
        "sum(mean * (1 - mean) * freedom * n)",
    ).first()
    if not observed or observed <= expected or upper_bound <= expected:
        return _MAX_STRENGTH
    # Round to remove floating-point noise caused by summation order.
    return round(
        min(
            max((upper_bound - observed) / (observed - expected), _MIN_STRENGTH),
            _MAX_STRENGTH,
        ),
        3,
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _evidence(model: TextModel, text: bytes) -> float:
    return _extract_features(text) @ model.weights + model.intercept


def _extract_features(text: bytes) -> np.ndarray:
    """Extract byte frequencies, hashed word frequencies, and repetition and length statistics from a text."""
    bucket_counts = np.zeros(_WORD_HASH_BUCKETS)
    n_distinct = 0
    n_adjacent_repeats = 0
    for words in iter_word_blocks(text):
        hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
        bucket_counts += np.bincount(
            hashes % _WORD_HASH_BUCKETS, minlength=_WORD_HASH_BUCKETS
        )
        segment_hashes = np.sort(np.arange(len(words)) // _SEGMENT_WORDS << 32 | hashes)
        n_distinct += len(words) - np.count_nonzero(
            segment_hashes[1:] == segment_hashes[:-1]
        )
        n_adjacent_repeats += np.count_nonzero(hashes[1:] == hashes[:-1])
    n_words = bucket_counts.sum()
    text_stats = [
        n_distinct / n_words,
        n_adjacent_repeats / n_words,
        np.log(len(text) / n_words),
        1 / np.sqrt(n_words),
    ]
    byte_counts = np.zeros(256)
    np.add.at(byte_counts, np.frombuffer(text, np.uint8), 1.0)
    return np.concatenate(
        [np.sqrt(byte_counts / len(text)), np.sqrt(bucket_counts / n_words), text_stats]
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> TextModel:
    """Fit a ridge logistic regression using Newton's method with backtracking line search."""
    prior_log_odds = float(np.log((labels.sum() + 2) / ((1 - labels).sum() + 1)))
    if not len(labels):
        return TextModel(np.zeros(_N_FEATURES), 0.0, prior_log_odds)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + _MIN_STDDEV
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients + prior_log_odds
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + _RIDGE_PENALTY * coefficients @ coefficients / 2

    params = np.zeros(design.shape[1])
    improvement = np.inf
    while improvement > 1e-3:
        probabilities = (1 + np.tanh((design @ params + prior_log_odds) / 2)) / 2
        stddevs = np.sqrt(probabilities * (1 - probabilities))[:, None]
        weighted_blocks = map(np.multiply, chunks(design, 1024), chunks(stddevs, 1024))
        hessian = sum(
            block.T @ block for block in weighted_blocks
        ) + _RIDGE_PENALTY * np.eye(len(params))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - _RIDGE_PENALTY * params
        )
        while (improvement := loss(params) - loss(params + step)) < 0:
            step /= 2
        params += step
    weights = params[:-1] / scale
    return TextModel(weights, float(params[-1] - mean @ weights), prior_log_odds)
