"""Identify the language of whole texts with a byte-level convolutional network.

The network is trained on a bounded, class-balanced set of windows sampled with Spark. Its few thousand weights are
serialized with the tasks, which split each text into fixed-length windows and classify them in batches. Inference
needs no shuffle, and its working memory does not depend on text length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, when

from samplelake.llm.arrays import chunks, expand_counts, flatten_bytes
from samplelake.llm.byte_network import PAD, STRIDE, WINDOW, ByteNetwork, train
from samplelake.llm.documents import text_bytes, hash_uniform
from samplelake.operators.skew import skew_join
from samplelake.sources.scratch import materialize_with_metric

UNDETERMINED = "und"

# Maximum number of training windows, and the number sampled from each text.
MAX_TRAINING_WINDOWS = 65_536
_WINDOWS_PER_TEXT = 4

_LETTER_PATTERN = r"\p{L}"
_BATCH_WINDOWS = 32


class LanguageModel(NamedTuple):
    """A trained network and its language labels in class order. ``network`` is None if there are no languages."""

    languages: list[str]
    network: ByteNetwork | None


def fit_language_model(
    docs: DataFrame,
    max_training_windows: int = MAX_TRAINING_WINDOWS,
    filters_per_width: int = 16,
    steps_per_language: int = 150,
    seed: int = 0,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on at most ``max_training_windows`` windows, sampling texts and offsets by hash.

    Sampling is stratified with an equal quota per language, so rare languages are represented. Rows with a null
    language or no letters are dropped, duplicates count once, and other columns are ignored.
    """
    labelled = docs.select(
        col(language_column).cast("string").alias("language"),
        col(text_column).alias("text"),
    )
    labelled = labelled.filter(
        col("language").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    labelled = labelled.withColumn("draw", hash_uniform(lit(seed), col("text")))
    language_stats = labelled.groupBy("language").agg(
        expr("approx_count_distinct(draw) AS n_texts"), expr("min(draw) AS lowest_draw")
    )
    language_stats, n_languages = materialize_with_metric(language_stats, "count(*)")
    if not n_languages:
        return LanguageModel([], None)

    start_expr = f"int(pmod(xxhash64(draw, n), greatest(octet_length(text) - {WINDOW // 2}, 1))) + 1"
    windows_expr = f"transform(sequence(1, {_WINDOWS_PER_TEXT}), n -> substring(binary(text), {start_expr}, {WINDOW}))"
    examples = (
        skew_join(labelled, language_stats, ["language"], "draw")
        .withColumn("place", expr("(draw - lowest_draw) * n_texts"))
        .filter(col("place") <= max_training_windows / _WINDOWS_PER_TEXT / n_languages)
        .selectExpr("place", "language", f"explode({windows_expr}) AS window")
        .distinct()
        .orderBy("place", "language", "window")
        .limit(max_training_windows)
        .toArrow()
    )
    languages, labels = np.unique(examples["language"].to_numpy(), return_inverse=True)
    data, offsets = flatten_bytes(examples["window"].combine_chunks())
    windows = _extract_windows(data, offsets[:-1], offsets[1:])
    n_steps = steps_per_language * len(languages)
    return LanguageModel(
        languages.tolist(), train(windows, labels, filters_per_width, n_steps, seed)
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct with the text's most probable ``language`` and its probability as ``score``.

    Probabilities are averaged over all windows of the text, weighted by byte count. Ties go to the first language in
    code point order. The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model
    has no languages.
    """

    @arrow_udf("struct<language: string, score: double>")
    def classify(texts: pa.Array) -> pa.Array:
        probs = _mean_probabilities(texts, model)
        languages = pa.array([UNDETERMINED, *model.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [languages, probs.max(axis=1).clip(0, 1).round(5)], ["language", "score"]
        )

    return classify(text_bytes(when(text.rlike(_LETTER_PATTERN), text)))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``language`` and ``score`` for every row, including duplicates and rows with a null id."""
    scored = docs.select(
        col(id_column).alias("doc_id"),
        predict_language(col(text_column), model).alias("guess"),
    )
    return scored.select("doc_id", "guess.*")


def _mean_probabilities(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the weighted mean language probabilities per text. Column 0 is a zero placeholder for ``UNDETERMINED``."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    probs = np.zeros((len(texts), 1 + len(model.languages)))
    if model.network is None:
        return probs
    text_idx, window_idx = expand_counts(-(-lengths // STRIDE))
    starts = offsets[text_idx] + window_idx * STRIDE
    ends = offsets[text_idx + 1]
    weights = np.minimum(ends - starts, STRIDE) / lengths[text_idx]
    for batch in chunks(np.arange(len(text_idx)), _BATCH_WINDOWS):
        window_probs = model.network.probabilities(
            _extract_windows(data, starts[batch], ends[batch])
        )
        np.add.at(probs[:, 1:], text_idx[batch], window_probs * weights[batch, None])
    return probs


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract ``WINDOW`` bytes from each start offset, padding positions at or past the corresponding end offset."""
    positions = starts[:, None] + np.arange(WINDOW)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), np.int16(PAD)
    )
