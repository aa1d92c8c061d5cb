"""Predict a file's type from its content, using the catalog's labels as training data.

The catalog includes formats that the signature rules do not cover. A file's features (``traits``) combine the
rule-based type with its prefix bytes, bytes at other fixed offsets, and its byte distribution. The model is a decision
list (Yarowsky, "Decision lists for lexical ambiguity resolution", 1994): a table of each feature's most frequent label
and its confidence. Training and inference use aggregations and joins, so label and feature cardinality are unbounded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplelake.functions.byte_profile import byte_profile
from samplelake.functions.filetypes import file_type, is_informative
from samplelake.operators.intake import drop_empty_payloads
from samplelake.operators.skew import skew_join

_PREFIX_LENGTHS = (1, 2, 3, 4, 6, 8, 12, 16)

# Other positions of four-byte magic numbers. Positions are 1-based; negative ones count from the end.
_MARKER_POSITIONS = (5, 9, 258, -4)


def labelled_files(blobs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the features (``traits``), catalog ``label`` and ``split`` of each non-empty blob.

    A quarter of the labelled files, selected by hash, are held out as ``test``.
    """
    feature_specs = {
        f"'opens', hex(substr(content, 1, {length}))": length
        for length in _PREFIX_LENGTHS
    }
    feature_specs |= {
        f"'at {position}', hex(substr(content, {position}, 4))": 0
        for position in _MARKER_POSITIONS
    }
    feature_specs |= {
        f"'{kind}', ceil(8 * profile.{kind}_share)": 0
        for kind in ("printable", "zero", "high")
    }
    feature_specs |= {"'entropy', floor(profile.entropy)": 0, "'alone'": 0}
    feature_exprs = [
        f"struct(concat_ws(' ', by_rules, {expr}) AS trait, least({length}, length(content)) AS opening)"
        for expr, length in feature_specs.items()
    ]
    features = (
        drop_empty_payloads(blobs)
        .withColumns(
            {"by_rules": file_type("content"), "profile": byte_profile("content")}
        )
        .selectExpr(
            "sha256",
            f"array(struct('any file' AS trait, 0 AS opening), {', '.join(feature_exprs)}) AS traits",
        )
    )
    labels = (
        samples.filter("pending = 0")
        .filter(is_informative("ftype"))
        .groupBy("sha256")
        .agg(F.expr("min_by(ftype, id) AS label"))
    )
    return features.join(labels, "sha256", "left").selectExpr(
        "*",
        """CASE WHEN label IS NULL THEN 'unlabelled' WHEN right(sha256, 1) IN ('0', '1', '2', '3') THEN 'test'
                ELSE 'train' END AS split""",
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit the decision list: one row per ``trait`` with its ``predicted`` label, ``precedence`` and ``confidence``.

    A multi-byte prefix whose majority label is supported by multiple files takes precedence by length, so that
    subtypes of a common format are recognised. Otherwise, the feature with the highest confidence is used.
    """
    return (
        examples.selectExpr("label", "inline(array_distinct(traits))")
        .groupBy("trait", "opening", "label")
        .count()
        .groupBy("trait", "opening")
        .agg(
            F.expr("min(struct(-count, label)).label AS predicted"),
            F.expr("max(count) AS n"),
            F.expr("sum(count) AS total"),
        )
        .selectExpr(
            "trait",
            "predicted",
            "if(opening > 1 AND n > 1 AND 2 * n > total, opening, 0) AS precedence",
            "n / (total + if(opening > 1, 1, 2)) AS confidence",
        )
    )


def predict(files: DataFrame, model: DataFrame) -> DataFrame:
    """Return each file's ``sha256``, ``split``, ``label`` and ``predicted`` type (null only if the model is empty)."""
    features = files.selectExpr(
        "sha256", "split", "label", "explode(traits.trait) AS trait"
    )
    return (
        skew_join(features, model, ["trait"], "sha256")
        .groupBy("sha256", "split", "label")
        .agg(
            F.expr(
                "max(struct(precedence, confidence, predicted)).predicted AS predicted"
            )
        )
    )
