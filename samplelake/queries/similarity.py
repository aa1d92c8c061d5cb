"""Queries for fuzzy hash similarity between files."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.operators import similarity
from samplelake.queries.common import table, tables


def fuzzy_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of catalog samples with similar fuzzy hashes, along with their similarity scores."""
    return similarity.similar_pairs(table(spark, folder, "samples"))


def fuzzy_match_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most similar stored file for each unknown submitted file."""
    return similarity.match_submissions(*tables(spark, folder, "submissions", "blobs"))


def fuzzy_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster fuzzy-hashed samples into families, the connected components of pairs scoring at least 70."""
    return similarity.cluster_families(table(spark, folder, "samples"))


def variant_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fuzzy-hashed sample's parent (its most similar earlier variant) and lineage root."""
    return similarity.build_lineage(table(spark, folder, "samples"))
