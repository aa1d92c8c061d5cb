"""Queries that fit and apply machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from samplelake.plans import learning
from samplelake.queries.common import trial_archive
from samplelake.sources.archive import Archive


def learn_file_types(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on the catalog's labels and return each stored file's predicted and labeled type."""
    return learning.learn_file_types(trial_archive(spark, folder)).rows


def predict_task_yield(
    spark: SparkSession, folder: str, test_start: date = date(2025, 3, 1)
) -> DataFrame:
    """Train on earlier download tasks and predict each finished or pending task's probability of yielding a file."""
    return learning.predict_task_yield(trial_archive(spark, folder), test_start).rows


def cluster_api_users(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each regular API user to one of five clusters based on their endpoint usage distribution."""
    return learning.cluster_api_users(trial_archive(spark, folder)).rows


def forecast_api_load(
    spark: SparkSession, folder: str, start: date = date(2025, 8, 9)
) -> DataFrame:
    """Return a two-week forecast of daily calls per endpoint, with actual counts and a naive baseline."""
    return learning.forecast_api_load(Archive(spark, folder), start).rows
