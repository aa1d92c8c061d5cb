"""Jobs that train models, run inference, and evaluate on held-out data."""

from datetime import date

from pyspark.ml import PipelineModel

from samplelake.functions.times import date_to_epoch
from samplelake.models import api_load, file_types, task_yield, user_clusters
from samplelake.operators.usage import combined_usage
from samplelake.plans.result import JobResult, commit_job, log_counts
from samplelake.sources.archive import Archive, Replace
from samplelake.sources.folders import unique_name
from samplelake.sources.scratch import (
    ObservedMetrics,
    materialize,
    materialize_with_metric,
)


def save_model(archive: Archive, name: str, model: PipelineModel) -> None:
    """Save a model in the archive and register it as the current version of ``name``."""
    model_path = unique_name(f"models/{name}/")
    model.save(archive.folder.uri_of(model_path))
    archive.commit({}, {f"model {name}": model_path})


def load_model(archive: Archive, name: str) -> PipelineModel:
    """Load the current version of the named model, such as ``task_yield``."""
    return PipelineModel.load(archive.folder.uri_of(archive.notes[f"model {name}"]))


def learn_file_types(archive: Archive) -> JobResult:
    """Train a file type classifier on the catalog's labels, save it, and predict every stored file's type."""
    files = materialize(
        file_types.labelled_files(archive.read("blobs"), archive.read("samples"))
    )
    archive.commit(
        archive.write(
            Replace(
                "file_type_model", file_types.train(files.filter("split = 'train'"))
            )
        )
    )
    observed = ObservedMetrics(
        file_types.predict(files, archive.read("file_type_model")),
        test_rows="count_if(split = 'test')",
        test_accuracy="avg(if(split = 'test', int(predicted <=> label), NULL))",
    )
    predictions = materialize(observed.rows)
    log_counts("learn_file_types", observed.values)
    return JobResult(predictions, observed.values)


def predict_task_yield(archive: Archive, test_from: date) -> JobResult:
    """Train a model to predict whether a URL yields a file, save it, and score finished and pending tasks."""
    tasks, n_train = materialize_with_metric(
        task_yield.labelled_tasks(
            archive.read("url_tasks"),
            archive.read("sample_sources"),
            date_to_epoch(test_from),
        ),
        "count_if(split = 'train')",
    )
    if n_train:
        save_model(
            archive,
            "task_yield",
            task_yield.train(tasks.filter("split = 'train'"), n_train),
        )
        scored = task_yield.with_score(tasks, load_model(archive, "task_yield"))
    else:
        scored = tasks.selectExpr("*", "0.5D AS score")
    predictions = materialize(scored.drop("traits"))
    metrics = {
        "train_rows": n_train,
        "test_auc": task_yield.compute_auc(predictions.filter("split = 'test'")),
    }
    log_counts("predict_task_yield", metrics)
    return JobResult(predictions, metrics)


def cluster_api_users(archive: Archive) -> JobResult:
    """Group API users into five clusters by endpoint usage, and write each cluster's centroid."""
    usage = combined_usage(archive.read("api_calls"), archive.read("api_calls_daily"))
    assignments, centroids = user_clusters.cluster_users(usage)
    observed = ObservedMetrics(centroids, clusters="size(collect_set(cluster))")
    written_paths = archive.write(Replace("user_cluster_means", observed.rows))
    commit_job(archive, "cluster_api_users", written_paths, observed.values)
    return JobResult(assignments, observed.values)


def forecast_api_load(archive: Archive, start: date) -> JobResult:
    """Forecast two weeks of daily calls per endpoint, and compare with actuals where available."""
    usage = combined_usage(archive.read("api_calls"), archive.read("api_calls_daily"))
    observed = ObservedMetrics(
        api_load.forecast_load(usage, start),
        forecast_squared_error="sum(pow(forecast - actual, 2))",
        baseline_squared_error="sum(pow(baseline - actual, 2))",
    )
    forecast = materialize(observed.rows)
    log_counts("forecast_api_load", observed.values)
    return JobResult(forecast, observed.values)
