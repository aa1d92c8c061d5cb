"""Test physical query plans with automatic broadcast joins disabled."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from samplelake.queries import (
    catalog,
    contents,
    downloads,
    export,
    intake,
    learning,
    provenance,
    retention,
    similarity,
    usage,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plans_of(spark, odd_data, monkeypatch, capsys):
    """Return a function that runs a query and captures the physical plans of its result and every table it writes."""

    def wrap_with_explain(write):
        def explain_and_write(writer, *args, **options):
            writer._df.explain("formatted")
            write(writer, *args, **options)

        return explain_and_write

    def capture_plans(query):
        for name in ("parquet", "save"):
            monkeypatch.setattr(
                DataFrameWriter, name, wrap_with_explain(getattr(DataFrameWriter, name))
            )
        query(spark, odd_data).explain("formatted")
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        intake.ingest_submissions,
        intake.lookup_sample_ids,
        intake.intake_savings,
        intake.known_hash_filter,
        downloads.process_url_tasks,
        contents.enrich_pending_samples,
        similarity.fuzzy_match_submissions,
        contents.index_file_strings,
        contents.retype_catalog,
        contents.verify_blob_integrity,
        contents.adopt_orphan_blobs,
        provenance.embedded_urls,
        learning.learn_file_types,
    ],
)
def test_content_column_is_never_shuffled(plans_of, query):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans_of(query)
    )
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if re.search(r"\bcontent#", columns)
    ]


@pytest.mark.parametrize(
    "query, condition",
    [
        (export.samples_added_between, "GreaterThanOrEqual(added,"),
        (export.resume_daily_export, "GreaterThanOrEqual(added,"),
        (contents.enrich_pending_samples, "EqualTo(pending,1)"),
        (contents.backfill_sample_sizes, "IsNull(size)"),
        (downloads.next_url_tasks, "EqualNullSafe(started_at,"),
        (retention.rollup_api_calls, "LessThan(ts,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plans_of, query, condition):
    assert any(
        condition in pushed_filters
        for pushed_filters in re.findall("PushedFilters: .*", plans_of(query))
    )


def test_statistics_prune_hash_columns(plans_of):
    assert not re.search(
        "ReadSchema: .*(md5|sha1|sha256|ssdeep)", plans_of(catalog.refresh_stats_cache)
    )


def test_top_api_users_applies_partial_window_group_limit(plans_of):
    assert re.search(r"row_number\(\), 10, Partial", plans_of(usage.top_api_users))


@pytest.mark.parametrize(
    "query", [contents.enrich_pending_samples, contents.payload_entropy]
)
def test_python_udf_is_evaluated_once_per_file(plans_of, query):
    assert len(re.findall(r"(hash|profile)_contents\(", plans_of(query))) == 1


def test_classification_needs_no_python_udf_or_shuffle(plans_of):
    assert not re.search("Python|Exchange", plans_of(contents.classify_file_types))


def test_describing_formats_needs_no_shuffle(plans_of):
    assert "Exchange" not in plans_of(contents.describe_file_formats)


def test_statistics_scan_the_catalog_once(plans_of):
    assert (
        len(
            re.findall(
                "ReadSchema: struct<added:", plans_of(catalog.refresh_stats_cache)
            )
        )
        == 1
    )


def test_lineage_does_not_shuffle_candidate_pairs(plans_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans_of(similarity.variant_lineage)
    )
    assert shuffle_inputs and not [
        columns
        for columns in shuffle_inputs
        if re.search(r"\b(key_)?a#.*\b(key_)?b#", columns)
    ]


def test_format_grouping_does_not_shuffle_sha256_per_byte_run_or_prefix(plans_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]",
        plans_of(contents.group_unknown_formats),
    )
    exploded_inputs = [
        columns
        for columns in shuffle_inputs
        if re.search(r"\b(run|owner|opening|length)#", columns)
    ]
    assert exploded_inputs and not [
        columns for columns in exploded_inputs if "sha256#" in columns
    ]
