import inspect
import json

import pytest

from samplelake import cli
from samplelake.queries import all_queries
from samplelake.sources.archive import Archive
from tests.helpers import NOW, read_files, rows_of, sample, task, write_table


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_every_job_and_query_parameter_has_cli_option():
    leading_arg_counts = {
        **dict.fromkeys(cli.BATCH_JOBS, 1),
        **dict.fromkeys(all_queries(), 2),
    }
    for function, n_leading in (
        leading_arg_counts | dict.fromkeys(cli.STREAMING_JOBS, 3)
    ).items():
        assert set(list(inspect.signature(function).parameters)[n_leading:]) <= set(
            cli.OPTIONS
        ), function


@pytest.mark.parametrize(
    "words", [[], ["run"], ["stream"], ["query"], ["query", "approx_heavy_callers"]]
)
def test_help(words):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*words, "--help"])


def test_job_accepts_path_time_and_site_options(spark, run, make_archive, tmp_path):
    source = make_archive(
        url_tasks=[
            task(1, "http://mysite.example"),
            task(2, "http://hashdepot.example"),
        ],
        responses=[(1, 200, b"a", None), (2, 200, b"b", None)],
    ).folder.uri
    path_args = [
        "--input",
        source,
        "--output",
        tmp_path / "out",
        "--rows-to",
        tmp_path / "rows",
    ]
    stdout = run(
        "run", "process_url_tasks", *path_args, "--now", NOW, "--site", "mysite"
    )
    assert json.loads(stdout) == {
        "files_stored": 1,
        "samples_added": 1,
        "sources_added": 1,
    }
    assert rows_of(spark.read.parquet(str(tmp_path / "rows")), "id", "outcome") == [
        (1, "self"),
        (2, "accepted"),
    ]
    assert rows_of(Archive(spark, tmp_path / "out").read("samples")) == [
        sample(1, b"b", added=NOW, pending=1)
    ]


def test_job_runs_in_place_at_current_time_and_reports_superseded_paths(
    run, make_archive
):
    source = make_archive(users=[(1, 5, "192.0.2.1")]).folder.uri
    assert json.loads(run("run", "scrub_inactive_users", "--input", source)) == {
        "users_scrubbed": 1
    }
    assert "192.0.2.1" not in run(
        "query", "scan_table", "--input", source, "--table", "users"
    )
    assert run("show", "superseded", "--input", source) == f"{source}/users.parquet\n"


def test_export_raises_on_missing_folder(run, odd_data, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(
            "run",
            "export_daily_lists",
            "--input",
            odd_data,
            "--export-folder",
            tmp_path / "missing",
        )


def test_running_job_as_query_leaves_archive_unchanged(run, odd_data):
    before = read_files(odd_data)
    assert "scrubbed" in run("query", "scrub_inactive_users", "--input", odd_data)
    assert read_files(odd_data) == before


def test_stream_processes_each_inbox_file_exactly_once(
    spark, run, make_archive, tmp_path
):
    source = make_archive().folder.uri
    for i in range(2):
        write_table(tmp_path / "inbox" / f"{i}.parquet", "api_calls", [(NOW, "x", 1)])
        run(
            "stream",
            "count_api_calls",
            "--input",
            source,
            "--inbox",
            tmp_path / "inbox",
        )
    assert rows_of(Archive(spark, source).read("api_calls_daily"), "call_count") == [
        (2,)
    ]
