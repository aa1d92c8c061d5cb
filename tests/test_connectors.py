"""Tests for text dumps, JDBC imports and HTTP downloads. No test opens a connection to another process."""

import io
import time

import pytest
import requests

from samplelake.plans import intake, loading
from samplelake.sources.archive import Archive
from samplelake.sources.database import DATABASE_TABLES
from samplelake.sources.web import ResponseTooLargeError, ProxyDownloader
from tests.helpers import NOW, rows_of, sample, snapshot, task, epoch_to_datetime

# Synthetic values that a dump format would corrupt without correct escaping and null handling.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\\N",
    "NULL",
    "a\tb",
    "a\r\nb\n",
    "\\",
    "\\\\t",
    "\\\t",
    '"q",\'',
    "\0",
    "\ufeffé😀\u2028",
]


def test_dump_round_trips_edge_case_strings(make_archive, tmp_path):
    rows = [
        sample(id, ftype=text, ssdeep=text, size=-id or None)
        for id, text in enumerate(EDGE_CASE_STRINGS)
    ]
    archive = make_archive(samples=rows)
    dump_path = str(tmp_path / "dump")
    loading.dump_table(archive, dump_path)
    assert loading.load_dump(archive, dump_path).counts == {
        "loaded": len(rows),
        "quarantined": 0,
    }
    assert rows_of(archive.read("samples")) == rows


@pytest.mark.parametrize("table", ["url_tasks", "api_calls_daily", "blobs"])
def test_dump_round_trips_other_tables(like_a_cluster, odd_archive, tmp_path, table):
    before = snapshot(odd_archive, table)
    loading.dump_table(odd_archive, str(tmp_path / "dump"), table)
    loading.load_dump(odd_archive, str(tmp_path / "dump"), table)
    assert snapshot(odd_archive, table) == before


def test_malformed_records_are_quarantined_with_raw_text(make_archive, tmp_path):
    # These records are intentionally malformed.
    malformed = [
        "2\tn/a\tx",
        "3\t1.5\tx",
        f"4\t{2**63}\tx",
        "5\t\tx",
        "6\t1",
        "7\t1\tx\ty",
        "\\N\t1\tx",
    ]
    (tmp_path / "dump.txt").write_text("\n".join(["1\t\\N\t", *malformed]))
    archive = make_archive()
    loading.load_dump(archive, str(tmp_path / "dump.txt"), "users")
    assert rows_of(archive.read("users")) == [(1, None, "")]
    expected_errors = [["last_login"]] * 4 + [["field_count"]] * 2 + [["id"]]
    assert rows_of(archive.read("quarantined_records"), "record", "faults") == list(
        zip(malformed, expected_errors)
    )


@pytest.fixture(scope="module")
def jdbc_url(spark, odd_data):
    """Load the edge-case tables into Spark's bundled Derby, in memory in the test JVM, and return its JDBC URL."""
    url = "jdbc:derby:memory:site;create=true"
    spark._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    for name, (db_table, _) in DATABASE_TABLES.items():
        df = Archive(spark, odd_data).read(name)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, db_table)
    return url


def test_database_import_copies_all_tables_and_retries_on_concurrent_change(
    spark, jdbc_url, odd_archive, tmp_path, monkeypatch
):
    original_write = Archive.write
    logins = [(98, NOW, "late"), (97, NOW, "late")]

    def write_with_concurrent_login(self, change):
        if change.table == "stats_cache" and logins:
            login_df = spark.createDataFrame(
                [logins.pop()],
                "ID BIGINT, LAST_LOGIN BIGINT, LAST_LOGIN_IP_ADDRESS STRING",
            )
            login_df.write.jdbc(jdbc_url, "tbl_users", mode="append")
        return original_write(self, change)

    monkeypatch.setattr(Archive, "write", write_with_concurrent_login)
    archive = Archive(spark, tmp_path / "imported")
    with pytest.raises(loading.UnstableDatabaseError):
        loading.import_database(archive, {"url": jdbc_url}, connections=3, attempts=1)
    assert not archive.has("samples")

    loading.import_database(archive, {"url": jdbc_url}, connections=3, attempts=2)
    expected = snapshot(odd_archive, *DATABASE_TABLES)
    expected["users"] += [(97, NOW, "late"), (98, NOW, "late")]
    assert snapshot(archive, *DATABASE_TABLES) == expected


def test_fetches_each_pending_url_once_and_records_failures(make_archive, tmp_path):
    log_path = tmp_path / "requested"

    def fake_download(url):
        with log_path.open("a") as log_file:
            log_file.write(f"{url}\n")
        if url == "slow":
            raise TimeoutError("no answer")
        return 200, url.encode()

    tasks = [
        task(1, "a"),
        task(2, "a"),
        task(3, "slow"),
        task(4, "hashdepot"),
        task(5, "b"),
    ]
    archive = make_archive(
        url_tasks=[*tasks, task(6, "c", epoch_to_datetime(NOW))],
        responses=[(5, 404, None, None)],
    )
    assert intake.fetch_task_urls(archive, fake_download).counts == {
        "responses_added": 3,
        "failures": 1,
    }
    assert intake.fetch_task_urls(archive, fake_download).counts == {
        "responses_added": 0,
        "failures": 0,
    }
    assert sorted(log_path.read_text().split()) == ["a", "slow"]
    assert rows_of(archive.read("responses")) == [
        (1, 200, b"a", None),
        (2, 200, b"a", None),
        (3, None, None, "TimeoutError: no answer"),
        (5, 404, None, None),
    ]


@pytest.fixture
def sent(monkeypatch):
    """Stub every HTTP request with a 1 MB response and record the options it was sent with."""
    recorded_options = []

    def fake_send(self, request, **options):
        recorded_options.append(options)
        response = requests.Response()
        response.status_code, response.raw, response.request = (
            203,
            io.BytesIO(bytes(10**6)),
            request,
        )
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", fake_send)
    return recorded_options


def test_downloader_uses_proxy_and_enforces_size_limit(sent):
    proxy = "socks5h://proxy.invalid:9050"
    assert ProxyDownloader(proxy)("https://a.example/") == (203, bytes(10**6))
    assert (sent[0]["proxies"]["https"], sent[0]["timeout"]) == (proxy, 30)
    with pytest.raises(ResponseTooLargeError, match="status 203, cut after 1000 bytes"):
        ProxyDownloader(proxy, max_bytes=1_000)("http://a.example/")


def test_slow_download_does_not_time_out_while_receiving_data(sent, monkeypatch):
    def slow_iter_content(response, size):
        for _ in range(5):
            time.sleep(0.02)
            yield b"x"

    monkeypatch.setattr(requests.Response, "iter_content", slow_iter_content)
    assert ProxyDownloader("http://proxy.invalid", timeout=0.05)(
        "http://a.example/"
    ) == (203, b"xxxxx")


def test_downloader_requires_proxy():
    with pytest.raises(ValueError):
        ProxyDownloader("")
