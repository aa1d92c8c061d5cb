"""Downloading URLs from tasks."""

from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from samplelake.settings import DOWNLOAD_TIMEOUT_SECONDS, MAX_DOWNLOAD_BYTES, SITE_NAME
from samplelake.sources.scratch import materialize
from samplelake.sources.tasks import (
    to_record_batches,
    iter_batch_rows,
    repartition_for_parallelism,
)

try:
    import requests
except ImportError:
    requests = None

# Gives a URL's HTTP status and body, or raises.
Downloader = Callable[[str], tuple[int, bytes]]

_DOWNLOADS_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "status": pa.int32(),
        "content": pa.binary(),
        "error": pa.string(),
    }
)


class ResponseTooLargeError(Exception):
    """A body was over the limit, so it was not read to its end and is not kept."""


@dataclass(frozen=True)
class ProxyDownloader:
    """Downloads through a proxy and never directly, since the URLs are hostile and must not see the cluster."""

    proxy: str
    timeout: float = DOWNLOAD_TIMEOUT_SECONDS
    max_bytes: int = MAX_DOWNLOAD_BYTES
    user_agent: str = f"Mozilla/5.0 (compatible; {SITE_NAME})"

    def __post_init__(self) -> None:
        if requests is None:
            raise ImportError(
                "Downloading needs the package requests; install samplelake[fetch]"
            )
        if not self.proxy:
            raise ValueError("Downloading needs a proxy")

    def __call__(self, url: str) -> tuple[int, bytes]:
        """Fetch one URL. The timeout holds for connecting and for each read, so a slow but steady body arrives."""
        with requests.get(
            url,
            proxies=dict.fromkeys(("http", "https"), self.proxy),
            headers={"User-Agent": self.user_agent},
            timeout=self.timeout,
            stream=True,
        ) as response:
            body = bytearray()
            for chunk in response.iter_content(1 << 16):
                body += chunk
                if len(body) > self.max_bytes:
                    raise ResponseTooLargeError(
                        f"status {response.status_code}, cut after {self.max_bytes} bytes"
                    )
            return response.status_code, bytes(body)


def download_urls(
    urls: DataFrame, download: Downloader, connections: int = 8
) -> DataFrame:
    """Download each distinct ``url`` once, giving its ``status`` and ``content`` or its ``error``.

    Each task keeps up to ``connections`` downloads going. The result is materialized, because downloading
    again need not give the same bytes.
    """

    def attempt(url: str) -> dict:
        try:
            status, content = download(url)
        except Exception as error:
            return {
                "url": url,
                "status": None,
                "content": None,
                "error": f"{type(error).__name__}: {error}",
            }
        return {"url": url, "status": status, "content": content, "error": None}

    def as_they_finish(wanted: Iterator[str]) -> Iterator[dict]:
        with ThreadPoolExecutor(connections) as pool:
            running = {pool.submit(attempt, url) for url in islice(wanted, connections)}
            while running:
                finished, running = wait(running, return_when=FIRST_COMPLETED)
                running |= {
                    pool.submit(attempt, url) for url in islice(wanted, len(finished))
                }
                yield from (future.result() for future in finished)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            as_they_finish(row["url"] for row in iter_batch_rows(batches)),
            _DOWNLOADS_SCHEMA,
        )

    distinct = repartition_for_parallelism(urls.select("url").distinct(), "url")
    return materialize(
        distinct.mapInArrow(
            fetch, "url STRING, status INT, content BINARY, error STRING"
        )
    )
