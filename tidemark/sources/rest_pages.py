"""REST endpoints as a Spark data source: fetch pages on the executors.

Each start URL is one partition.  A partition fetches its URL, then keeps
following the RFC 5988 ``Link: <url>; rel="next"`` header until a page has
none, pausing between requests.  Rows are the raw pages (url, page number,
next link, fetch time, HTTP status, body), ready for ``flatten_collection``.
Failed requests are rows too (status and error body), so nothing is dropped.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "url string, page int, link_next string, fetched_at timestamp, http_status int, body string"

_NEXT = re.compile(r'<([^>]*)>\s*;\s*rel="?next"?', re.IGNORECASE)


def next_link(header: str | None) -> str | None:
    """The URL marked rel="next" in a Link header, if any."""
    if not header:
        return None
    match = _NEXT.search(header)
    return match.group(1) if match else None


Fetch = Callable[[str], tuple[int, str | None, str | None]]


def http_fetch(timeout: float) -> Fetch:
    """GET a URL: (status, Link header, body text); HTTP errors keep their status and body."""

    def fetch(url: str) -> tuple[int, str | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                body = response.read().decode("utf-8", errors="replace")
                return getattr(response, "status", 200) or 200, response.headers.get("Link"), body
        except urllib.error.HTTPError as error:
            body = error.read().decode("utf-8", errors="replace") if error.fp else None
            return error.code, error.headers.get("Link") if error.headers else None, body

    return fetch


def follow_pages(start: str, fetch: Fetch, pause_seconds: float = 0.01) -> Iterator[tuple]:
    """Fetch ``start`` and every page its next links lead to, one row per page."""
    url, page, seen = start, 1, set()
    while url and url not in seen:
        seen.add(url)
        status, link, body = fetch(url)
        following = next_link(link)
        yield (url, page, f"<{following}>; rel=\"next\"" if following else None,
               dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body)
        url, page = following, page + 1
        if url and pause_seconds:
            time.sleep(pause_seconds)


class RestPagesSource(DataSource):
    """``spark.read.format("rest_pages").option("urls", "u1,u2").load()``.

    Options: ``urls`` (comma-separated start URLs), ``timeout_seconds``
    (default 100) and ``pause_seconds`` between requests (default 0.01).
    """

    @classmethod
    def name(cls) -> str:
        return "rest_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RestPagesReader(self.options)


class RestPagesReader(DataSourceReader):
    def __init__(self, options):
        self.urls = [u.strip() for u in options.get("urls", "").split(",") if u.strip()]
        self.timeout = float(options.get("timeout_seconds", "100"))
        self.pause = float(options.get("pause_seconds", "0.01"))

    def partitions(self):
        return [InputPartition(u) for u in self.urls]

    def read(self, partition):
        yield from follow_pages(partition.value, http_fetch(self.timeout), self.pause)


def read_pages(spark, urls: list[str], **options: str):
    """Fetch the pages of ``urls`` (one task per URL) as a DataFrame."""
    spark.dataSource.register(RestPagesSource)
    return spark.read.format("rest_pages").option("urls", ",".join(urls)).options(**options).load()
