"""Fetching listing pages and photos: page URLs, live HTTP fetches, stored replays.

Live fetches run in ``mapInArrow``: rows are repartitioned by host so each task talks
to few hosts, with one GET per URL, a timeout and no retry; a request error gives a
NULL status. The same tables can be produced offline by replaying stored responses,
which is a plain join, so crawls can be re-run and tested without a network.
"""

from __future__ import annotations

import contextlib
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabflow.session import ship_package, shuffle_partitions


def expand_pages(listings: DataFrame, max_pages: int = 5, first_page: int = 1) -> DataFrame:
    """(listing_id, page_no, url) for pages first_page..max_pages of every listing.

    Page 1 is the base URL; page n is base URL + '/' + n, by plain concatenation.
    """
    pages = listings.select(
        "listing_id", "base_url",
        F.explode(F.sequence(F.lit(first_page), F.lit(max_pages))).alias("page_no"),
    )
    return pages.select("listing_id", F.col("page_no").cast("int").alias("page_no"), page_url("base_url", "page_no").alias("url"))


def page_url(base_url: str, page_no: str) -> Column:
    return F.when(F.col(page_no) == 1, F.col(base_url)).otherwise(
        F.concat(F.col(base_url), F.lit("/"), F.col(page_no).cast("string")))


@dataclass(frozen=True)
class HttpFetcher:
    """One GET per URL with a timeout and no retry; headers are sent as given."""

    timeout: float = 10.0
    headers: tuple[tuple[str, str], ...] = ()
    binary: bool = False

    def __call__(self, url: str) -> tuple[int | None, bytes | str | None]:
        try:
            request = urllib.request.Request(url, headers=dict(self.headers))
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                status, data = response.status, response.read()
        except urllib.error.HTTPError as err:
            status, data = err.code, b""
            with contextlib.suppress(OSError, http.client.HTTPException):
                data = err.read()
        except (OSError, ValueError, http.client.HTTPException):
            return None, None
        if self.binary:
            return status, data
        return status, data.decode("utf-8", errors="replace")


def _fetch_batches(batches: Iterator[pa.RecordBatch], fetcher: Callable, binary: bool,
                   keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        statuses, bodies = [], []
        for url in batch.column("url").to_pylist():
            status, body = fetcher(url)
            statuses.append(status)
            bodies.append(body)
        arrays = [batch.column(c) for c in keep] + [
            pa.array(statuses, pa.int32()), pa.array(bodies, pa.binary() if binary else pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "status", "body"])


def fetch_urls(urls: DataFrame, fetcher: Callable | None = None, binary: bool = False,
               partitions: int | None = None, tasks_per_host: int = 8) -> DataFrame:
    """Fetch every ``url`` once; adds ``status`` and ``body`` (text, or bytes if binary).

    A host's URLs are dealt over up to ``tasks_per_host`` tasks, each with one request at a
    time; ``partitions`` sets how many tasks there are in all.
    """
    ship_package(urls.sparkSession)
    fetcher = fetcher or HttpFetcher(binary=binary)
    keep = list(urls.columns)
    host = F.regexp_extract(F.col("url"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1)
    share = F.pmod(F.xxhash64("url"), F.lit(tasks_per_host))
    spread = urls.repartition(partitions or shuffle_partitions(urls.sparkSession), host, share)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema.fields)
    schema += f", status INT, body {'BINARY' if binary else 'STRING'}"
    return spread.mapInArrow(lambda it: _fetch_batches(it, fetcher, binary, keep), schema)


def latest_stored_pages(stored_pages: DataFrame) -> DataFrame:
    """(listing_id, page_no, status, html) of the latest stored fetch of every page."""
    return (
        stored_pages.groupBy("listing_id", "page_no")
        .agg(F.max_by(F.struct("status", "html"), "fetched_at").alias("r"))
        .select("listing_id", "page_no", F.col("r.status").alias("status"), F.col("r.html").alias("html"))
    )


def replay_pages(urls: DataFrame, stored_pages: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Answer page requests from a stored crawl: the latest stored fetch of each
    (listing_id, page_no); pages never stored answer as request errors (NULL status).

    ``latest`` may pass a materialized ``latest_stored_pages`` table to reuse."""
    latest = latest if latest is not None else latest_stored_pages(stored_pages)
    return urls.join(latest, ["listing_id", "page_no"], "left")


def replay_images(urls: DataFrame, stored_fetches: DataFrame) -> DataFrame:
    """Answer photo requests from stored fetches: the latest fetch per URL, with the
    body kept only for status 200; never-fetched URLs are request errors."""
    latest = (
        stored_fetches.select("image_url", "status", "body", "fetched_at")
        .join(urls.select("image_url").distinct(), "image_url", "left_semi")
        .groupBy("image_url")
        .agg(F.max_by(F.struct("status", "body"), "fetched_at").alias("r"))
        .select("image_url", F.col("r.status").alias("status"),
                F.when(F.col("r.status") == 200, F.col("r.body")).alias("body"))
    )
    return urls.join(latest, "image_url", "left")
