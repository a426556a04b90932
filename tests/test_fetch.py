"""Fetching with an injected fetcher: page URLs, one fetch per URL, and the live wave crawl."""

import tempfile

import pytest
from pyspark.sql import functions as F

from slabflow.plans import pages
from slabflow.sources import fetch
from tests.fake_site import FakeSite, listing_page

SITE = FakeSite(counts=(
    ("https://www.a.example.com/slab", (3, 3, 3, 2, 2)),
    ("https://b.example.org/list?x=1", (2, 3)),
    ("https://www.unreachable.example.com/s", (1,)),
))


def _tables(spark):
    folder = tempfile.mkdtemp(prefix="site-")
    spark.createDataFrame(
        [(1, "https://www.a.example.com", "https://www.a.example.com/slab"),
         (2, "https://b.example.org", "https://b.example.org/list?x=1"),
         (3, "https://www.unreachable.example.com", "https://www.unreachable.example.com/s")],
        "listing_id BIGINT, origin STRING, base_url STRING").write.parquet(f"{folder}/listings.parquet")
    spark.createDataFrame([], "listing_id BIGINT, page_no INT, url STRING, status INT, html STRING, "
                              "fetched_at TIMESTAMP_NTZ").write.parquet(f"{folder}/listing_pages.parquet")
    return folder


def test_expand_pages_plain_concatenation(spark):
    df = spark.createDataFrame([(1, "https://x.example/a/"), (2, "https://x.example/b?q=1")], "listing_id BIGINT, base_url STRING")
    got = sorted((r.listing_id, r.page_no, r.url) for r in fetch.expand_pages(df, 2).collect())
    assert got == [(1, 1, "https://x.example/a/"), (1, 2, "https://x.example/a//2"),
                   (2, 1, "https://x.example/b?q=1"), (2, 2, "https://x.example/b?q=1/2")]


def test_fetch_pages_live(spark):
    folder = _tables(spark)
    got = {(r.listing_id, r.page_no): r.status for r in pages.fetch_pages(spark, folder, 3, SITE).collect()}
    assert got[(1, 3)] == 200 and got[(2, 3)] == 404 and got[(3, 1)] is None


def test_stored_pages_are_all_answered(spark):
    folder = _tables(spark)
    stored = tempfile.mkdtemp(prefix="stored-")
    spark.read.parquet(f"{folder}/listings.parquet").write.parquet(f"{stored}/listings.parquet")
    spark.createDataFrame([(1, n, "u", 200, f"page {n}", None) for n in range(1, 13)],
                          "listing_id BIGINT, page_no INT, url STRING, status INT, html STRING, fetched_at TIMESTAMP_NTZ"
                          ).withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp_ntz")).write.parquet(f"{stored}/listing_pages.parquet")
    got = {(r.listing_id, r.page_no): r.html for r in pages.fetch_pages(spark, stored).collect()}
    assert got == {**{(1, n): f"page {n}" for n in range(1, 13)}, (2, 1): None, (3, 1): None}


def test_malformed_urls_are_request_errors():
    fetcher = fetch.HttpFetcher(timeout=1)
    assert [fetcher(u) for u in ("no scheme", "http://[bad", "http://x.example:port/", "")] == [(None, None)] * 4


def test_one_host_is_dealt_over_several_tasks(spark):
    urls = spark.createDataFrame([(f"https://one.example.com/{k}",) for k in range(64)], "url STRING")
    fetched = fetch.fetch_urls(urls, SITE, partitions=16).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in fetched}) > 2 and len({r.url for r in fetched}) == len(fetched) == 64


def test_a_page_limit_below_the_crawl_is_an_error(spark):
    with pytest.raises(RuntimeError, match="after page 2"):
        pages.crawl_in_waves(spark, _tables(spark), fetcher=SITE, max_pages=2)


def test_crawl_in_waves_live(spark):
    folder = _tables(spark)
    items = pages.crawl_in_waves(spark, folder, fetcher=SITE)
    kept = sorted({(r.listing_id, r.page_no, r.wave) for r in items.collect()})
    # Listing 1 stops after page 4 (count changed), listing 2 after page 2, listing 3 never starts.
    assert kept == [(1, 1, 1), (1, 2, 2), (1, 3, 3), (1, 4, 4), (2, 1, 1), (2, 2, 2)]
    assert items.count() == 3 * 3 + 2 + 2 + 3


def test_stored_pages_are_not_collected_to_join_their_waves(spark):
    folder = _tables(spark)
    rows = [(1, n, "u", 200, listing_page(3), None) for n in (1, 2)]
    spark.createDataFrame(rows, "listing_id BIGINT, page_no INT, url STRING, status INT, html STRING, fetched_at TIMESTAMP_NTZ").withColumn(
        "fetched_at", F.lit("2026-11-02").cast("timestamp_ntz")).write.mode("overwrite").parquet(f"{folder}/listing_pages.parquet")
    found = pages.crawl_in_waves(spark, folder)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.page_no, r.item_pos, r.wave) for r in found.collect()) == [(n, k, n) for n in (1, 2) for k in range(3)]
