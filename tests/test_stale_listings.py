from datetime import datetime

from slabflow.operators.reports import stale_listing_report


def test_listings_behind_the_latest_day(spark):
    listings = spark.createDataFrame([(k, f"u{k}") for k in (1, 2, 3)], "listing_id BIGINT, base_url STRING")
    pages = spark.createDataFrame([(1, datetime(2026, 11, 5, 0, 1)), (1, datetime(2026, 11, 1)), (2, datetime(2026, 11, 4, 23, 59)),
                                   (2, datetime(2026, 11, 4, 23, 59)), (9, datetime(2026, 11, 5))], "listing_id BIGINT, fetched_at TIMESTAMP_NTZ")
    got = {tuple(r) for r in stale_listing_report(listings, pages).collect()}
    assert got == {(2, "u2", datetime(2026, 11, 4, 23, 59), 1), (3, "u3", None, None)}
    empty = stale_listing_report(listings, pages.limit(0)).collect()
    assert {tuple(r) for r in empty} == {(k, f"u{k}", None, None) for k in (1, 2, 3)}
