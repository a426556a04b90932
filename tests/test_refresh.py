import datetime as dt
import uuid

import numpy as np

from slabflow.operators import reports
from tests.test_images import make_png

MAIN = ("ID STRING, name STRING, stone_type STRING, color STRING, price DOUBLE, card_url STRING, site_name STRING, "
        "date_received TIMESTAMP_NTZ")
DETAILS = "ID STRING, availability DOUBLE, thickness DOUBLE, thickness_deviation DOUBLE"
IMAGES = "ID STRING, image_url STRING, image_link STRING"
DAY = [dt.datetime(2026, 11, d) for d in range(1, 6)]


def _main(id_, name, url, day):
    return (id_, name, None, None, 1.0, url, "x", day)


def _tables(spark):
    return {
        "main": spark.createDataFrame([_main("b", "old", "u1", DAY[0]), _main("c", "new", "u1", DAY[1]), _main("a", "same day", "u1", DAY[1]),
                                       _main("d", "undated", "u1", None), _main("e", "no link", None, DAY[2])], MAIN),
        "details": spark.createDataFrame([("b", 1.0, None, None), ("d", 2.0, None, None), ("lost", 3.0, None, None)], DETAILS),
        "images": spark.createDataFrame([("e", "p", None)], IMAGES),
    }


def _crawl(spark):
    """A made-up crawl of a product, a card without a link and one of an unknown listing; and the photo log."""
    photo = make_png(np.full((50, 50, 3), 9, dtype=np.uint8), 2)
    fetches = spark.createDataFrame([("p1", 200, photo, DAY[0])], "image_url STRING, status INT, body BINARY, fetched_at TIMESTAMP_NTZ")
    crawl = spark.createDataFrame(
        [(DAY[3], "x", "Slab", "", "", None, None, None, 5.0, "u1", "p1"), (DAY[3], "x", "Loose", "", "", None, None, None, None, "", ""),
         (DAY[3], None, "Unknown listing", "", "", None, None, None, None, None, "p1")],
        "date_received TIMESTAMP_NTZ, site_name STRING, name STRING, stone_type STRING, color STRING, availability DOUBLE, "
        "thickness DOUBLE, thickness_deviation DOUBLE, price DOUBLE, card_url STRING, image_url STRING")
    return crawl, fetches, photo


def _rows(spark, rows):
    fields = ["availability", "thickness", "thickness_deviation"]
    return spark.createDataFrame(rows, "site_name STRING, date_received TIMESTAMP_NTZ, card_url STRING, image_url STRING, price DOUBLE").selectExpr(
        "*", "'n' AS name", "'' AS stone_type", "' ' AS color", "CAST(NULL AS STRING) AS image_link", *[f"0D AS {f}" for f in fields])


def test_field_fill_compares_with_the_run_before(spark):
    rows = _rows(spark, [(None, DAY[0], "a", "", 1.0), ("", DAY[0], "b", "", float("nan")), ("", DAY[2], "b", "", None)])
    got = {(r.date_received.day, r.field): (r.n_rows, r.n_filled, r.share, r.prev_run, r.prev_share) for r in reports.field_fill_by_run(rows).collect()}
    assert len(got) == 20
    assert got[1, "price"] == (2, 1, 0.5, None, None)
    assert got[3, "price"] == (1, 0, 0.0, DAY[0], 0.5)
    assert got[3, "color"][:3] == got[3, "thickness"][:3] == (1, 1, 1.0)
    assert got[3, "stone_type"][1] == 0


def test_same_photo_offers_take_the_latest_price(spark):
    fetches = spark.createDataFrame([("p1", 200, b"x", DAY[0]), ("p2", 200, b"x", DAY[0]), ("p3", 200, b"y", DAY[0]), ("p4", 404, b"x", DAY[0])],
                                    "image_url STRING, status INT, body BINARY, fetched_at TIMESTAMP_NTZ")
    rows = _rows(spark, [("s", DAY[0], "a", "p1", 9.0), ("s", DAY[1], "a", "p9", 4.0), ("s", DAY[1], "a", "p1", 5.0), ("s", DAY[2], "a", "p1", None),
                         ("s", DAY[0], "b", "p2", 3.0), ("s", DAY[0], "c", "p3", 1.0), ("s", DAY[0], "d", "p4", 1.0), ("s", DAY[0], "e", "p2", None)])
    got = {r.card_url: (r.n_links, r.price_run, r.price, r.lowest_price) for r in reports.same_photo_offers(rows, fetches).collect()}
    assert got == {"a": (3, DAY[1], 5.0, 3.0), "b": (3, DAY[0], 3.0, 3.0), "e": (3, None, None, 3.0)}
