"""Photos named by content: equal ones share an object, and a second run changes nothing."""

import datetime as dt
import hashlib

from slabflow.operators.photo_store import stale_keys, store_photos_once
from slabflow.sinks.objects import ObjectStore, list_objects, read_object

LINK = "https://objects.example.net/slab-photos/"


def test_each_photo_is_stored_once(spark, tmp_path):
    t1, t2 = dt.datetime(2026, 11, 2), dt.datetime(2026, 11, 3)
    fetches = spark.createDataFrame([("u1", 200, b"old", t1), ("u1", 200, b"one", t2), ("u2", 200, b"one", t1), ("u3", 404, None, t1), ("u4", 200, b"four", t1)],
                                    "image_url STRING, status INT, body BINARY, fetched_at TIMESTAMP_NTZ")
    images = spark.createDataFrame([("a", "u1", f"{LINK}images/1.jpg"), ("b", "u2", None), ("c", "u3", f"{LINK}images/3.jpg"), ("d", None, ""), ("e", "u4", "")],
                                   "ID STRING, image_url STRING, image_link STRING")
    one, four = (f"images/{hashlib.sha256(body).hexdigest()}.jpg" for body in (b"one", b"four"))
    # A made-up store fault: one photo fails on every attempt.
    store = ObjectStore(str(tmp_path), "slab-photos", failures={four: 3})
    first = store_photos_once(images, fetches, store).cache()
    assert {r["ID"]: (r["image_link"], r["status"]) for r in first.collect()} == {
        "a": (LINK + one, "written"), "b": (LINK + one, "written"), "c": (f"{LINK}images/3.jpg", "no_image"), "d": ("", "no_image"), "e": ("", "failed")}
    assert [r["object_key"] for r in list_objects(spark, store).collect()] == [one] and read_object(store, one) == b"one"
    listing = spark.createDataFrame([("images/1.jpg",), ("images/2.jpg",), ("images/3.jpg",)], "object_key STRING")
    assert [r[0] for r in stale_keys(listing, images, first).collect()] == ["images/1.jpg"]
    again = store_photos_once(first.drop("status"), fetches, store)
    assert {r["ID"]: (r["image_link"], r["status"]) for r in again.collect()} == {
        r["ID"]: (r["image_link"], r["status"].replace("written", "existing")) for r in first.collect()}
