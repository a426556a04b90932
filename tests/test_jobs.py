"""Cross-checks of composite jobs on the stored tables: photo colours against a plain
group-by over the pixel table, and the laws of loading and the end-to-end run."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from slabflow.operators import colors
from slabflow.plans import loading, pages
from slabflow.session import read_table
from slabflow.sinks.objects import ObjectStore, list_objects, read_object


def test_dominant_color_equals_pixel_group_by(spark, data_dir):
    fetches = read_table(spark, os.path.join(data_dir, "sf0.01"), "image_fetches")
    pixels = colors.image_pixels(fetches)
    counted = pixels.groupBy("image_url", "r", "g", "b", "a").agg(
        F.count(F.lit(1)).cast("int").alias("n_pixels"), F.min("pos").alias("first_pos"))
    w = Window.partitionBy("image_url").orderBy(F.desc("n_pixels"), "first_pos")
    brute = counted.withColumn("k", F.row_number().over(w)).filter("k = 1").drop("k")
    got = colors.dominant_color(fetches)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.select(*got.columns).collect()))
    distinct = pixels.select("r", "g", "b").distinct()
    assert colors.nearest_color(fetches).select("r", "g", "b").exceptAll(distinct).count() == 0
    assert distinct.count() == colors.nearest_color(fetches).count()


def test_load_catalog_keeps_stored_rows_and_cleans(spark, data_dir, tmp_path):
    d = os.path.join(data_dir, "odd")
    main = loading.load_catalog(spark, d, out_dir=str(tmp_path / "load"))
    stored = read_table(spark, d, "catalog_main")
    rows = read_table(spark, d, "linked_rows")
    assert main.count() == stored.count() + rows.count()
    assert stored.exceptAll(main).count() == 0  # stored rows unchanged (NULLs compare equal here)
    assert main.filter((F.col("name") == "") | F.isnan("price")).count() == 0
    details = spark.read.parquet(str(tmp_path / "load" / "details"))
    images = spark.read.parquet(str(tmp_path / "load" / "images"))
    new_ids = main.join(stored, "ID", "left_anti").select("ID")
    for table in (details, images):
        assert new_ids.join(table, "ID", "left_anti").count() == 0


def test_crawl_and_load_end_to_end(spark, data_dir, tmp_path):
    d = os.path.join(data_dir, "sf0.001")
    store = ObjectStore(str(tmp_path / "store"))
    images = loading.crawl_and_load(spark, d, store=store, out_dir=str(tmp_path / "out"))
    catalog = pages.build_catalog(spark, d)
    stored = read_table(spark, d, "catalog_images")
    assert images.count() == stored.count() + catalog.count()
    linked = images.join(stored, "ID", "left_anti").filter(F.col("image_link").isNotNull())
    assert linked.count() == catalog.filter(F.col("image_bytes").isNotNull()).count()
    keys = {r.object_key for r in list_objects(spark, store).collect()}
    assert keys == {r.image_link.split("/slab-photos/")[1] for r in linked.collect()}
    one = catalog.filter(F.col("image_bytes").isNotNull()).orderBy("seq").first()
    assert read_object(store, f"images/{one.seq + 1}.jpg") == bytes(one.image_bytes)


def test_price_outliers_by_type(spark):
    import datetime as dt
    from slabflow.operators.reports import price_outliers_by_type
    t = dt.datetime(2026, 12, 1)
    rows = spark.createDataFrame(
        [(f"u{i}", t, "Мрамор", "Белый", p) for i, p in enumerate([10.0, 11.0, 12.0, 13.0, 3045.0, 1.0])]
        + [("v1", t, None, None, 5.0), ("v2", t, "", "", float("nan")), ("v3", t, "", "", 6.0)],
        "card_url STRING, date_received TIMESTAMP_NTZ, stone_type STRING, color STRING, price DOUBLE")
    got = sorted((r.card_url, r.group_median) for r in price_outliers_by_type(rows).collect())
    # Six prices in the group: the median is an element of the group, 11.
    assert got == [("u4", 11.0), ("u5", 11.0)]
