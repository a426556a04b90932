"""Upserts, IDs, the three-table split, CSV round trips and the relational sink."""

import datetime as dt
import re
import tempfile
import uuid

import pytest

from slabflow.operators import tables
from slabflow.profile import CATALOG_COLUMNS
from tests.conftest import rows_of

MAIN = "ID STRING, name STRING, stone_type STRING, color STRING, price DOUBLE, card_url STRING, site_name STRING, date_received TIMESTAMP_NTZ"


def _main(spark, rows):
    return spark.createDataFrame([(i, None, None, None, p, None, None, None) for i, p in rows], MAIN)


def _batch(spark, rows):
    return spark.createDataFrame([(s, i, None, None, None, p, None, None, None) for s, i, p in rows],
                                 "batch_seq BIGINT, " + MAIN)


def test_upsert_example_and_idempotence(spark):
    target = _main(spark, [("a", 1.0), ("b", 2.0)])
    batch = _batch(spark, [(1, "b", None), (5, "c", 4.0), (3, "c", 3.0)])
    once = tables.upsert(target, batch)
    assert sorted((r.ID, r.price) for r in once.collect()) == [("a", 1.0), ("b", None), ("c", 4.0)]
    twice = tables.upsert(once, batch)
    assert rows_of(twice) == rows_of(once)


CATALOG = ("date_received TIMESTAMP_NTZ, site_name STRING, name STRING, stone_type STRING, color STRING, "
           "availability DOUBLE, thickness DOUBLE, thickness_deviation DOUBLE, price DOUBLE, card_url STRING, "
           "image_url STRING, image_link STRING")

# Made-up catalog rows with awkward text: quotes, commas, line breaks, '' and NULL apart, NaN.
ODD_ROWS = [
    (dt.datetime(2026, 12, 1, 10, 0, 0, 123456), "shop", 'Nero "Granite", 2cm', "Гранит", "", 1.5, 18.0, None,
     float("nan"), "https://www.shop.com/p/1", "", None),
    (dt.datetime(2026, 12, 1, 10, 0, 0), None, "line\nbreak", None, "Белый", None, None, 0.5, 12.25, "", "u", "N/A"),
    (dt.datetime(2026, 12, 1, 10, 0, 0), None, "line\nbreak", None, "Белый", None, None, 0.5, 12.25, "", "u", "N/A"),
]


def test_ids_are_v4_distinct_and_fixed(spark):
    df = spark.createDataFrame(ODD_ROWS * 50, CATALOG).repartition(7)
    ided = tables.assign_ids(df)
    ids = [r.ID for r in ided.collect()]
    assert len(set(ids)) == len(ids) == 150
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(i) and uuid.UUID(i).version == 4 for i in ids)
    assert sorted(ids) == sorted(r.ID for r in ided.collect())
    split = tables.split_tables(ided)
    joined = split["images"].join(split["main"], "ID").join(split["details"], "ID")
    assert joined.count() == 150
    assert rows_of(joined.select(*CATALOG_COLUMNS)) == rows_of(df)


def test_require_columns_names_all_missing(spark):
    df = spark.createDataFrame(ODD_ROWS, CATALOG).drop("price", "image_link")
    with pytest.raises(tables.MissingColumnsError) as err:
        tables.require_columns(df, tables.SPLIT_REQUIRED)
    assert err.value.missing == ["image_link", "price"]


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_merges_do_not_collect_keys(spark):
    merged = tables.merge_by_key(spark.createDataFrame([("a", 1)], "ID STRING, n INT"), spark.createDataFrame([("b", 2)], "ID STRING, n INT"))
    assert "Broadcast" not in merged._jdf.queryExecution().executedPlan().toString() and rows_of(merged) == [("a", 1), ("b", 2)]
