"""Versions of the catalog give back every run; a repaired load needs no second repair."""

import os

import pytest
from pyspark.sql import functions as F

from slabflow.operators import history
from slabflow.plans import runs
from slabflow.session import read_table
from tests.conftest import rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_run_can_be_looked_up(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    rows, versions = read_table(spark, folder, "linked_rows"), runs.catalog_versions(spark, folder).cache()
    for run in [r[0] for r in rows.select("date_received").distinct().collect()][:4]:
        own = rows.where(F.col("date_received") == F.lit(run).cast("timestamp_ntz"))
        shown = history.catalog_versions(own).drop("valid_from", "valid_to")
        assert rows_of(history.catalog_as_of(versions, run)) == rows_of(shown)


def test_repair_is_complete_and_changes_nothing_else(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    repairs = runs.repair_partial_load(spark, folder, str(tmp_path / "out"))
    assert {"present", "restored"} <= {r[0] for r in repairs.select("details_state").distinct().collect()}
    details, images = (spark.read.parquet(str(tmp_path / "out" / name)) for name in ("details", "images"))
    stored = read_table(spark, folder, "catalog_details")
    assert rows_of(details.join(stored, "ID", "left_semi")) == rows_of(stored) and details.groupBy("ID").count().where("count > 1").count() == 0
    again = history.missing_rows(read_table(spark, folder, "catalog_main"), details, images, read_table(spark, folder, "linked_rows"))
    assert again.where("details_state = 'restored' OR images_state = 'restored'").count() == 0


def test_trade_names(spark):
    rows = spark.createDataFrame([("a", "Taj-Mahal 3 Quartzite", "Beige"), ("a", "TAJ MAHAL", "Beige"), ("b", "taj", "White"), ("c", "Taj", "Beige"),
                                  ("c", "Taj", "White"), ("", "Taj", "Red"), (None, "Taj", "Red"), ("d", "Taj", ""), ("e", None, "Red"), ("f", "123", "Red")],
                                 "card_url STRING, name STRING, color STRING")
    got = {r["trade_name"]: tuple(r)[1:] for r in history.trade_name_colors(rows).collect()}
    assert got == {"taj": ("Beige", 2, 3, 2 / 3), "mahal": ("Beige", 1, 1, 1.0), "quartzite": ("Beige", 1, 1, 1.0),
                   "taj mahal": ("Beige", 1, 1, 1.0), "mahal quartzite": ("Beige", 1, 1, 1.0)}
