"""Photos published from streams end as one batch run would, in any order of arrival."""

import os

import pytest
from pyspark.sql import functions as F

from slabflow.operators.colors import chosen_bodies


def stored(spark, store):
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(store.uri(""))
    return {r["key"]: (r["digest"], r["modificationTime"]) for r in files.select(
        F.substring_index("path", f"/{store.bucket}/", -1).alias("key"), F.sha2("content", 256).alias("digest"), "modificationTime").collect()}


@pytest.mark.parametrize("parts", [1, 5])
def test_running_totals(spark, parts):
    from slabflow.operators.sequence import with_running_total
    rows = [(k % 7, k, k * k % 11) for k in range(200)]
    got = with_running_total(spark.createDataFrame(rows, "a INT, b INT, n INT").repartition(parts), ["a", "b"], "n", "before").collect()
    total = 0
    for row in sorted(got):
        assert row["before"] == total
        total += row["n"]
