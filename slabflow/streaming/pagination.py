"""The crawler's pages decided while listing pages arrive, in any order.

Whether a page is kept depends only on the pages before it. Each listing's state holds how far
it has been followed and the item counts of pages that are waiting for an earlier one. As soon
as that arrives, all pages up to the next gap are reported, once and for good. A listing that
has stopped keeps no counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabflow.operators.pagination import with_usable
from slabflow.session import read_table, ship_package, table_path, work_dir
from slabflow.sources.html import DEFAULT_SELECTORS, Selectors, parse_pages
from slabflow.streaming.jobs import _epoch_writer, _run, file_stream, read_sink

KEPT = "listing_id BIGINT, page_no INT, n_items INT"
# The last page followed and its item count, whether the listing has stopped, and the waiting pages.
STATE = "page INT, n_items INT, stopped BOOLEAN, waiting ARRAY<INT>, counts ARRAY<INT>"


def follow(page: int, n_items: int, waiting: dict[int, int]) -> tuple[list[tuple[int, int]], bool]:
    """The pages kept after ``page``, as (number, items), and whether the listing stops there.

    ``waiting`` holds the item counts of the pages received, 0 for those that can't be used.
    """
    kept = []
    while page + 1 in waiting:
        found = waiting.pop(page + 1)
        if found == 0:
            return kept, True
        kept.append((page + 1, found))
        if page > 0 and found != n_items:
            return kept, True
        page, n_items = page + 1, found
    return kept, False


def _decide(key: tuple, arrived: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    page, n_items, stopped, numbers, counts = state.get if state.exists else (0, 0, False, [], [])
    waiting = dict(zip(numbers, counts))
    for batch in arrived:
        if not stopped:
            waiting |= {int(n): int(c) for n, c in zip(batch["page_no"], batch["n_items"]) if n > page}
    kept, ends = ([], True) if stopped else follow(page, n_items, waiting)
    if kept:
        page, n_items = kept[-1]
    if ends:
        waiting = {}
    state.update((page, n_items, ends, list(waiting), list(waiting.values())))
    yield pd.DataFrame({"listing_id": [key[0]] * len(kept), "page_no": [n for n, _ in kept], "n_items": [c for _, c in kept]})


def pagination_stream(pages: DataFrame, sink: str, checkpoint: str, sel: Selectors = DEFAULT_SELECTORS, trigger_once: bool = True):
    """Append each kept page to the sink once all pages before it have arrived."""
    ship_package(pages.sparkSession)
    readable = (F.col("status") == 200) & F.col("html").isNotNull()
    parsed = parse_pages(pages.where(readable).select("listing_id", "page_no", "html"), sel).select(
        "listing_id", "page_no", F.lit(200).alias("status"), "has_container", "n_items")
    found = with_usable(parsed).select("listing_id", "page_no", F.when(F.col("usable"), F.col("n_items")).otherwise(0).alias("n_items"))
    lost = pages.where(~F.coalesce(readable, F.lit(False))).select("listing_id", "page_no", F.lit(0).alias("n_items"))
    kept = found.unionByName(lost).groupBy("listing_id").applyInPandasWithState(_decide, KEPT, STATE, "append", "NoTimeout")
    return _run(kept.writeStream.outputMode("append").foreachBatch(_epoch_writer(sink)), checkpoint, trigger_once)


def stream_pagination_cutoff(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The pages the crawler keeps, each reported as soon as all pages before it have arrived."""
    out_dir = out_dir or work_dir(spark, "stream-cutoff")
    pages = file_stream(spark, table_path(tables_dir, "listing_pages"), read_table(spark, tables_dir, "listing_pages").schema, max_files_per_trigger)
    pagination_stream(pages, f"{out_dir}/kept", f"{out_dir}/checkpoint")
    return read_sink(spark, f"{out_dir}/kept", KEPT).drop("epoch")
