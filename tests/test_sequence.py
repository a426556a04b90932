"""Global crawl positions: equal to a brute-force ordering, whatever the partitioning."""

import random

from pyspark.sql import functions as F

from slabflow.operators.cards import catalog_from_cards, dedup_first
from slabflow.operators.sequence import with_position


def test_positions_match_sorted_order(spark):
    rng = random.Random(3)
    keys = {(rng.randrange(50), rng.randrange(90), rng.randrange(30)) for _ in range(3000)}
    rows = list(keys)
    rng.shuffle(rows)
    expected = {k: i for i, k in enumerate(sorted(keys))}
    for parts in (1, 3, 17):
        df = spark.createDataFrame(rows, "a BIGINT, b INT, c INT").repartition(parts)
        got = {(r.a, r.b, r.c): r.seq for r in with_position(df, ["a", "b", "c"], num_partitions=parts).collect()}
        assert got == expected


def _cards(spark, rows):
    return spark.createDataFrame(rows, "listing_id BIGINT, page_no INT, item_pos INT, name STRING, price_raw STRING, "
                                       "stock_raw STRING, thickness_raw STRING, href STRING, image_url STRING")


def test_first_per_link_and_seq_gaps(spark):
    # Links in crawl order: a, a, (none), b, (none); a repeated delivery of the first card.
    rows = [(1, 1, 0, "n0", "", "", "", "/a", ""), (1, 1, 0, "n0", "", "", "", "/a", ""),
            (1, 1, 1, "n1", "", "", "", "/a", ""), (1, 1, 2, "n2", "", "", "", None, ""),
            (1, 2, 0, "n3", "", "", "", "/b", ""), (1, 2, 1, "n4", "", "", "", None, "")]
    listings = spark.createDataFrame([(1, "https://www.example.com")], "listing_id BIGINT, origin STRING")
    cat = catalog_from_cards(_cards(spark, rows), listings)
    got = sorted((r.seq, r.card_url, r.name) for r in cat.collect())
    assert got == [(0, "https://www.example.com/a", "n0"), (2, "", "n2"), (3, "https://www.example.com/b", "n3")]
    dd = {r.card_url: (r.item_pos, r.n_rows) for r in dedup_first(_cards(spark, rows), listings).collect()}
    assert dd == {"https://www.example.com/a": (0, 2), "": (2, 2), "https://www.example.com/b": (0, 1)}


def test_dedup_is_idempotent(spark, data_dir):
    from slabflow.session import read_table
    d = f"{data_dir}/sf0.001"
    cards, listings = read_table(spark, d, "cards"), read_table(spark, d, "listings")
    once = dedup_first(cards, listings)
    kept = cards.join(once.select("listing_id", "page_no", "item_pos"), ["listing_id", "page_no", "item_pos"], "left_semi")
    twice = dedup_first(kept, listings)
    assert sorted(r[:4] for r in once.collect()) == sorted(r[:4] for r in twice.collect())
    assert twice.filter(F.col("n_rows") != 1).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from slabflow.operators.colors import image_colors
    from slabflow.session import read_table
    from tests.conftest import rows_of
    d = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            cards, listings = read_table(spark, d, "cards"), read_table(spark, d, "listings")
            results.append((rows_of(catalog_from_cards(cards, listings)), rows_of(dedup_first(cards, listings)),
                            rows_of(image_colors(read_table(spark, d, "image_fetches")))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_hot_link_on_a_third_of_rows(spark):
    # Made-up crawl: every third card links to one promoted product, on one shared origin.
    rows = [(k // 300, k % 300 // 30 + 1, k % 30, f"n{k}", "$1", "", "", "/promo" if k % 3 == 0 else f"/p/{k}", "")
            for k in range(9000)]
    listings = spark.createDataFrame([(i, "https://www.s.example.com") for i in range(30)],
                                     "listing_id BIGINT, origin STRING")
    cards = _cards(spark, rows).repartition(13)
    dd = {r.card_url: (r.listing_id, r.page_no, r.item_pos, r.n_rows) for r in dedup_first(cards, listings).collect()}
    assert dd["https://www.s.example.com/promo"] == (0, 1, 0, 3000)
    assert sum(v[3] for v in dd.values()) == 9000
    cat = catalog_from_cards(cards, listings)
    promo = cat.filter(F.col("card_url") == "https://www.s.example.com/promo").collect()
    assert [(r.seq, r.name) for r in promo] == [(0, "n0")]
    assert cat.count() == 1 + 6000
