"""Reference SQL (DuckDB dialect) stating what some jobs return, over the stored tables
registered as views under their names. Tests compare each job with its statement.

The statements are written independently of the Spark plans: plain window functions
and CASE chains, composed from the same profile dictionaries.
"""

from __future__ import annotations

from slabflow.profile import COLOR_KEYWORDS, DEFAULT_RUN_TS, STONE_TYPES


def _label_case(column: str, pairs) -> str:
    arms = " ".join(f"WHEN contains({column}, '{k}') THEN '{v}'" for k, v in pairs)
    return f"CASE {arms} ELSE '' END"


def _number(column: str) -> str:
    kept = f"regexp_replace(translate({column}, '０１２３４５６７８９', '0123456789'), '[^0-9.¹²³]', '', 'g')"
    return (f"CASE WHEN regexp_full_match({kept}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN CAST({kept} AS DOUBLE) END")


def _site(column: str) -> str:
    w = f"instr({column}, 'www.')"
    c = f"instr({column}, '.com')"
    return (f"CASE WHEN {column} IS NULL OR {column} = '' THEN NULL WHEN {c} = 0 THEN '' "
            f"ELSE substring({column}, {w} + 4, greatest({c} - {w} - 4, 0)) END")


_NUM = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _thickness_parts(column: str) -> str:
    s = f"replace({column}, 'Thickness：', '')"
    return f"""
    SELECT *, split_part(s, '(', 1) AS p0,
      CASE WHEN strpos(s, '(') > 0 THEN split_part(s, '(', 2) END AS p1
    FROM (SELECT *, {s} AS s FROM cards_distinct)"""


_CARDS_DISTINCT = "(SELECT DISTINCT ON (listing_id, page_no, item_pos) * FROM cards)"

_CARD_URL = "CASE WHEN c.href IS NULL THEN '' ELSE l.origin || c.href END"

_THICK = f"""
WITH cards_distinct AS {_CARDS_DISTINCT},
parts AS ({_thickness_parts('thickness_raw')}),
vals AS (
  SELECT *, trim(replace(trim(p0), 'mm', '')) AS v0,
    trim(replace(replace(trim(p1), 'mm)', ''), '±', '')) AS v1 FROM parts),
checked AS (
  SELECT *, ((p0 = '') OR regexp_full_match(v0, '{_NUM}'))
        AND (p1 IS NULL OR regexp_full_match(v1, '{_NUM}')) AS ok FROM vals)
"""

_FIRSTS = f"""
WITH c AS {_CARDS_DISTINCT},
s AS (
  SELECT c.*, row_number() OVER (ORDER BY c.listing_id, c.page_no, c.item_pos) - 1 AS seq,
    {_CARD_URL} AS card_url
  FROM c LEFT JOIN listings l USING (listing_id)),
f AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY card_url ORDER BY seq) = 1)
"""

ORACLE_SQL: dict[str, str] = {
    "attach_image_bytes": """
        WITH u AS (SELECT DISTINCT image_url FROM cards WHERE image_url <> ''),
        f AS (SELECT image_url, count(DISTINCT fetched_at) AS n_fetches,
                arg_max(body, fetched_at) FILTER (WHERE status = 200 AND octet_length(body) > 0) AS image_bytes
              FROM image_fetches GROUP BY image_url)
        SELECT u.image_url, f.image_bytes, CAST(coalesce(f.n_fetches, 0) AS BIGINT) AS n_fetches
        FROM u LEFT JOIN f USING (image_url)""",
    "classify_type": f"""
        SELECT listing_id, page_no, item_pos, name, {_label_case('name', STONE_TYPES)} AS stone_type
        FROM {_CARDS_DISTINCT}""",
    "classify_color": f"""
        SELECT listing_id, page_no, item_pos, name, {_label_case('name', COLOR_KEYWORDS)} AS color
        FROM {_CARDS_DISTINCT}""",
    "absolute_url": f"""
        SELECT c.listing_id, c.page_no, c.item_pos, {_CARD_URL} AS card_url
        FROM {_CARDS_DISTINCT} c LEFT JOIN listings l USING (listing_id)""",
    "site_name": f"""
        SELECT listing_id, page_no, item_pos, card_url, {_site('card_url')} AS site_name FROM (
          SELECT c.*, {_CARD_URL} AS card_url FROM {_CARDS_DISTINCT} c LEFT JOIN listings l USING (listing_id))""",
    "clean_price": f"""
        SELECT listing_id, page_no, item_pos, price_raw, {_number('price_raw')} AS price FROM {_CARDS_DISTINCT}""",
    "clean_stock": f"""
        SELECT listing_id, page_no, item_pos, stock_raw, {_number('stock_raw')} AS availability
        FROM {_CARDS_DISTINCT}""",
    "strip_label": f"""
        SELECT listing_id, page_no, item_pos, replace(thickness_raw, 'Thickness：', '') AS thickness
        FROM {_CARDS_DISTINCT}""",
    "split_thickness": _THICK + """
        SELECT listing_id, page_no, item_pos, thickness_raw,
          CASE WHEN ok AND p0 <> '' THEN CAST(v0 AS DOUBLE) END AS thickness,
          CASE WHEN ok AND p1 IS NOT NULL THEN CAST(v1 AS DOUBLE) END AS thickness_deviation
        FROM checked""",
    "stamp_batch": f"""
        SELECT listing_id, page_no, item_pos, TIMESTAMP '{DEFAULT_RUN_TS}' AS date_received
        FROM {_CARDS_DISTINCT}""",
    "object_key": f"""
        SELECT listing_id, page_no, item_pos, seq,
          CASE WHEN image_url <> '' THEN 'images/' || (seq + 1) || '.jpg' END AS object_key,
          CASE WHEN image_url <> '' THEN 'https://objects.example.net/slab-photos/images/' || (seq + 1) || '.jpg' END
            AS image_link
        FROM (SELECT *, row_number() OVER (ORDER BY listing_id, page_no, item_pos) - 1 AS seq
              FROM {_CARDS_DISTINCT})""",
    "dedup_first": f"""
        WITH c AS {_CARDS_DISTINCT},
        s AS (SELECT c.listing_id, c.page_no, c.item_pos, {_CARD_URL} AS card_url
              FROM c LEFT JOIN listings l USING (listing_id))
        SELECT card_url, arg_min(listing_id, (listing_id, page_no, item_pos)) AS listing_id,
          arg_min(page_no, (listing_id, page_no, item_pos)) AS page_no,
          arg_min(item_pos, (listing_id, page_no, item_pos)) AS item_pos,
          CAST(count(*) AS BIGINT) AS n_rows
        FROM s GROUP BY card_url""",
    "catalog_from_cards": _FIRSTS + f"""
        , t AS (
          SELECT *, replace(thickness_raw, 'Thickness：', '') AS ts FROM f),
        p AS (SELECT *, split_part(ts, '(', 1) AS p0,
                CASE WHEN strpos(ts, '(') > 0 THEN split_part(ts, '(', 2) END AS p1 FROM t),
        v AS (SELECT *, trim(replace(trim(p0), 'mm', '')) AS v0,
                trim(replace(replace(trim(p1), 'mm)', ''), '±', '')) AS v1 FROM p),
        k AS (SELECT *, ((p0 = '') OR regexp_full_match(v0, '{_NUM}'))
                AND (p1 IS NULL OR regexp_full_match(v1, '{_NUM}')) AS ok FROM v)
        SELECT seq, TIMESTAMP '{DEFAULT_RUN_TS}' AS date_received, {_site('card_url')} AS site_name, name,
          {_label_case('name', STONE_TYPES)} AS stone_type, {_label_case('name', COLOR_KEYWORDS)} AS color,
          {_number('stock_raw')} AS availability,
          CASE WHEN ok AND p0 <> '' THEN CAST(v0 AS DOUBLE) END AS thickness,
          CASE WHEN ok AND p1 IS NOT NULL THEN CAST(v1 AS DOUBLE) END AS thickness_deviation,
          {_number('price_raw')} AS price, card_url, image_url
        FROM k""",
    "duplicate_cards_report": f"""
        WITH c AS {_CARDS_DISTINCT},
        s AS (SELECT c.listing_id, c.page_no, {_CARD_URL} AS card_url FROM c LEFT JOIN listings l USING (listing_id))
        SELECT card_url, CAST(count(*) AS BIGINT) AS n_rows,
          CAST(count(DISTINCT listing_id) AS BIGINT) AS n_listings,
          CAST(count(DISTINCT (listing_id, page_no)) AS BIGINT) AS n_pages,
          count(*) / (SELECT count(*) FROM s) AS share
        FROM s GROUP BY card_url HAVING count(*) >= 2""",
    "expand_pages": """
        SELECT listing_id, CAST(n AS INT) AS page_no,
          CASE WHEN n = 1 THEN base_url ELSE base_url || '/' || n END AS url
        FROM listings, range(1, 6) AS t(n)""",
    "select_columns": """
        SELECT date_received, site_name, name, stone_type, color, availability, thickness,
          thickness_deviation, price, card_url, image_url, image_link FROM linked_rows""",
    "require_columns": """
        SELECT date_received, site_name, name, stone_type, color, availability, thickness,
          thickness_deviation, price, card_url, image_url, image_link FROM linked_rows""",
    "upsert": """
        WITH src AS (SELECT * EXCLUDE (batch_seq) FROM main_updates
                     QUALIFY row_number() OVER (PARTITION BY ID ORDER BY batch_seq DESC) = 1)
        SELECT * FROM catalog_main WHERE ID NOT IN (SELECT ID FROM src)
        UNION ALL SELECT ID, name, stone_type, color, price, card_url, site_name, date_received FROM src""",
    "split_integrity_check": """
        WITH ids AS (SELECT ID FROM catalog_main UNION SELECT ID FROM catalog_details
                     UNION SELECT ID FROM catalog_images)
        SELECT ID, ID IN (SELECT ID FROM catalog_main) AS in_main,
          ID IN (SELECT ID FROM catalog_details) AS in_details,
          ID IN (SELECT ID FROM catalog_images) AS in_images
        FROM ids
        WHERE NOT (ID IN (SELECT ID FROM catalog_main) AND ID IN (SELECT ID FROM catalog_details)
                   AND ID IN (SELECT ID FROM catalog_images))""",
    "card_history": """
        SELECT card_url, min(date_received) AS first_seen, max(date_received) AS last_seen,
          CAST(count(DISTINCT date_received) AS BIGINT) AS n_runs, CAST(count(*) AS BIGINT) AS n_rows,
          CAST(count(*) FILTER (WHERE image_link IS NOT NULL AND image_link <> '') AS BIGINT) AS n_linked
        FROM linked_rows WHERE card_url IS NOT NULL GROUP BY card_url""",
    "reload_duplicate_risk": """
        WITH i AS (SELECT card_url, count(*) AS incoming_rows FROM linked_rows
                   WHERE card_url IS NOT NULL AND card_url <> '' GROUP BY card_url),
        s AS (SELECT card_url, count(*) AS stored_rows FROM catalog_main GROUP BY card_url)
        SELECT i.card_url, CAST(incoming_rows AS BIGINT) AS incoming_rows,
          CAST(coalesce(stored_rows, 0) AS BIGINT) AS stored_rows, coalesce(stored_rows, 0) > 0 AS in_store
        FROM i LEFT JOIN s USING (card_url)""",
    "catalog_stats_by_type": """
        SELECT coalesce(stone_type, '') AS stone_type, coalesce(color, '') AS color,
          CAST(count(*) AS BIGINT) AS rows,
          CAST(count(price) FILTER (WHERE NOT isnan(price)) AS BIGINT) AS priced,
          min(price) FILTER (WHERE NOT isnan(price)) AS min_price,
          max(price) FILTER (WHERE NOT isnan(price)) AS max_price,
          avg(price) FILTER (WHERE NOT isnan(price)) AS avg_price,
          sum(availability) FILTER (WHERE NOT isnan(availability)) AS total_availability
        FROM linked_rows GROUP BY 1, 2""",
    "run_summary": """
        SELECT date_received, CAST(count(*) AS BIGINT) AS rows,
          CAST(count(DISTINCT card_url) AS BIGINT) AS cards,
          CAST(count(DISTINCT site_name) FILTER (WHERE site_name <> '') AS BIGINT) AS sites,
          CAST(count(*) FILTER (WHERE image_url <> '') AS BIGINT) AS with_image,
          CAST(count(*) FILTER (WHERE image_link <> '') AS BIGINT) AS linked,
          CAST(count(*) FILTER (WHERE image_url <> '' AND image_link IS NULL) AS BIGINT) AS unlinked
        FROM linked_rows GROUP BY date_received""",
    "site_summary": """
        SELECT site_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT card_url) AS BIGINT) AS cards,
          CAST(count(DISTINCT date_received) AS BIGINT) AS runs,
          avg(price) FILTER (WHERE NOT isnan(price)) AS avg_price
        FROM linked_rows GROUP BY site_name""",
    "price_changes_between_runs": """
        WITH r AS (
          SELECT card_url, date_received, max(price) FILTER (WHERE NOT isnan(price)) AS price
          FROM linked_rows WHERE card_url IS NOT NULL AND card_url <> '' GROUP BY 1, 2)
        SELECT card_url, date_received, price,
          lag(date_received) OVER w AS prev_run, lag(price) OVER w AS prev_price,
          price - lag(price) OVER w AS change
        FROM r WINDOW w AS (PARTITION BY card_url ORDER BY date_received)""",
    "catalog_versions": """
        WITH runs AS (SELECT date_received, row_number() OVER (ORDER BY date_received) AS run,
                        lead(date_received) OVER (ORDER BY date_received) AS next_run
                      FROM (SELECT DISTINCT date_received FROM linked_rows)),
        states AS (
          SELECT card_url, date_received, run, next_run, max(nullif(name, '')) AS name, max(nullif(stone_type, '')) AS stone_type,
            max(nullif(color, '')) AS color, max(availability) FILTER (WHERE NOT isnan(availability)) AS availability,
            max(thickness) FILTER (WHERE NOT isnan(thickness)) AS thickness,
            max(thickness_deviation) FILTER (WHERE NOT isnan(thickness_deviation)) AS thickness_deviation,
            max(price) FILTER (WHERE NOT isnan(price)) AS price, max(nullif(image_url, '')) AS image_url
          FROM linked_rows JOIN runs USING (date_received) WHERE card_url <> '' GROUP BY ALL),
        numbered AS (SELECT *, run - row_number() OVER (
          PARTITION BY card_url, name, stone_type, color, availability, thickness, thickness_deviation, price, image_url ORDER BY run) AS series FROM states)
        SELECT card_url, min(date_received) AS valid_from, (SELECT next_run FROM runs WHERE run = max(n.run)) AS valid_to, name, stone_type, color,
          availability, thickness, thickness_deviation, price, image_url
        FROM numbered n
        GROUP BY card_url, name, stone_type, color, availability, thickness, thickness_deviation, price, image_url, series""",
    "trade_name_colors": r"""
        WITH w AS (SELECT card_url, color, list_transform(regexp_extract_all(name, '[\p{L}\p{M}]+'), lambda x: lower(x)) AS w
                   FROM linked_rows WHERE card_url <> '' AND name <> '' AND color <> ''),
        t AS (SELECT card_url, color, unnest(w) AS trade_name FROM w
              UNION SELECT card_url, color, unnest(list_transform(range(1, len(w)), lambda k: w[k] || ' ' || w[k + 1])) FROM w),
        v AS (SELECT trade_name, color, count(DISTINCT card_url) AS support FROM t GROUP BY ALL),
        n AS (SELECT trade_name, count(DISTINCT card_url) AS n_products FROM t GROUP BY ALL)
        SELECT trade_name, color, support, n_products, support / n_products AS share FROM v JOIN n USING (trade_name)
        QUALIFY row_number() OVER (PARTITION BY trade_name ORDER BY support DESC, color) = 1""",
    "repair_partial_load": """
        WITH s AS (SELECT card_url, date_received, CASE WHEN NOT isnan(availability) THEN availability END AS a, CASE WHEN NOT isnan(thickness) THEN thickness END AS t,
                     CASE WHEN NOT isnan(thickness_deviation) THEN thickness_deviation END AS d, nullif(image_link, '') AS l, nullif(image_url, '') AS u
                   FROM linked_rows WHERE card_url <> ''),
        sd AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY card_url, date_received ORDER BY a DESC NULLS LAST, t DESC NULLS LAST, d DESC NULLS LAST) = 1),
        si AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY card_url, date_received ORDER BY l DESC NULLS LAST, u DESC NULLS LAST) = 1)
        SELECT m.ID, CASE WHEN d.ID IS NOT NULL THEN 'present' WHEN sd.card_url IS NOT NULL THEN 'restored' ELSE 'missing' END AS details_state,
          CASE WHEN i.ID IS NOT NULL THEN 'present' WHEN si.card_url IS NOT NULL THEN 'restored' ELSE 'missing' END AS images_state,
          CASE WHEN d.ID IS NOT NULL THEN d.availability ELSE sd.a END AS availability, CASE WHEN d.ID IS NOT NULL THEN d.thickness ELSE sd.t END AS thickness,
          CASE WHEN d.ID IS NOT NULL THEN d.thickness_deviation ELSE sd.d END AS thickness_deviation,
          CASE WHEN i.ID IS NOT NULL THEN i.image_url ELSE si.u END AS image_url, CASE WHEN i.ID IS NOT NULL THEN i.image_link ELSE si.l END AS image_link
        FROM catalog_main m LEFT JOIN catalog_details d ON d.ID = m.ID LEFT JOIN catalog_images i ON i.ID = m.ID
          LEFT JOIN sd ON sd.card_url = m.card_url AND sd.date_received = m.date_received
          LEFT JOIN si ON si.card_url = m.card_url AND si.date_received = m.date_received
        WHERE d.ID IS NULL OR i.ID IS NULL""",
}
