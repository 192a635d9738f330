"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement reads the input tables as views under their own names and
returns the same rows as the job of the same name. Tests run both and compare.
"""

from __future__ import annotations

_VALID = """
    (price IS NOT NULL AND NOT isnan(price))
    AND NOT (price <= 0 OR price > 5000)
    AND length(coalesce(title, '')) >= 5
    AND listing_id IS NOT NULL
    AND upper(coalesce(currency, 'EUR')) = 'EUR'
"""

VALIDATE_LISTINGS = f"""
SELECT row_seq, listing_id, source, title, price, currency, snapshot_date
FROM listing_snapshots WHERE {_VALID}
"""

QUARANTINE_INVALID_LISTINGS = """
SELECT * FROM (
  SELECT row_seq, listing_id, source, title, price, currency, snapshot_date,
    list_filter([
      CASE WHEN price IS NULL OR isnan(price) THEN 'price_not_numeric' END,
      CASE WHEN NOT coalesce(isnan(price), false) AND (price <= 0 OR price > 5000) THEN 'price_out_of_range' END,
      CASE WHEN length(coalesce(title, '')) < 5 THEN 'title_too_short' END,
      CASE WHEN listing_id IS NULL THEN 'missing_id' END,
      CASE WHEN upper(coalesce(currency, 'EUR')) <> 'EUR' THEN 'non_eur' END
    ], lambda x: x IS NOT NULL) AS failed_rules
  FROM listing_snapshots
) WHERE len(failed_rules) > 0
"""

VALIDATION_AUDIT = f"""
SELECT source, snapshot_date, count(*) AS n_in,
  count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS n_price_not_numeric,
  count(*) FILTER (WHERE NOT coalesce(isnan(price), false) AND (price <= 0 OR price > 5000)) AS n_price_out_of_range,
  count(*) FILTER (WHERE length(coalesce(title, '')) < 5) AS n_title_too_short,
  count(*) FILTER (WHERE listing_id IS NULL) AS n_missing_id,
  count(*) FILTER (WHERE upper(coalesce(currency, 'EUR')) <> 'EUR') AS n_non_eur,
  count(*) FILTER (WHERE {_VALID}) AS n_kept,
  (count(*) = 0 OR (count(*) - count(*) FILTER (WHERE {_VALID})) / count(*) > 0.25) AS warn
FROM listing_snapshots GROUP BY source, snapshot_date
"""

DEDUP_KEEP_FIRST = f"""
SELECT row_seq, listing_id, source, title, price, currency, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY source, listing_id ORDER BY snapshot_date, row_seq) AS rn
  FROM listing_snapshots WHERE {_VALID}
) WHERE rn = 1
"""

DEDUP_KEEP_LAST = f"""
SELECT row_seq, listing_id, source, title, price, currency, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY source, listing_id ORDER BY snapshot_date DESC, row_seq DESC) AS rn
  FROM listing_snapshots WHERE {_VALID}
) WHERE rn = 1
"""

_LATEST = """
  (SELECT s.* FROM listing_snapshots s
   JOIN (SELECT source, max(snapshot_date) AS d FROM listing_snapshots
         WHERE source IN ('wallapop', 'backmarket', 'ebay', 'ebay_archive', 'ecommerce_us') GROUP BY source) m
   ON s.source = m.source AND s.snapshot_date = m.d)
"""

READ_LATEST_SNAPSHOTS = f"""
SELECT row_seq, listing_id, source, title, price, snapshot_date FROM {_LATEST}
"""

MERGE_SOURCES_WEIGHTED = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, listing_id ORDER BY snapshot_date DESC, row_seq DESC) AS rn
    FROM {_LATEST} WHERE {_VALID}
  ) WHERE rn = 1
), w AS (
  SELECT k.*, coalesce(sw.weight, 1.0) AS raw_w FROM kept k LEFT JOIN source_weights sw USING (source)
)
SELECT source, listing_id, row_seq, price, snapshot_date,
  CASE WHEN avg(raw_w) OVER () > 0 THEN raw_w / avg(raw_w) OVER () ELSE raw_w END AS sample_weight
FROM w
"""

CAPTURE_COVERAGE = """
WITH newest AS (
  SELECT * FROM listing_snapshots WHERE source = 'wallapop'
    AND snapshot_date = (SELECT max(snapshot_date) FROM listing_snapshots WHERE source = 'wallapop')
), cells AS (SELECT DISTINCT query_model, query_city FROM sweep_grid),
counted AS (
  SELECT c.query_model, c.query_city, count(n.row_seq) AS n_listings
  FROM cells c LEFT JOIN newest n ON n.query_model = c.query_model AND n.query_city = c.query_city
  GROUP BY c.query_model, c.query_city
)
SELECT query_model, query_city, n_listings, n_listings = 0 AS is_empty,
  (sum(CASE WHEN n_listings = 0 THEN 1 ELSE 0 END) OVER () / count(*) OVER ()) > 0.1 AS warn
FROM counted
"""

PRICE_HISTORY_BY_LISTING = f"""
SELECT listing_id, count(*) AS n_rows, count(DISTINCT snapshot_date) AS n_snapshots,
  min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
  arg_min(price, (snapshot_date, row_seq)) AS first_price,
  arg_max(price, (snapshot_date, row_seq)) AS last_price,
  min(price) AS min_price, max(price) AS max_price,
  100.0 * (arg_max(price, (snapshot_date, row_seq)) - arg_min(price, (snapshot_date, row_seq)))
    / arg_min(price, (snapshot_date, row_seq)) AS change_pct
FROM listing_snapshots WHERE source = 'wallapop' AND {_VALID}
GROUP BY listing_id
"""

LISTINGS_BY_CITY = f"""
SELECT city, n, CAST(row_number() OVER (ORDER BY n DESC, city) AS INTEGER) AS rank FROM (
  SELECT coalesce(city, 'unknown') AS city, count(*) AS n FROM {_LATEST} GROUP BY 1
) ORDER BY n DESC, city LIMIT 12
"""

RISK_PHRASE_FLAGS = """
WITH t AS (SELECT row_seq, lower(coalesce(title, '') || ' ' || coalesce(description, '')) AS x FROM listing_snapshots)
SELECT row_seq,
  list_bool_or([contains(x, p) FOR p IN ['para piezas', 'para repuesto', 'no funciona', 'no enciende', 'averiado',
    'roto', 'rota', 'pantalla rota', 'para reparar', 'no repara', 'placa danada', 'placa dañada', 'no operativo',
    'para despiece', 'icloud bloqueado', 'bloqueado por icloud', 'cuenta icloud']]) AS damaged,
  list_bool_or([contains(x, p) FOR p IN ['sin caja', 'caja perdida', 'no tengo caja', 'sin su caja']]) AS no_box,
  list_bool_or([contains(x, p) FOR p IN ['western union', 'transferencia bancaria', 'envio urgente', 'envío urgente',
    'solo hoy', 'fuera de wallapop', 'whatsapp', 'telegram', 'pago por adelantado', 'bizum directo', 'urge vender',
    'regalo', '100% original garantizado']]) AS suspicious
FROM t
"""

SELLER_ACTIVITY = """
SELECT row_seq, seller_id,
  CASE WHEN seller_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY source, snapshot_date, seller_id) END
    AS seller_n_listings
FROM listing_snapshots
"""

PRICE_DROPS = f"""
WITH daily AS (
  SELECT listing_id, snapshot_date, arg_max(price, row_seq) AS price
  FROM listing_snapshots WHERE source = 'wallapop' AND {_VALID} GROUP BY listing_id, snapshot_date
), seq AS (
  SELECT listing_id, snapshot_date, price,
    lag(snapshot_date) OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS prev_date,
    lag(price) OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS prev_price
  FROM daily
)
SELECT listing_id, prev_date, snapshot_date AS date, prev_price, price,
  100.0 * (prev_price - price) / prev_price AS drop_pct
FROM seq WHERE snapshot_date - prev_date <= 7 AND prev_price > 0 AND 100.0 * (prev_price - price) / prev_price >= 5.0
"""

CONFORM_LISTINGS = """
SELECT row_seq, listing_id, source, title, description,
  CASE WHEN isnan(price) THEN NULL ELSE price END AS price, currency, city, region, country_code, image_url,
  n_photos, seller_id, category_id, created_at, shipping_available, is_refurbished, has_warranty_flag, url,
  scraped_at, query_model, query_city
FROM listing_snapshots
"""

WRITE_SNAPSHOT_RERUN = """
SELECT row_seq, listing_id, source, price, snapshot_date FROM listing_snapshots
"""

ALL: dict[str, str] = {
    "validate_listings": VALIDATE_LISTINGS,
    "quarantine_invalid_listings": QUARANTINE_INVALID_LISTINGS,
    "validation_audit": VALIDATION_AUDIT,
    "dedup_keep_first": DEDUP_KEEP_FIRST,
    "dedup_keep_last": DEDUP_KEEP_LAST,
    "read_latest_snapshots": READ_LATEST_SNAPSHOTS,
    "merge_sources_weighted": MERGE_SOURCES_WEIGHTED,
    "capture_coverage": CAPTURE_COVERAGE,
    "price_history_by_listing": PRICE_HISTORY_BY_LISTING,
    "listings_by_city": LISTINGS_BY_CITY,
    "risk_phrase_flags": RISK_PHRASE_FLAGS,
    "seller_activity": SELLER_ACTIVITY,
    "price_drops": PRICE_DROPS,
    "conform_listings": CONFORM_LISTINGS,
    "write_snapshot_rerun": WRITE_SNAPSHOT_RERUN,
}
