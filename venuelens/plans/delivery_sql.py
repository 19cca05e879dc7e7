"""The account of a delivery stated in SQL (DuckDB dialect)."""

from venuelens.plans.feed_sql import PARSE_TIP_FEED_SQL, TIP_FEED_REJECTS_SQL

_COLUMNS = "text, date, compliment_count, business_id, user_id"

DELIVERY_LOAD_SQL = f"""
WITH tips AS (
  SELECT {_COLUMNS}, 'tip' AS table_name FROM tip
  UNION ALL SELECT {_COLUMNS}, 'tip_feed' FROM ({PARSE_TIP_FEED_SQL})),
judged AS (
  SELECT 'business' AS table_name, row_number() OVER (PARTITION BY b) AS copy, true AS known FROM business b
  UNION ALL SELECT 'reviewer', row_number() OVER (PARTITION BY r), true FROM reviewer r
  UNION ALL SELECT 'checkin', row_number() OVER (PARTITION BY business_id, date),
                   business_id IN (SELECT business_id FROM business) FROM checkin
  UNION ALL SELECT table_name, row_number() OVER (PARTITION BY {_COLUMNS} ORDER BY table_name),
                   business_id IN (SELECT business_id FROM business) FROM tips)
SELECT table_name, CASE WHEN copy > 1 THEN 'repeated' WHEN known THEN 'loaded' ELSE 'orphan' END AS outcome,
       count(*) AS row_count
FROM judged GROUP BY ALL
UNION ALL
SELECT 'tip_feed', 'rejected', count(*) FROM ({TIP_FEED_REJECTS_SQL}) HAVING count(*) > 0"""
