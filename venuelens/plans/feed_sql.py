"""The tip feed queries stated in SQL (DuckDB dialect)."""

_FULL_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_INTEGRAL = "('BIGINT', 'UBIGINT')"

# Every feed line with its first failed rule (null when valid); arrival times
# as UTC wall-clock timestamps.
CHECKED = f"""(
  SELECT value, timezone('UTC', received_at) AS received_at,
    CASE
      WHEN NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT'
        THEN 'not_json'
      WHEN coalesce(json_type(value, '$.business_id'), 'ABSENT') <> 'VARCHAR'
           OR value ->> '$.business_id' = '' THEN 'missing_business_id'
      WHEN coalesce(json_type(value, '$.date'), 'ABSENT') <> 'VARCHAR'
           OR NOT regexp_full_match(value ->> '$.date', '{_FULL_TIME}')
           OR try_strptime(value ->> '$.date', '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_date'
      WHEN coalesce(json_type(value, '$.compliment_count'), 'NULL') NOT IN ('NULL', 'BIGINT',
                                                                            'UBIGINT')
           OR (json_type(value, '$.compliment_count') IN {_INTEGRAL}
               AND TRY_CAST(value ->> '$.compliment_count' AS INTEGER) IS NULL)
        THEN 'bad_compliment_count'
      WHEN coalesce(json_type(value, '$.text'), 'NULL') NOT IN ('NULL', 'VARCHAR')
           OR coalesce(json_type(value, '$.user_id'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        THEN 'bad_field_type'
    END AS reason
  FROM tip_feed)"""

PARSED = f"""(
  SELECT value ->> '$.text' AS text, value ->> '$.date' AS date,
         CAST(value ->> '$.compliment_count' AS INTEGER) AS compliment_count,
         value ->> '$.business_id' AS business_id, value ->> '$.user_id' AS user_id,
         received_at, value
  FROM {CHECKED} WHERE reason IS NULL)"""

PARSE_TIP_FEED_SQL = f"""
SELECT text, date, compliment_count, business_id, user_id, received_at FROM {PARSED}"""

TIP_FEED_REJECTS_SQL = f"SELECT value, received_at, reason FROM {CHECKED} WHERE reason IS NOT NULL"

MERGE_TIP_FEED_SQL = f"""
SELECT text, date, compliment_count, business_id, user_id FROM tip
UNION ALL
SELECT * FROM (SELECT DISTINCT text, date, compliment_count, business_id, user_id FROM {PARSED}) p
WHERE NOT EXISTS (
  SELECT 1 FROM tip t
  WHERE t.text IS NOT DISTINCT FROM p.text AND t.date IS NOT DISTINCT FROM p.date
    AND t.compliment_count IS NOT DISTINCT FROM p.compliment_count
    AND t.business_id IS NOT DISTINCT FROM p.business_id
    AND t.user_id IS NOT DISTINCT FROM p.user_id)"""

LATE_TIP_FEED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT business_id, user_id, date, received_at,
         CAST(floor(epoch(received_at)) AS BIGINT)
           - CAST(epoch(strptime(date, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS lag_seconds
  FROM {PARSED})
WHERE lag_seconds > 86400"""

# One row per distinct valid line, with its earliest arrival.
INGESTED = f"""(
  SELECT any_value(text) AS text, any_value(date) AS date,
         any_value(compliment_count) AS compliment_count,
         any_value(business_id) AS business_id, any_value(user_id) AS user_id,
         min(received_at) AS received_at
  FROM {PARSED} GROUP BY value)"""

TIP_FEED_STREAM_INGEST_SQL = f"SELECT * FROM {INGESTED}"

TIP_FEED_STREAM_DAILY_COUNTS_SQL = f"""
SELECT CAST(substr(date, 1, 10) AS DATE) AS day, count(*) AS tips FROM {INGESTED} GROUP BY 1"""

TIP_FEED_STREAM_BUSINESS_COUNTS_SQL = f"""
SELECT business_id, count(*) AS tips, max(received_at) AS last_received_at FROM {INGESTED}
GROUP BY business_id"""

TIP_FEED_STREAM_REJECTS_BY_REASON_SQL = f"""
SELECT CAST(received_at AS DATE) AS day, reason, count(*) AS rejects
FROM {CHECKED} WHERE reason IS NOT NULL GROUP BY ALL"""
