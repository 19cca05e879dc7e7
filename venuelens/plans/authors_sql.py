"""Tip authors over time and among friends, stated in SQL (DuckDB dialect)."""

TIPPER_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT user_id, date_trunc('month', try_cast(substr(date, 1, 10) AS DATE))::DATE AS month
  FROM tip WHERE user_id IS NOT NULL AND regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(substr(date, 1, 10) AS DATE) IS NOT NULL),
since AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort FROM months),
counts AS (
  SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS users
  FROM since GROUP BY ALL)
SELECT cohort, months_later, users,
       users / (SELECT count(DISTINCT user_id) FROM since s WHERE s.cohort = counts.cohort) AS share
FROM counts"""

WORD_OF_MOUTH_SQL = """
WITH listed AS (
  SELECT DISTINCT user_id, unnest(string_split(friends, ', ')) AS friend FROM reviewer WHERE friends <> 'None'),
known AS (SELECT * FROM listed WHERE friend IN (SELECT user_id FROM reviewer)),
friends AS (SELECT user_id, friend FROM known UNION SELECT friend, user_id FROM known),
firsts AS (
  SELECT business_id, user_id, min(date) AS first FROM tip
  WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
led AS (
  SELECT DISTINCT own.business_id, own.user_id
  FROM firsts own JOIN friends USING (user_id)
  JOIN firsts other ON other.business_id = own.business_id AND other.user_id = friend AND other.first < own.first)
SELECT business_id, count(*) AS tippers, count(led.user_id) AS led, count(led.user_id) / count(*) AS share
FROM firsts LEFT JOIN led USING (business_id, user_id) GROUP BY business_id"""
