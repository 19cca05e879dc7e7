"""Profile documents stated in SQL (DuckDB dialect)."""

BUSINESS_PROFILES_SQL = """
WITH tips AS (SELECT DISTINCT * FROM tip),
visits AS (
  SELECT business_id, sum(len(list_filter(string_split(coalesce(date, ''), ', '), lambda p: p <> ''))) AS visits
  FROM (SELECT DISTINCT * FROM checkin) GROUP BY business_id),
counts AS (SELECT business_id, count(*) AS tips FROM tips GROUP BY business_id),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY business_id
    ORDER BY date DESC NULLS LAST, text, user_id NULLS LAST) AS place
  FROM tips WHERE text <> ''),
latest AS (
  SELECT business_id, list({'date': date, 'text': text, 'author': name} ORDER BY place) AS latest_tips
  FROM placed LEFT JOIN (SELECT DISTINCT user_id, name FROM reviewer) USING (user_id)
  WHERE place <= 5 GROUP BY business_id),
pieces AS (SELECT DISTINCT business_id, string_split(categories, ', ') AS p FROM business)
SELECT business_id, name, address, city, state, stars, review_count, is_open,
       coalesce(list_filter(p, lambda c, i: c <> '' AND list_position(p, c) = i), []) AS categories,
       CAST(coalesce(visits, 0) AS BIGINT) AS visits, coalesce(tips, 0) AS tips,
       coalesce(latest_tips, []) AS latest_tips
FROM (SELECT DISTINCT * FROM business) JOIN pieces USING (business_id)
LEFT JOIN visits USING (business_id) LEFT JOIN counts USING (business_id) LEFT JOIN latest USING (business_id)"""
