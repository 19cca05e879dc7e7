"""Monthly activity stated in SQL (DuckDB dialect)."""

from venuelens.plans.feed_sql import MERGE_TIP_FEED_SQL


def _month(time: str) -> str:
    day = f"substr({time}, 1, 10)"
    return (f"CAST(date_trunc('month', CASE WHEN regexp_full_match({day}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_cast({day} AS DATE) END) AS DATE)")


BUSINESS_ACTIVITY_BY_MONTH_SQL = f"""
WITH visits AS (
  SELECT business_id, {_month('visit')} AS month, count(*) AS visits
  FROM (SELECT business_id, unnest(string_split(date, ', ')) AS visit FROM (SELECT DISTINCT * FROM checkin))
  WHERE visit <> '' GROUP BY ALL),
tips AS (
  SELECT business_id, {_month('date')} AS month, count(*) AS tips,
         coalesce(sum(compliment_count), 0) AS likes, count(DISTINCT user_id) AS tippers
  FROM (SELECT DISTINCT * FROM ({MERGE_TIP_FEED_SQL})) GROUP BY ALL)
SELECT business_id, month, coalesce(visits, 0) AS visits, coalesce(tips, 0) AS tips,
       CAST(coalesce(likes, 0) AS BIGINT) AS likes, coalesce(tippers, 0) AS tippers
FROM (SELECT * FROM visits WHERE month IS NOT NULL)
FULL JOIN (SELECT * FROM tips WHERE month IS NOT NULL) USING (business_id, month)
WHERE business_id IN (SELECT business_id FROM business)"""
