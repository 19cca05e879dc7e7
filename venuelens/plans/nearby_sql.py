"""Competition stated in SQL (DuckDB dialect), comparing every two places by great-circle distance."""

from venuelens.plans.business_sql import CATERING_BUSINESSES_SQL

CATERING_COMPETITION_SQL = f"""
WITH open_now AS (
  SELECT business_id, stars, latitude, longitude,
         coalesce(NOT (latitude = 0 AND longitude = 0), false) AND latitude IS NOT NULL
           AND longitude IS NOT NULL AS known
  FROM ({CATERING_BUSINESSES_SQL}) WHERE is_open = 1)
SELECT a.business_id,
       CASE WHEN any_value(a.known) THEN count(b.business_id) END AS rivals,
       CASE WHEN any_value(a.known) THEN count(b.business_id) FILTER (b.stars > a.stars) END AS better_rivals,
       avg(b.stars) AS avg_rival_stars
FROM open_now a LEFT JOIN open_now b
  ON a.known AND b.known AND a.business_id <> b.business_id
  AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 1
GROUP BY a.business_id"""
