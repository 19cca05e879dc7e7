"""The check-in queries stated in SQL (DuckDB dialect)."""

from venuelens.plans.business_sql import DISTINCT_BUSINESS

BUSINESS_CHECKINS_SQL = f"""
SELECT c.business_id, c.date, b.name, b.address, b.city, b.state, b.postal_code, b.latitude,
       b.longitude, b.stars, b.review_count, b.is_open, b.attributes, b.categories, b.hours,
       CAST(floor((length(c.date) + 2) / 21) AS INTEGER) AS checkin_count
FROM checkin c JOIN {DISTINCT_BUSINESS} b ON c.business_id = b.business_id"""

# One row per non-empty visit piece of a known business.
VISITS = """(
  SELECT business_id, piece FROM (
    SELECT business_id, unnest(string_split(date, ', ')) AS piece FROM checkin
    WHERE business_id IN (SELECT business_id FROM business))
  WHERE piece <> '')"""

RECORDS = f"""(
  SELECT business_id, date, time, string_split(date, '-')[1] AS year,
         string_split(date, '-')[2] AS month, string_split(time, ':')[1] AS hour
  FROM (SELECT business_id, string_split(piece, ' ')[1] AS date,
               string_split(piece, ' ')[2] AS time FROM {VISITS}))"""

CHECKIN_RECORDS_SQL = f"SELECT * FROM {RECORDS}"


def _number(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]+') THEN TRY_CAST({column} AS BIGINT) END"


CHECKINS_BY_YEAR_SQL = f"""
SELECT year, count(*) AS checkin_count
FROM (SELECT {_number('year')} AS year FROM {RECORDS}) WHERE year IS NOT NULL
GROUP BY year ORDER BY year"""

CHECKINS_BY_MONTH_SQL = f"""
SELECT month, count(*) AS checkin_count
FROM (SELECT {_number('month')} AS month FROM {RECORDS}) WHERE month IS NOT NULL
GROUP BY month ORDER BY month DESC"""

CHECKINS_BY_HOUR_SQL = f"""
SELECT hour, count(*) AS checkin_count
FROM (SELECT {_number('hour')} AS hour FROM {RECORDS}) WHERE hour IS NOT NULL
GROUP BY hour ORDER BY hour"""

CHECKINS_BY_YEAR_MONTH_SQL = f"""
SELECT year, month, count(*) AS checkin_count
FROM (SELECT {_number('year')} AS year, {_number('month')} AS month FROM {RECORDS})
WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY year, month"""

CHECKINS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT weekday, hour, count(*) AS checkin_count
FROM (SELECT CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN dayname(try_strptime(date, '%Y-%m-%d')) END AS weekday,
             {_number('hour')} AS hour
      FROM {RECORDS})
WHERE weekday IS NOT NULL AND hour IS NOT NULL
GROUP BY weekday, hour"""

CHECKINS_PER_BUSINESS_YEAR_SQL = f"""
SELECT business_id, year, count(*) AS checkin_count
FROM (SELECT business_id, {_number('year')} AS year FROM {RECORDS}) WHERE year IS NOT NULL
GROUP BY business_id, year"""

BUSINESS_CHECKIN_SPAN_SQL = f"""
SELECT business_id, count(*) AS visits, min(piece) AS first_visit, max(piece) AS last_visit,
       count(DISTINCT substr(piece, 1, 10)) AS active_days
FROM {VISITS}
WHERE regexp_full_match(piece, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime(piece, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY business_id"""

BY_PLACE = "(SELECT {key}, CAST(sum(checkin_count) AS BIGINT) AS checkin_count " \
           "FROM (" + BUSINESS_CHECKINS_SQL + ") WHERE {key} IS NOT NULL GROUP BY {key})"

CHECKINS_BY_STATE_SQL = f"""
SELECT * FROM {BY_PLACE.format(key='state')} ORDER BY checkin_count DESC, state"""

CHECKINS_BY_CITY_SQL = f"""
SELECT * FROM {BY_PLACE.format(key='city')} ORDER BY checkin_count DESC, city"""


def _share(key: str, label: str) -> str:
    places = BY_PLACE.format(key=key)
    return f"""
WITH p AS {places},
     ranked AS (SELECT *, row_number() OVER (ORDER BY checkin_count DESC, {key}) AS n FROM p),
     total AS (SELECT coalesce(sum(checkin_count), 0) AS t FROM p),
     rows AS (
       SELECT {key}, checkin_count, false AS is_other FROM ranked WHERE n <= 5
       UNION ALL
       SELECT '{label}', (SELECT t FROM total)
              - coalesce((SELECT sum(checkin_count) FROM ranked WHERE n <= 5), 0), true)
SELECT {key}, CAST(checkin_count AS BIGINT) AS checkin_count,
       CASE WHEN (SELECT t FROM total) = 0 THEN NULL
            ELSE checkin_count / (SELECT t FROM total) END AS share,
       is_other
FROM rows
ORDER BY is_other, checkin_count DESC, {key}"""


CHECKIN_SHARE_BY_STATE_SQL = _share("state", "other states")

CHECKIN_SHARE_BY_CITY_SQL = _share("city", "other cities")

CHECKIN_OTHER_CITIES_SQL = f"""
SELECT city, checkin_count, CAST(n AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (ORDER BY checkin_count DESC, city) AS n
      FROM {BY_PLACE.format(key='city')})
WHERE n > 5"""

TOP_CHECKIN_BUSINESSES_SQL = f"""
SELECT name, checkin_count FROM (
  SELECT business_id, any_value(name) AS name,
         CAST(sum(checkin_count) AS BIGINT) AS checkin_count
  FROM ({BUSINESS_CHECKINS_SQL}) GROUP BY business_id
  ORDER BY checkin_count DESC NULLS LAST, business_id LIMIT 10)
ORDER BY checkin_count ASC, business_id DESC"""

CITY_SUMMARY_SQL = f"""
SELECT b.city, b.state, count(*) AS businesses,
       count(*) FILTER (WHERE b.is_open = 1) AS open_businesses,
       avg(b.stars) AS avg_stars, CAST(sum(b.review_count) AS BIGINT) AS total_reviews,
       CAST(coalesce(sum(v.visits), 0) AS BIGINT) AS checkins
FROM {DISTINCT_BUSINESS} b
LEFT JOIN (SELECT business_id, sum(floor((length(date) + 2) / 21)) AS visits
           FROM checkin GROUP BY business_id) v ON b.business_id = v.business_id
GROUP BY b.city, b.state"""

PIECE_COUNT = "coalesce(len(list_filter(string_split(date, ', '), lambda p: p <> '')), 0)"

CHECKIN_COUNT_CONSISTENCY_SQL = f"""
SELECT * FROM (
  SELECT business_id,
         CAST(sum(coalesce(floor((length(date) + 2) / 21), 0)) AS BIGINT) AS formula_count,
         CAST(sum({PIECE_COUNT}) AS BIGINT) AS record_count
  FROM checkin GROUP BY business_id)
WHERE formula_count <> record_count"""

ORPHAN_CHECKINS_SQL = f"""
SELECT business_id, count(*) AS checkin_rows, CAST(sum({PIECE_COUNT}) AS BIGINT) AS visits
FROM checkin WHERE business_id NOT IN (SELECT business_id FROM business)
GROUP BY business_id"""

CHECKIN_RECORDS_STREAM_SQL = CHECKIN_RECORDS_SQL

CHECKIN_TOTALS_BY_LEVEL_SQL = " UNION ALL ".join(
    f"SELECT '{level}' AS level, {state} AS state, {city} AS city, {business} AS business_id, "
    f"CAST(coalesce(sum(checkin_count), 0) AS BIGINT) AS checkin_count "
    f"FROM ({BUSINESS_CHECKINS_SQL}) {by}"
    for level, state, city, business, by in [
        ("all", "NULL", "NULL", "NULL", "HAVING count(*) > 0"),
        ("state", "state", "NULL", "NULL", "GROUP BY state"),
        ("city", "state", "city", "NULL", "GROUP BY state, city"),
        ("business", "state", "city", "business_id", "GROUP BY state, city, business_id")])
