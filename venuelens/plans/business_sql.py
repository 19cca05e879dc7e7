"""The business queries stated in SQL (DuckDB dialect).

Each constant states, over the delivered tables registered as views under
their own names, what the query of the same name returns; the tests compare
the Spark plans with it.
"""

# Businesses once each: rows equal in business_id are identical copies.
DISTINCT_BUSINESS = "(SELECT DISTINCT * FROM business)"

CATERING = f"""(SELECT * FROM {DISTINCT_BUSINESS}
  WHERE list_has_any(string_split(categories, ', '), ['Food', 'Restaurants', 'Nightlife']))"""

RESTAURANT = "(contains(categories, 'Restaurants') OR contains(categories, 'Food'))"

CATERING_BUSINESSES_SQL = f"SELECT * FROM {CATERING}"

TOP_REVIEWED_PER_CITY_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY city, state ORDER BY review_count DESC) AS BIGINT)
         AS rank
  FROM {CATERING})
WHERE rank <= 3
ORDER BY city NULLS FIRST, state NULLS FIRST, rank, business_id"""

TOP_RATED_RESTAURANTS_SQL = f"""
SELECT name, categories, review_count, stars FROM {DISTINCT_BUSINESS}
WHERE {RESTAURANT} AND review_count >= 100
ORDER BY stars DESC, review_count DESC, business_id ASC
LIMIT 10"""

MOST_REVIEWED = f"""(
  WITH r AS (SELECT * FROM {DISTINCT_BUSINESS}
             WHERE {RESTAURANT} AND city IS NOT NULL AND review_count IS NOT NULL),
       m AS (SELECT city, max(review_count) AS max_review FROM r GROUP BY city)
  SELECT r.name, r.categories, r.review_count, r.state, r.stars, r.latitude, r.longitude,
         r.city, m.max_review, r.business_id
  FROM r JOIN m ON r.city = m.city AND r.review_count = m.max_review)"""

_WINNER_COLUMNS = ("name, categories, review_count, state, stars, latitude, longitude, city, "
                   "max_review")

MOST_REVIEWED_PER_CITY_SQL = f"""
SELECT {_WINNER_COLUMNS} FROM {MOST_REVIEWED}
ORDER BY review_count DESC, city NULLS FIRST, name NULLS FIRST, business_id"""

WINNER_STATES_SQL = f"SELECT DISTINCT state FROM {MOST_REVIEWED}"

WINNERS_IN_STATE_SQL = f"""
SELECT {_WINNER_COLUMNS} FROM {MOST_REVIEWED} WHERE state = 'NV'
ORDER BY review_count DESC, city NULLS FIRST, name NULLS FIRST, business_id"""

POPULAR_CATEGORIES_SQL = f"""
SELECT name, count(*) AS count
FROM (SELECT unnest(string_split(categories, ', ')) AS name FROM {CATERING})
WHERE name <> '' AND name NOT IN ('Restaurants', 'Food')
GROUP BY name
ORDER BY count DESC, name"""

CITY_ROWS = f"""(SELECT name, stars, review_count, latitude, longitude, city
  FROM {DISTINCT_BUSINESS} WHERE city = 'Las Vegas')"""

CITY_BUSINESSES_SQL = f"SELECT * FROM {CITY_ROWS}"

CITY_POPULAR_SQL = f"SELECT * FROM {CITY_ROWS} WHERE review_count > 500"

CITY_POPULAR_HIGH_RATED_SQL = f"SELECT * FROM {CITY_ROWS} WHERE review_count > 500 AND stars > 4"

# One row per business and distinct non-empty category piece.
BUSINESS_CATEGORY = f"""(SELECT DISTINCT business_id, city, state, stars, review_count, category
  FROM (SELECT *, unnest(string_split(categories, ', ')) AS category FROM {DISTINCT_BUSINESS})
  WHERE category <> '')"""

CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS businesses FROM {BUSINESS_CATEGORY} GROUP BY category"""

CATEGORY_COUNTS_BY_CITY_SQL = f"""
SELECT city, state, category, count(*) AS businesses
FROM {BUSINESS_CATEGORY} GROUP BY city, state, category"""

TOP_CATEGORIES_PER_STATE_SQL = f"""
SELECT state, category, businesses, CAST(rank AS INTEGER) AS rank FROM (
  SELECT state, category, businesses,
         row_number() OVER (PARTITION BY state ORDER BY businesses DESC, category) AS rank
  FROM (SELECT state, category, count(*) AS businesses FROM {BUSINESS_CATEGORY}
        WHERE state IS NOT NULL GROUP BY state, category))
WHERE rank <= 5"""

AVERAGE_STARS_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS businesses, avg(stars) AS avg_stars,
       CASE WHEN sum(review_count) FILTER (WHERE stars IS NOT NULL) = 0 THEN NULL
            ELSE sum(stars * review_count) / sum(review_count) FILTER (WHERE stars IS NOT NULL)
       END AS weighted_stars
FROM {BUSINESS_CATEGORY} GROUP BY category"""

CHAIN_BRANCHES_SQL = f"""
SELECT name, count(*) AS branches,
       count(DISTINCT (city, state)) FILTER (WHERE city IS NOT NULL AND state IS NOT NULL)
         AS cities,
       count(DISTINCT state) AS states, avg(stars) AS avg_stars,
       CAST(sum(review_count) AS BIGINT) AS total_reviews
FROM {DISTINCT_BUSINESS}
GROUP BY name
HAVING count(*) >= 5
ORDER BY branches DESC, name"""

STARS_DISTRIBUTION_BY_CITY_SQL = f"""
SELECT city, state, stars, count(*) AS businesses FROM {DISTINCT_BUSINESS}
GROUP BY city, state, stars"""

BUSINESS_DENSITY_GRID_SQL = f"""
SELECT CAST(floor(latitude * 10) AS BIGINT) AS lat_cell,
       CAST(floor(longitude * 10) AS BIGINT) AS lon_cell,
       count(*) AS businesses, avg(stars) AS avg_stars
FROM {DISTINCT_BUSINESS}
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2"""

BUSINESS_REVIEW_SHARE_IN_CITY_SQL = f"""
SELECT business_id, city, state, review_count,
       CASE WHEN total = 0 THEN NULL ELSE review_count / total END AS share,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT business_id, city, state, review_count,
             CAST(sum(review_count) OVER (PARTITION BY city, state) AS DOUBLE) AS total,
             rank() OVER (PARTITION BY city, state ORDER BY review_count DESC) AS rank
      FROM {DISTINCT_BUSINESS} WHERE review_count IS NOT NULL)"""

BUSINESS_DEDUP_SQL = f"SELECT * FROM {DISTINCT_BUSINESS}"

_TEXT_COLUMNS = ("business_id", "name", "address", "city", "state", "postal_code",
                 "attributes", "categories", "hours")
_OTHER_COLUMNS = ("latitude", "longitude", "stars", "review_count", "is_open")
_ALL_COLUMNS = ("business_id", "name", "address", "city", "state", "postal_code", "latitude",
                "longitude", "stars", "review_count", "is_open", "attributes", "categories",
                "hours")


def _column_stats(column: str) -> str:
    empties = (f"count(*) FILTER (WHERE {column} = '')" if column in _TEXT_COLUMNS
               else "CAST(NULL AS BIGINT)")
    return (f"SELECT '{column}' AS column_name, count(*) AS total_rows, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS nulls, {empties} AS empties, "
            f"count(DISTINCT {column}) AS distinct_values FROM business")


BUSINESS_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_column_stats(c) for c in _ALL_COLUMNS)

BUSINESS_ATTRIBUTES_SQL = f"""
SELECT b.business_id, e.key AS attribute,
       CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$'
            WHEN e.type = 'NULL' THEN NULL
            ELSE CAST(e.value AS VARCHAR) END AS value
FROM (SELECT business_id, attributes FROM {DISTINCT_BUSINESS}
      WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT') b,
     json_each(b.attributes) e"""

HOURS_PATTERN = r"^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$"

HOURS_ROWS = f"""(
  SELECT b.business_id, b.name, b.city, b.state, b.categories, e.key AS day,
         CASE WHEN regexp_matches(e.value ->> '$', '{HOURS_PATTERN}') THEN
           CAST(regexp_extract(e.value ->> '$', '{HOURS_PATTERN}', 1) AS INTEGER) * 60
           + CAST(regexp_extract(e.value ->> '$', '{HOURS_PATTERN}', 2) AS INTEGER) END
           AS opens_minute,
         CASE WHEN regexp_matches(e.value ->> '$', '{HOURS_PATTERN}') THEN
           CAST(regexp_extract(e.value ->> '$', '{HOURS_PATTERN}', 3) AS INTEGER) * 60
           + CAST(regexp_extract(e.value ->> '$', '{HOURS_PATTERN}', 4) AS INTEGER) END
           AS closes_minute
  FROM (SELECT * FROM {DISTINCT_BUSINESS}
        WHERE json_valid(hours) AND json_type(hours) = 'OBJECT') b,
       json_each(b.hours) e)"""

BUSINESS_HOURS_SQL = f"SELECT business_id, day, opens_minute, closes_minute FROM {HOURS_ROWS}"

OPEN_LATE_RESTAURANTS_SQL = f"""
SELECT business_id, name, city, state FROM {HOURS_ROWS}
WHERE {RESTAURANT} AND day = 'Friday' AND opens_minute IS NOT NULL
  AND closes_minute IS NOT NULL
  AND ((opens_minute < closes_minute AND opens_minute <= 1380 AND 1380 < closes_minute)
       OR (closes_minute <= opens_minute AND (1380 >= opens_minute OR 1380 < closes_minute)))"""


# Every subset of each business's categories, then the frequent ones.
CATEGORY_SETS_SQL = f"""
WITH RECURSIVE listed AS (
  SELECT business_id, list_distinct(list_filter(string_split(categories, ', '), lambda c: c <> '')) AS items
  FROM {DISTINCT_BUSINESS} WHERE len(list_filter(string_split(categories, ', '), lambda c: c <> '')) > 0),
carried AS (SELECT business_id, unnest(items) AS category FROM listed),
sets AS (
  SELECT business_id, category AS last, category AS categories, 1 AS size FROM carried
  UNION ALL
  SELECT s.business_id, c.category, s.categories || ', ' || c.category, size + 1
  FROM sets s JOIN carried c ON s.business_id = c.business_id AND c.category > s.last)
SELECT categories, count(*) AS businesses, count(*) / (SELECT count(*) FROM listed) AS share
FROM sets WHERE size > 1 GROUP BY categories
HAVING count(*) >= ceil(CAST(0.01 AS DECIMAL(9, 2)) * (SELECT count(*) FROM listed))"""
