"""The tip queries stated in SQL (DuckDB dialect)."""

from venuelens.functions.text import STOP_WORDS, WHITESPACE_CLASS
from venuelens.plans.business_sql import DISTINCT_BUSINESS, TOP_RATED_RESTAURANTS_SQL

_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"


def clean_sql(column: str) -> str:
    """The tip cleaning expression applied to ``column``."""
    letters = f"regexp_replace(lower({column}), '[^a-z{WHITESPACE_CLASS}]', '', 'g')"
    tokens = f"string_split_regex({letters}, '[{WHITESPACE_CLASS}]+')"
    kept = f"list_filter({tokens}, lambda w: w <> '' AND NOT list_contains({_STOP_LIST}, w))"
    return f"array_to_string({kept}, ' ')"


CLEANED = f"(SELECT business_id, user_id, date, {clean_sql('text')} AS clean_text FROM tip)"

CLEAN_TIPS_SQL = f"SELECT * FROM {CLEANED}"


def _tips_of(names: str) -> str:
    return f"""
SELECT {clean_sql('text')} AS text FROM tip
WHERE business_id IN (SELECT business_id FROM business
                      WHERE categories IS NOT NULL AND name IN ({names}))"""


TOP_RESTAURANT_TIPS_SQL = _tips_of(f"SELECT name FROM ({TOP_RATED_RESTAURANTS_SQL})")

NAMED_BUSINESS_TIPS_SQL = _tips_of("SELECT 'Copper Kettle'")


def _words(source: str, column: str, *by: str) -> str:
    keys = "".join(f"{k}, " for k in by)
    return f"""(SELECT {keys}term FROM (
  SELECT {keys}unnest(string_split({column}, ' ')) AS term FROM ({source})
  WHERE {column} IS NOT NULL) WHERE term <> '')"""


TIP_TERM_FREQUENCIES_SQL = f"""
SELECT term, count(*) AS count FROM {_words(TOP_RESTAURANT_TIPS_SQL, 'text')}
GROUP BY term ORDER BY count DESC, term"""

TIP_TERMS_PER_BUSINESS_SQL = f"""
SELECT business_id, term, count(*) AS count
FROM {_words(CLEAN_TIPS_SQL, 'clean_text', 'business_id')}
GROUP BY business_id, term"""

TIP_TERMS_BY_CITY_SQL = f"""
SELECT city, state, term, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT city, state, term, count,
         row_number() OVER (PARTITION BY city, state ORDER BY count DESC, term) AS rank
  FROM (SELECT b.city, b.state, w.term, count(*) AS count
        FROM {_words(CLEAN_TIPS_SQL, 'clean_text', 'business_id')} w
        JOIN {DISTINCT_BUSINESS} b ON w.business_id = b.business_id
        GROUP BY b.city, b.state, w.term))
WHERE rank <= 20"""

TIPS_PER_BUSINESS_YEAR_SQL = """
SELECT business_id, year, count(*) AS tips,
       CAST(coalesce(sum(compliment_count), 0) AS BIGINT) AS likes
FROM (SELECT business_id, compliment_count,
             CASE WHEN regexp_full_match(substr(date, 1, 4), '[0-9]+')
                  THEN TRY_CAST(substr(date, 1, 4) AS BIGINT) END AS year
      FROM tip)
WHERE year IS NOT NULL
GROUP BY business_id, year"""

TIPS_BY_HOUR_SQL = """
SELECT CAST(substr(date, 12, 2) AS BIGINT) AS hour, count(*) AS tips FROM tip
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
GROUP BY 1"""

USER_TIP_ACTIVITY_SQL = """
SELECT a.user_id, u.name, a.tips, a.businesses, a.first_tip, a.last_tip
FROM (SELECT user_id, count(*) AS tips, count(DISTINCT business_id) AS businesses,
             min(date) AS first_tip, max(date) AS last_tip
      FROM tip WHERE user_id IS NOT NULL GROUP BY user_id) a
LEFT JOIN (SELECT DISTINCT user_id, name FROM reviewer) u ON a.user_id = u.user_id"""

TOP_TIPPERS_PER_CITY_SQL = f"""
SELECT city, state, user_id, tips, CAST(rank AS INTEGER) AS rank FROM (
  SELECT city, state, user_id, tips,
         rank() OVER (PARTITION BY city, state ORDER BY tips DESC) AS rank
  FROM (SELECT b.city, b.state, t.user_id, count(*) AS tips
        FROM tip t JOIN {DISTINCT_BUSINESS} b ON t.business_id = b.business_id
        WHERE t.user_id IS NOT NULL GROUP BY b.city, b.state, t.user_id))
WHERE rank <= 3"""

ORPHAN_TIPS_SQL = """
SELECT business_id, count(*) AS tips FROM tip
WHERE business_id NOT IN (SELECT business_id FROM business)
GROUP BY business_id"""

DUPLICATE_TIPS_SQL = """
SELECT text, date, compliment_count, business_id, user_id, count(*) AS copies FROM tip
GROUP BY text, date, compliment_count, business_id, user_id
HAVING count(*) > 1"""

BUSINESS_CHARACTERISTIC_TERMS_SQL = f"""
WITH counts AS ({TIP_TERMS_PER_BUSINESS_SQL}),
spread AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
scored AS (
  SELECT business_id, c.term, count,
         round(count * ln((SELECT count(DISTINCT business_id) FROM counts) / df), 6) AS score
  FROM counts c JOIN spread s ON c.term = s.term)
SELECT business_id, CAST(row_number() OVER (
         PARTITION BY business_id ORDER BY score DESC, term) AS INTEGER) AS rank, term, count, score
FROM scored QUALIFY rank <= 10"""

_SECONDS = "CAST(epoch(strptime({0}, '%Y-%m-%d %H:%M:%S')) AS BIGINT)"
_REAL = ("regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
         "AND try_strptime({0}, '%Y-%m-%d %H:%M:%S') IS NOT NULL")

# Every tip against every visit of its business.
TIPS_AFTER_VISITS_SQL = f"""
WITH visits AS (
  SELECT business_id, visit FROM (
    SELECT business_id, unnest(string_split(date, ', ')) AS visit FROM checkin)
  WHERE {_REAL.format('visit')}),
numbered AS (SELECT *, row_number() OVER () AS tip FROM tip),
latest AS (
  SELECT tip, max(visit) AS last_visit FROM numbered t JOIN visits v
    ON t.business_id = v.business_id AND v.visit <= t.date
  WHERE {_REAL.format('t.date')} GROUP BY tip)
SELECT business_id, user_id, date, last_visit,
       CASE WHEN last_visit IS NOT NULL
            THEN {_SECONDS.format('date')} - {_SECONDS.format('last_visit')} END AS seconds_since
FROM numbered LEFT JOIN latest USING (tip)"""

TIP_SESSIONS_SQL = f"""
WITH timed AS (
  SELECT user_id, business_id, date, {_SECONDS.format('date')} AS seconds
  FROM (SELECT DISTINCT * FROM tip) WHERE user_id IS NOT NULL AND {_REAL.format('date')}),
marked AS (
  SELECT *, coalesce(seconds - lag(seconds) OVER (PARTITION BY user_id ORDER BY seconds) >= 86400, true) AS starts FROM timed),
numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY seconds ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT user_id, min(date) AS first_tip, max(date) AS last_tip, count(*) AS tips,
       count(DISTINCT business_id) AS businesses
FROM numbered GROUP BY user_id, session"""
