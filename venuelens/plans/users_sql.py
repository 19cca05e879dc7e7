"""The user queries stated in SQL (DuckDB dialect)."""

DISTINCT_USER = "(SELECT DISTINCT * FROM reviewer)"

TOP_USERS_SQL = f"""
SELECT user_id, name, review_count, fans, compliment_funny, compliment_hot, compliment_cute
FROM {DISTINCT_USER}
ORDER BY review_count DESC, user_id ASC
LIMIT 10"""

TOP_USERS_MAX_FANS_SQL = f"SELECT max(fans) AS max_fans FROM ({TOP_USERS_SQL})"

REVIEWER_DEDUP_SQL = f"SELECT * FROM {DISTINCT_USER}"

_KINDS = ("hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer",
          "photos")

TOP_USERS_BY_COMPLIMENTS_SQL = f"""
SELECT user_id, name,
       CAST({' + '.join(f'coalesce(compliment_{k}, 0)' for k in _KINDS)} AS BIGINT) AS compliments
FROM {DISTINCT_USER}
ORDER BY compliments DESC, user_id ASC
LIMIT 10"""

ELITE_YEAR_COUNTS_SQL = f"""
SELECT year, count(DISTINCT user_id) AS users
FROM (SELECT user_id, unnest(string_split(elite, ',')) AS year FROM {DISTINCT_USER})
WHERE year <> ''
GROUP BY year"""

USERS_BY_SIGNUP_YEAR_SQL = f"""
SELECT year, count(*) AS users, avg(review_count) AS avg_review_count
FROM (SELECT review_count,
             CASE WHEN regexp_full_match(substr(member_since, 1, 4), '[0-9]+')
                  THEN TRY_CAST(substr(member_since, 1, 4) AS BIGINT) END AS year
      FROM {DISTINCT_USER})
WHERE year IS NOT NULL
GROUP BY year"""

LISTED = f"""(
  SELECT DISTINCT user_id, friend FROM (
    SELECT user_id, unnest(string_split(friends, ', ')) AS friend FROM {DISTINCT_USER}
    WHERE friends <> 'None')
  WHERE friend <> '' AND friend <> user_id)"""

FRIEND_COUNTS_SQL = f"""
SELECT u.user_id, coalesce(l.friends, 0) AS friends, coalesce(l.known_friends, 0) AS known_friends
FROM (SELECT DISTINCT user_id FROM reviewer) u
LEFT JOIN (SELECT user_id, count(*) AS friends,
                  count(*) FILTER (WHERE friend IN (SELECT user_id FROM reviewer))
                    AS known_friends
           FROM {LISTED} GROUP BY user_id) l ON u.user_id = l.user_id"""

FRIEND_DEGREE_DISTRIBUTION_SQL = f"""
SELECT friends, count(*) AS users FROM ({FRIEND_COUNTS_SQL}) GROUP BY friends"""
