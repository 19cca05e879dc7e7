"""The affinity queries stated in SQL (DuckDB dialect)."""

SIMILAR_BUSINESSES_SQL = """
WITH authors AS (
  SELECT DISTINCT business_id, user_id FROM tip
  WHERE user_id IS NOT NULL AND business_id IN (SELECT business_id FROM business)),
sizes AS (SELECT business_id, count(*) AS users FROM authors GROUP BY ALL),
shared AS (
  SELECT a.business_id, b.business_id AS similar_business_id, count(*) AS shared_users
  FROM authors a JOIN authors b ON a.user_id = b.user_id AND a.business_id <> b.business_id
  GROUP BY ALL HAVING count(*) >= 2),
scored AS (
  SELECT s.*, shared_users / (x.users + y.users - shared_users) AS similarity
  FROM shared s JOIN sizes x ON s.business_id = x.business_id
  JOIN sizes y ON s.similar_business_id = y.business_id)
SELECT business_id, CAST(row_number() OVER (
         PARTITION BY business_id ORDER BY similarity DESC, similar_business_id) AS INTEGER) AS rank,
       similar_business_id, shared_users, similarity
FROM scored QUALIFY rank <= 10"""
