"""The GeoJSON features stated in SQL (DuckDB dialect)."""

from venuelens.plans.business_sql import TOP_REVIEWED_PER_CITY_SQL

GEOJSON_FEATURES_SQL = f"""
SELECT 'Feature' AS type,
       struct_pack(business_id := business_id, name := name, categories := categories,
                   state := state, city := city, review_count := review_count,
                   rank := CAST(rank AS INTEGER), stars := stars) AS properties,
       struct_pack(coordinates := [longitude, latitude], type := 'Point') AS geometry
FROM ({TOP_REVIEWED_PER_CITY_SQL})"""
