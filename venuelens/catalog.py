"""Catalog of the queries and their DuckDB SQL statements, by name.

Used by the command-line runner (``python -m venuelens.jobs``) and the tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans import (activity, affinity, authors, business, checkins, delivery, feed, geo, models,
                             nearby, profiles, streams, tips, users)
from venuelens.plans import (activity_sql, affinity_sql, authors_sql, business_sql, checkins_sql, delivery_sql,
                             feed_sql, geo_sql, nearby_sql, profiles_sql, tips_sql, users_sql)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        "catering_businesses": business.catering_businesses,
        "top_reviewed_per_city": business.top_reviewed_per_city,
        "geojson_features": geo.geojson_features,
        "geojson_collection": geo.geojson_collection,
        "top_rated_restaurants": business.top_rated_restaurants,
        "most_reviewed_per_city": business.most_reviewed_per_city,
        "winner_states": business.winner_states,
        "winners_in_state": business.winners_in_state,
        "popular_categories": business.popular_categories,
        "city_businesses": business.city_businesses,
        "city_popular": business.city_popular,
        "city_popular_high_rated": business.city_popular_high_rated,
        "category_counts": business.category_counts,
        "category_counts_by_city": business.category_counts_by_city,
        "top_categories_per_state": business.top_categories_per_state,
        "chain_branches": business.chain_branches,
        "chain_city_presence": business.chain_city_presence,
        "city_name_variants": business.city_name_variants,
        "stars_distribution_by_city": business.stars_distribution_by_city,
        "average_stars_by_category": business.average_stars_by_category,
        "business_density_grid": business.business_density_grid,
        "business_review_share_in_city": business.business_review_share_in_city,
        "business_dedup": business.business_dedup,
        "business_quality_report": business.business_quality_report,
        "business_attributes": business.business_attributes,
        "business_hours": business.business_hours,
        "open_late_restaurants": business.open_late_restaurants,
        "business_checkins": checkins.business_checkins,
        "checkin_records": checkins.checkin_records,
        "checkins_by_year": checkins.checkins_by_year,
        "checkins_by_month": checkins.checkins_by_month,
        "checkins_by_hour": checkins.checkins_by_hour,
        "checkins_by_year_month": checkins.checkins_by_year_month,
        "checkins_by_weekday_hour": checkins.checkins_by_weekday_hour,
        "checkin_visits_by_local_hour": checkins.checkin_visits_by_local_hour,
        "checkins_per_business_year": checkins.checkins_per_business_year,
        "business_checkin_span": checkins.business_checkin_span,
        "checkins_by_state": checkins.checkins_by_state,
        "checkins_by_city": checkins.checkins_by_city,
        "checkin_share_by_state": checkins.checkin_share_by_state,
        "checkin_share_by_city": checkins.checkin_share_by_city,
        "checkin_other_cities": checkins.checkin_other_cities,
        "top_checkin_businesses": checkins.top_checkin_businesses,
        "city_summary": checkins.city_summary,
        "checkin_count_consistency": checkins.checkin_count_consistency,
        "orphan_checkins": checkins.orphan_checkins,
        "clean_tips": tips.clean_tips,
        "top_restaurant_tips": tips.top_restaurant_tips,
        "named_business_tips": tips.named_business_tips,
        "tip_term_frequencies": tips.tip_term_frequencies,
        "named_business_term_frequencies": tips.named_business_term_frequencies,
        "tip_terms_per_business": tips.tip_terms_per_business,
        "tip_terms_by_city": tips.tip_terms_by_city,
        "tips_per_business_year": tips.tips_per_business_year,
        "tips_by_hour": tips.tips_by_hour,
        "user_tip_activity": tips.user_tip_activity,
        "top_tippers_per_city": tips.top_tippers_per_city,
        "orphan_tips": tips.orphan_tips,
        "duplicate_tips": tips.duplicate_tips,
        "approx_distinct_tip_users_per_business": tips.approx_distinct_tip_users_per_business,
        "approx_distinct_reviewers_per_city": tips.approx_distinct_reviewers_per_city,
        "approx_review_count_quantiles_by_city": business.approx_review_count_quantiles_by_city,
        "approx_top_tip_terms": tips.approx_top_tip_terms,
        "top_users": users.top_users,
        "top_users_max_fans": users.top_users_max_fans,
        "reviewer_dedup": users.reviewer_dedup,
        "top_users_by_compliments": users.top_users_by_compliments,
        "elite_year_counts": users.elite_year_counts,
        "users_by_signup_year": users.users_by_signup_year,
        "friend_counts": users.friend_counts,
        "friend_degree_distribution": users.friend_degree_distribution,
        "friend_components": users.friend_components,
        "friend_influence_rank": users.friend_influence_rank,
        "parse_tip_feed": feed.parse_tip_feed,
        "tip_feed_rejects": feed.tip_feed_rejects,
        "merge_tip_feed": feed.merge_tip_feed,
        "late_tip_feed_rows": feed.late_tip_feed_rows,
        "tip_feed_stream_ingest": streams.tip_feed_stream_ingest,
        "tip_feed_stream_daily_counts": streams.tip_feed_stream_daily_counts,
        "tip_feed_stream_business_counts": streams.tip_feed_stream_business_counts,
        "checkin_records_stream": streams.checkin_records_stream,
        "tip_feed_stream_rejects_by_reason": streams.tip_feed_stream_rejects_by_reason,
        "tip_sessions": streams.tip_sessions,
        "similar_businesses": affinity.similar_businesses,
        "business_recommendations": affinity.business_recommendations,
        "catering_competition": nearby.catering_competition,
        "business_activity_by_month": activity.business_activity_by_month,
        "checkin_breaks": activity.checkin_breaks,
        "business_characteristic_terms": tips.business_characteristic_terms,
        "tips_after_visits": tips.tips_after_visits,
        "checkin_totals_by_level": checkins.checkin_totals_by_level,
        "category_sets": models.category_sets,
        "tipper_retention": authors.tipper_retention,
        "word_of_mouth": authors.word_of_mouth,
        "business_profiles": profiles.business_profiles,
        "delivery_load": delivery.delivery_load,
        "duplicate_listings": nearby.duplicate_listings,
        "location_clusters": models.location_clusters,
        "tip_topics": models.tip_topics,
        "open_status_model": models.open_status_model,
    }


def duckdb_sql() -> dict[str, str]:
    """DuckDB SQL over the delivered tables registered as views under their names."""
    return {
        "tipper_retention": authors_sql.TIPPER_RETENTION_SQL,
        "word_of_mouth": authors_sql.WORD_OF_MOUTH_SQL,
        "business_profiles": profiles_sql.BUSINESS_PROFILES_SQL,
        "delivery_load": delivery_sql.DELIVERY_LOAD_SQL,
        "similar_businesses": affinity_sql.SIMILAR_BUSINESSES_SQL,
        "catering_competition": nearby_sql.CATERING_COMPETITION_SQL,
        "business_activity_by_month": activity_sql.BUSINESS_ACTIVITY_BY_MONTH_SQL,
        "business_characteristic_terms": tips_sql.BUSINESS_CHARACTERISTIC_TERMS_SQL,
        "tips_after_visits": tips_sql.TIPS_AFTER_VISITS_SQL,
        "checkin_totals_by_level": checkins_sql.CHECKIN_TOTALS_BY_LEVEL_SQL,
        "category_sets": business_sql.CATEGORY_SETS_SQL,
        "average_stars_by_category": business_sql.AVERAGE_STARS_BY_CATEGORY_SQL,
        "business_attributes": business_sql.BUSINESS_ATTRIBUTES_SQL,
        "business_dedup": business_sql.BUSINESS_DEDUP_SQL,
        "business_density_grid": business_sql.BUSINESS_DENSITY_GRID_SQL,
        "business_hours": business_sql.BUSINESS_HOURS_SQL,
        "business_quality_report": business_sql.BUSINESS_QUALITY_REPORT_SQL,
        "business_review_share_in_city": business_sql.BUSINESS_REVIEW_SHARE_IN_CITY_SQL,
        "category_counts_by_city": business_sql.CATEGORY_COUNTS_BY_CITY_SQL,
        "category_counts": business_sql.CATEGORY_COUNTS_SQL,
        "catering_businesses": business_sql.CATERING_BUSINESSES_SQL,
        "chain_branches": business_sql.CHAIN_BRANCHES_SQL,
        "city_businesses": business_sql.CITY_BUSINESSES_SQL,
        "city_popular_high_rated": business_sql.CITY_POPULAR_HIGH_RATED_SQL,
        "city_popular": business_sql.CITY_POPULAR_SQL,
        "most_reviewed_per_city": business_sql.MOST_REVIEWED_PER_CITY_SQL,
        "open_late_restaurants": business_sql.OPEN_LATE_RESTAURANTS_SQL,
        "popular_categories": business_sql.POPULAR_CATEGORIES_SQL,
        "stars_distribution_by_city": business_sql.STARS_DISTRIBUTION_BY_CITY_SQL,
        "top_categories_per_state": business_sql.TOP_CATEGORIES_PER_STATE_SQL,
        "top_rated_restaurants": business_sql.TOP_RATED_RESTAURANTS_SQL,
        "top_reviewed_per_city": business_sql.TOP_REVIEWED_PER_CITY_SQL,
        "winners_in_state": business_sql.WINNERS_IN_STATE_SQL,
        "winner_states": business_sql.WINNER_STATES_SQL,
        "business_checkins": checkins_sql.BUSINESS_CHECKINS_SQL,
        "business_checkin_span": checkins_sql.BUSINESS_CHECKIN_SPAN_SQL,
        "checkins_by_city": checkins_sql.CHECKINS_BY_CITY_SQL,
        "checkins_by_hour": checkins_sql.CHECKINS_BY_HOUR_SQL,
        "checkins_by_month": checkins_sql.CHECKINS_BY_MONTH_SQL,
        "checkins_by_state": checkins_sql.CHECKINS_BY_STATE_SQL,
        "checkins_by_weekday_hour": checkins_sql.CHECKINS_BY_WEEKDAY_HOUR_SQL,
        "checkins_by_year_month": checkins_sql.CHECKINS_BY_YEAR_MONTH_SQL,
        "checkins_by_year": checkins_sql.CHECKINS_BY_YEAR_SQL,
        "checkins_per_business_year": checkins_sql.CHECKINS_PER_BUSINESS_YEAR_SQL,
        "checkin_count_consistency": checkins_sql.CHECKIN_COUNT_CONSISTENCY_SQL,
        "checkin_other_cities": checkins_sql.CHECKIN_OTHER_CITIES_SQL,
        "checkin_records": checkins_sql.CHECKIN_RECORDS_SQL,
        "checkin_records_stream": checkins_sql.CHECKIN_RECORDS_STREAM_SQL,
        "checkin_share_by_city": checkins_sql.CHECKIN_SHARE_BY_CITY_SQL,
        "checkin_share_by_state": checkins_sql.CHECKIN_SHARE_BY_STATE_SQL,
        "city_summary": checkins_sql.CITY_SUMMARY_SQL,
        "orphan_checkins": checkins_sql.ORPHAN_CHECKINS_SQL,
        "top_checkin_businesses": checkins_sql.TOP_CHECKIN_BUSINESSES_SQL,
        "late_tip_feed_rows": feed_sql.LATE_TIP_FEED_ROWS_SQL,
        "merge_tip_feed": feed_sql.MERGE_TIP_FEED_SQL,
        "parse_tip_feed": feed_sql.PARSE_TIP_FEED_SQL,
        "tip_feed_rejects": feed_sql.TIP_FEED_REJECTS_SQL,
        "tip_feed_stream_business_counts": feed_sql.TIP_FEED_STREAM_BUSINESS_COUNTS_SQL,
        "tip_feed_stream_daily_counts": feed_sql.TIP_FEED_STREAM_DAILY_COUNTS_SQL,
        "tip_feed_stream_ingest": feed_sql.TIP_FEED_STREAM_INGEST_SQL,
        "geojson_features": geo_sql.GEOJSON_FEATURES_SQL,
        "tip_feed_stream_rejects_by_reason": feed_sql.TIP_FEED_STREAM_REJECTS_BY_REASON_SQL,
        "tip_sessions": tips_sql.TIP_SESSIONS_SQL,
        "clean_tips": tips_sql.CLEAN_TIPS_SQL,
        "duplicate_tips": tips_sql.DUPLICATE_TIPS_SQL,
        "named_business_tips": tips_sql.NAMED_BUSINESS_TIPS_SQL,
        "orphan_tips": tips_sql.ORPHAN_TIPS_SQL,
        "tips_by_hour": tips_sql.TIPS_BY_HOUR_SQL,
        "tips_per_business_year": tips_sql.TIPS_PER_BUSINESS_YEAR_SQL,
        "tip_terms_by_city": tips_sql.TIP_TERMS_BY_CITY_SQL,
        "tip_terms_per_business": tips_sql.TIP_TERMS_PER_BUSINESS_SQL,
        "tip_term_frequencies": tips_sql.TIP_TERM_FREQUENCIES_SQL,
        "top_restaurant_tips": tips_sql.TOP_RESTAURANT_TIPS_SQL,
        "top_tippers_per_city": tips_sql.TOP_TIPPERS_PER_CITY_SQL,
        "user_tip_activity": tips_sql.USER_TIP_ACTIVITY_SQL,
        "elite_year_counts": users_sql.ELITE_YEAR_COUNTS_SQL,
        "friend_counts": users_sql.FRIEND_COUNTS_SQL,
        "friend_degree_distribution": users_sql.FRIEND_DEGREE_DISTRIBUTION_SQL,
        "reviewer_dedup": users_sql.REVIEWER_DEDUP_SQL,
        "top_users_by_compliments": users_sql.TOP_USERS_BY_COMPLIMENTS_SQL,
        "top_users_max_fans": users_sql.TOP_USERS_MAX_FANS_SQL,
        "top_users": users_sql.TOP_USERS_SQL,
        "users_by_signup_year": users_sql.USERS_BY_SIGNUP_YEAR_SQL,
    }
