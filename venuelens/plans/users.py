"""User queries: top reviewers, compliment and elite statistics, sign-up
cohorts and the friend graph (counts, degrees, components, influence).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.checkins import whole_number
from venuelens.operators import graph
from venuelens.operators.dedup import distinct_users
from venuelens.operators.ranking import top_k_distinct
from venuelens.sources.schemas import COMPLIMENT_KINDS
from venuelens.sources.tables import load

TOP_USER_COLUMNS = ["user_id", "name", "review_count", "fans", "compliment_funny",
                    "compliment_hot", "compliment_cute"]
FRIEND_SEPARATOR = ", "
NO_FRIENDS = "None"


def _users(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return distinct_users(load(spark, data_dir, "reviewer"), *columns)


def top_reviewers(reviewer: DataFrame, k: int = 10) -> DataFrame:
    """The k users with most reviews, ties by user id."""
    return top_k_distinct(reviewer.select(*TOP_USER_COLUMNS),
                          [F.col("review_count").desc(), F.col("user_id").asc()], k)


def top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with most reviews, with fans and three compliment counts."""
    return top_reviewers(load(spark, data_dir, "reviewer"), k)


def top_users_max_fans(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The largest fan count among the top reviewers (one row, null when none)."""
    return top_users(spark, data_dir, k).agg(F.max("fans").alias("max_fans"))


def reviewer_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered user rows, one per user id."""
    return _users(spark, data_dir)


def top_users_by_compliments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with most compliments of all kinds."""
    users = load(spark, data_dir, "reviewer")
    total = sum((F.coalesce(F.col(f"compliment_{kind}"), F.lit(0)) for kind in COMPLIMENT_KINDS),
                F.lit(0).cast("long"))
    scored = users.select("user_id", "name", total.alias("compliments"))
    return top_k_distinct(scored, [F.col("compliments").desc(), F.col("user_id").asc()], k)


def elite_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users listing each elite year."""
    users = _users(spark, data_dir, "elite")
    years = users.select("user_id", F.explode(F.array_distinct(
        F.filter(F.split("elite", ","), lambda y: y != ""))).alias("year"))
    return years.groupBy("year").agg(F.count(F.lit(1)).alias("users"))


def users_by_signup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who joined in each year and their mean review count."""
    users = _users(spark, data_dir, "member_since", "review_count")
    typed = users.select(whole_number(F.substring("member_since", 1, 4)).alias("year"),
                         "review_count")
    return typed.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("users"), F.avg("review_count").alias("avg_review_count"))


# --- friend graph -------------------------------------------------------------------------

def listed_friends(users: DataFrame) -> DataFrame:
    """(user_id, friend) for each distinct friend id a user lists, self excluded."""
    pieces = F.when(F.col("friends") == NO_FRIENDS, F.array().cast("array<string>")).otherwise(
        F.split("friends", FRIEND_SEPARATOR))
    listed = users.select("user_id", F.explode(F.array_distinct(pieces)).alias("friend"))
    return listed.where((F.col("friend") != "") & (F.col("friend") != F.col("user_id")))


def friend_links(users: DataFrame) -> DataFrame:
    """Directed links (src, dst) from a user to each listed friend who is a known user."""
    listed = listed_friends(users)
    known = users.select(F.col("user_id").alias("friend"))
    return listed.join(known, on="friend", how="left_semi").select(
        F.col("user_id").alias("src"), F.col("friend").alias("dst"))


def friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friends listed per user and how many of them are known users."""
    users = _users(spark, data_dir, "friends")
    listed = listed_friends(users).groupBy("user_id").agg(F.count(F.lit(1)).alias("friends"))
    known = friend_links(users).groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).alias("known_friends"))
    everyone = users.select("user_id")
    joined = everyone.join(listed, on="user_id", how="left").join(known, on="user_id", how="left")
    return joined.select("user_id", F.coalesce("friends", F.lit(0)).alias("friends"),
                         F.coalesce("known_friends", F.lit(0)).alias("known_friends"))


def friend_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users list each number of friends."""
    counts = friend_counts(spark, data_dir)
    return counts.groupBy("friends").agg(F.count(F.lit(1)).alias("users"))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's connected circle of friends, named by its smallest user id."""
    users = _users(spark, data_dir, "friends")
    vertices = users.select(F.col("user_id").alias("id"))
    components = graph.connected_components(vertices, friend_links(users))
    return components.select(F.col("id").alias("user_id"), F.col("component"))


def friend_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary score of a random walk over friend links (damping 0.85)."""
    users = _users(spark, data_dir, "friends")
    vertices = users.select(F.col("user_id").alias("id"))
    ranks = graph.pagerank(vertices, friend_links(users))
    return ranks.select(F.col("id").alias("user_id"), F.col("score"))
