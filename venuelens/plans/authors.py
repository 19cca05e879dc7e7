"""Tip authors over time and among friends: who keeps writing, and what spreads by word of mouth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators.dedup import distinct_users
from venuelens.plans.activity import month_of
from venuelens.plans.users import friend_links
from venuelens.sources.tables import load


def retention(tip: DataFrame) -> DataFrame:
    """For each month of first tips, how many of its authors wrote in each month since.

    Tips without an author or a real date are left out.  An author is reduced to the
    set of months with a tip, so one who writes very much takes no more room than others.
    """
    months = (tip.select("user_id", month_of(F.col("date")).alias("month")).where("user_id is not null and month is not null")
              .groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
              .select("cohort", F.explode("months").alias("month")))
    later = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")).cast("int")
    counts = months.groupBy("cohort", later.alias("months_later")).agg(F.count(F.lit(1)).alias("users"))
    everyone = counts.where("months_later = 0").select("cohort", F.col("users").alias("_all"))
    return (counts.join(everyone, "cohort")
            .select("cohort", "months_later", "users", (F.col("users") / F.col("_all")).alias("share")))


def tipper_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month of first tips, how many of its authors still write in each later month."""
    return retention(load(spark, data_dir, "tip"))


def led_by_friends(tip: DataFrame, links: DataFrame) -> DataFrame:
    """For each business, its tip authors and how many of them came after a friend.

    ``links`` has the friendships as ``src`` and ``dst``, in either direction.  Each
    friendship is followed once, from the friend who tipped fewer businesses: these are
    looked up among the other's.  So friends of a user who tips everything stay cheap.
    """
    firsts = (tip.where("user_id is not null and date is not null").groupBy("business_id", "user_id")
              .agg(F.min("date").alias("first")))
    tipped = firsts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    friends = (links.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
               .join(tipped.select(F.col("user_id").alias("a"), F.col("n").alias("n_a")), "a")
               .join(tipped.select(F.col("user_id").alias("b"), F.col("n").alias("n_b")), "b"))
    a_is_fewer = F.col("n_a") <= F.col("n_b")
    friends = friends.select(F.when(a_is_fewer, F.col("a")).otherwise(F.col("b")).alias("user_id"),
                             F.when(a_is_fewer, F.col("b")).otherwise(F.col("a")).alias("friend"))
    theirs = firsts.select("business_id", F.col("user_id").alias("friend"), F.col("first").alias("friend_first"))
    led = (firsts.join(friends, "user_id").join(theirs, ["business_id", "friend"]).where("first <> friend_first")
           .select("business_id", F.when(F.col("first") > F.col("friend_first"), F.col("user_id")).otherwise(F.col("friend")).alias("user_id"))
           .distinct().groupBy("business_id").agg(F.count(F.lit(1)).alias("led")))
    return (firsts.groupBy("business_id").agg(F.count(F.lit(1)).alias("tippers")).join(led, "business_id", "left")
            .select("business_id", "tippers", F.coalesce("led", F.lit(0)).alias("led"))
            .withColumn("share", F.col("led") / F.col("tippers")))


def word_of_mouth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, how many of its tip authors wrote only after a friend had."""
    users = distinct_users(load(spark, data_dir, "reviewer"), "friends")
    return led_by_friends(load(spark, data_dir, "tip"), friend_links(users))
