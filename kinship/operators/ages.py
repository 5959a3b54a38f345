"""Ages from birth dates, and friends' ages per user.

The profile side is pruned to (user_id, age) before any join, so the
shuffle that brings friends' ages to list owners moves two small columns.
Popular friend ids make that join skewed; ``skew.lookup_join`` deals each
id's rows over several tasks, so none receives a celebrity's whole audience.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.functions.dates import age_on, birth_date_is_valid, lenient_birth_date
from kinship.operators.lists import friend_positions
from kinship.operators.skew import lookup_join


def user_ages(profiles: DataFrame, as_of: Column) -> DataFrame:
    """user_id, birth_date, age, valid for every current profile."""
    born = profiles.select("user_id", lenient_birth_date("birth_raw").alias("birth_date"),
                           birth_date_is_valid("birth_raw").alias("valid"))
    return born.select("user_id", "birth_date", age_on("birth_date", as_of).alias("age"), "valid")


def friend_age_contributions(lists: DataFrame, ages: DataFrame) -> DataFrame:
    """One row per list element that has a profile: user_id, pos, friend_id, age, valid.

    Repeated elements contribute repeatedly; the user's own id counts.
    """
    elems = friend_positions(lists)
    prof = ages.select(F.col("user_id").alias("friend_id"), "age", "valid", "birth_date")
    return lookup_join(elems, prof, "friend_id")


def average_friend_age(contributions: DataFrame) -> DataFrame:
    """user_id, n_counted, avg_age over the contributions of each user."""
    return contributions.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_counted"),
        F.avg("age").alias("avg_age"))


def average_age_by(profiles_with_age: DataFrame, key: str) -> DataFrame:
    """key, n_users, score: mean age per non-null value of ``key``."""
    return (profiles_with_age.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("n_users"), F.avg("age").alias("score")))
