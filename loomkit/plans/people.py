"""Summaries of the ``people`` table: friends by age and age filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.numeric import mean_half_up
from loomkit.sources.tables import read_table

TEEN_MIN_AGE = 13
TEEN_MAX_AGE = 19
YOUNG_AGE_LIMIT = 21


def load_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people").select(
        "person_id", "name", "age", "num_friends"
    )


def friends_by_age(people: DataFrame) -> DataFrame:
    """Unrounded mean friend count per age, over rows with both values."""
    return (
        people.where(F.col("age").isNotNull() & F.col("num_friends").isNotNull())
        .groupBy("age")
        .agg(F.avg("num_friends").alias("friends_avg"))
    )


def people_age_profile(people: DataFrame) -> DataFrame:
    """Per age: people, and their mean friend count rounded half up to two
    places, in age order."""
    return (
        people.where(F.col("age").isNotNull())
        .groupBy("age")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("num_friends").alias("_total"),
            F.count("num_friends").alias("_n"),
        )
        .select("age", "count", mean_half_up(F.col("_total"), F.col("_n"), 2).alias("friends_avg"))
        .orderBy("age")
    )


def teenagers_sql(people: DataFrame, view: str = "people") -> DataFrame:
    """Everyone aged 13 to 19, selected by SQL over ``people`` registered as
    the temporary view ``view``."""
    people.createOrReplaceTempView(view)
    return people.sparkSession.sql(
        f"SELECT person_id, name, age, num_friends FROM {view} "
        "WHERE age BETWEEN :lo AND :hi",
        args={"lo": TEEN_MIN_AGE, "hi": TEEN_MAX_AGE},
    )


def people_count_by_age(people: DataFrame) -> DataFrame:
    """People per age, null age included, in age order."""
    return people.groupBy("age").count().orderBy(F.asc_nulls_first("age"))


def people_under(people: DataFrame, limit: int = YOUNG_AGE_LIMIT) -> DataFrame:
    """Names and ages of everyone younger than ``limit``, with their age ten
    years on."""
    return people.where(F.col("age") < limit).select(
        "person_id", "name", "age", (F.col("age") + 10).alias("age_in_ten_years")
    )


def friends_by_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``age, friends_avg``: unrounded mean friend count."""
    return friends_by_age(load_people(spark, tables_dir))


def people_age_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``age, count, friends_avg``: people per age and their mean rounded half up to cents."""
    return people_age_profile(load_people(spark, tables_dir))


def teenagers_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone aged 13 to 19, through SQL over a temporary view."""
    return teenagers_sql(load_people(spark, tables_dir))


def people_count_by_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``age, count``, null age included."""
    return people_count_by_age(load_people(spark, tables_dir))


def people_under_21_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``person_id, name, age, age_in_ten_years``."""
    return people_under(load_people(spark, tables_dir), YOUNG_AGE_LIMIT)


# DuckDB statements of the same results, over views named after the tables.

FRIENDS_BY_AGE_SQL = """
SELECT age, avg(num_friends) AS friends_avg FROM people
WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age
"""

PEOPLE_AGE_PROFILE_SQL = """
WITH g AS (
  SELECT age, count(*) AS count, sum(num_friends) AS t, count(num_friends) AS n
  FROM people WHERE age IS NOT NULL GROUP BY age)
SELECT age, count,
       CASE WHEN n = 0 THEN NULL
            ELSE sign(t) * ((abs(t) * 200 + n) // (2 * n)) / 100.0 END::DOUBLE AS friends_avg
FROM g
"""

TEENAGERS_SQL_SQL = """
SELECT person_id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19
"""

PEOPLE_COUNT_BY_AGE_SQL = """
SELECT age, count(*) AS count FROM people GROUP BY age
"""

PEOPLE_UNDER_21_SQL = """
SELECT person_id, name, age, age + 10 AS age_in_ten_years FROM people WHERE age < 21
"""
