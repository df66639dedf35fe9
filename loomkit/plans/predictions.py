"""Rating predictions, tested on the ratings that each user gave last.

The model is made of averages: how far a movie's ratings lie from the overall
mean, and how far a user's ratings lie from what their movies get.  Averages of
few ratings are drawn towards zero.  Both tables come from one aggregation each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.session import shared_work_dir
from loomkit.sources.tables import read_table

# Ratings at the mean that every movie and user is taken to have besides its own.
PRIOR_RATINGS = 3


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """A user's last word on each movie: of ratings from 1 to 5 the one given
    last, the higher one of several given at once."""
    last = F.max(F.struct("rated_at", "rating")).alias("last")
    valid = ratings.where(F.col("rating").between(1, 5))
    return valid.groupBy("user_id", "movie_id").agg(last).select("user_id", "movie_id", "last.*")


def split_by_time(ratings: DataFrame, one_in: int = 5) -> DataFrame:
    """Adds ``held_out``: true for the latest of every ``one_in`` ratings of a user.
    A user has at most one row per movie here, which bounds the windows."""
    user = Window.partitionBy("user_id")
    latest_first = user.orderBy(F.desc("rated_at"), F.desc("movie_id"))
    held = F.row_number().over(latest_first) <= F.floor(F.count(F.lit(1)).over(user) / one_in)
    return ratings.withColumn("held_out", held)


def _mean_offset(rows: DataFrame, key: str, offset, name: str) -> DataFrame:
    return rows.groupBy(key).agg((F.sum(offset) / (F.count(F.lit(1)) + PRIOR_RATINGS)).alias(name))


def predict_ratings(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with ``predicted_rating``, learned from the ratings in
    ``known``.  An unseen movie or user counts as an average one; with nothing
    known every prediction is 3, the middle of the scale."""
    mean = known.agg(F.avg("rating")).first()[0]
    mean = 3.0 if mean is None else mean
    movies = _mean_offset(known, "movie_id", F.col("rating") - mean, "movie_offset")
    left_over = F.col("rating") - mean - F.col("movie_offset")
    users = _mean_offset(known.join(movies, "movie_id"), "user_id", left_over, "user_offset")
    guess = mean + F.coalesce("movie_offset", F.lit(0.0)) + F.coalesce("user_offset", F.lit(0.0))
    joined = wanted.join(movies, "movie_id", "left").join(users, "user_id", "left")
    return joined.select(*wanted.columns, F.greatest(F.lit(1.0), F.least(F.lit(5.0), guess)).alias("predicted_rating"))


def movie_rating_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``user_id, movie_id, rating, predicted_rating`` for the latest
    fifth of every user's ratings, predicted from all the others."""
    shared_work_dir(spark)
    split = split_by_time(latest_ratings(read_table(spark, tables_dir, "movie_ratings"))).checkpoint()
    wanted = split.where("held_out").select("user_id", "movie_id", "rating")
    return predict_ratings(split.where("NOT held_out"), wanted)


MOVIE_RATING_PREDICTIONS_SQL = f"""
WITH k AS (
  SELECT user_id, movie_id, rating, rated_at FROM movie_ratings WHERE rating BETWEEN 1 AND 5
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1),
s AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC)
              <= count(*) OVER (PARTITION BY user_id) // 5 AS held_out
  FROM k),
l AS (SELECT *, avg(rating) OVER () AS mean FROM s WHERE NOT held_out),
m AS (SELECT movie_id, sum(rating - mean) / (count(*) + {PRIOR_RATINGS}) AS b FROM l GROUP BY movie_id),
u AS (SELECT user_id, sum(rating - mean - b) / (count(*) + {PRIOR_RATINGS}) AS c FROM l JOIN m USING (movie_id) GROUP BY user_id)
SELECT user_id, movie_id, rating,
       greatest(1.0, least(5.0, (SELECT max(mean) FROM l) + coalesce(b, 0) + coalesce(c, 0))) AS predicted_rating
FROM s LEFT JOIN m USING (movie_id) LEFT JOIN u USING (user_id) WHERE held_out
"""
