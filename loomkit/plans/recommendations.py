"""Movies to suggest to each user, from the neighbours of those they rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators.ranking import top_k_per_group
from loomkit.plans.movies import load_movies, load_ratings
from loomkit.plans.similarity import SIMILAR_MOVIES_ALL_SQL, TOP_K, similar_movies_all


def movie_recommendations(ratings: DataFrame, neighbours: DataFrame, movies: DataFrame, k: int = TOP_K) -> DataFrame:
    """For every user the ``k`` best movies that they have no row for, as
    ``(user_id, rank, movie_id, title, predicted_rating, support)``.

    ``neighbours`` holds ``(movie_id, similar_id, score)``, a few rows a movie.
    The predicted rating is the mean of the user's ratings of the movies that
    lead to the candidate, weighted by score; support is their number, repeated
    ratings included.  Ties go to the higher support, then the smaller id."""
    rated = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.count(F.lit(1)).alias("times"), F.sum("rating").alias("total"))
    )
    candidates = (
        rated.join(neighbours.select("movie_id", "similar_id", "score"), "movie_id")
        .groupBy("user_id", F.col("similar_id").alias("movie_id"))
        .agg(
            F.round(F.sum(F.col("score") * F.col("total")) / F.sum(F.col("score") * F.col("times")), 4).alias(
                "predicted_rating"
            ),
            F.sum("times").alias("support"),
        )
        .join(ratings.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    )
    order = [F.desc("predicted_rating"), F.desc("support"), F.asc("movie_id")]
    return (
        top_k_per_group(candidates, ["user_id"], order, k)
        .join(movies.select("movie_id", "title"), "movie_id", "left")
        .select("user_id", F.col("rank").cast("int"), "movie_id", "title", "predicted_rating", "support")
    )


def movie_recommendations_job(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Returns ``user_id, rank, movie_id, title, predicted_rating, support``: 10 unrated movies for every user."""
    ratings = load_ratings(spark, tables_dir)
    return movie_recommendations(ratings, similar_movies_all(ratings), load_movies(spark, tables_dir), k)


# DuckDB statement of the same result, over views named after the tables.

MOVIE_RECOMMENDATIONS_SQL = f"""
WITH neighbours AS ({SIMILAR_MOVIES_ALL_SQL}),
scored AS (
  SELECT r.user_id, n.similar_id AS movie_id,
         round(sum(n.score * r.rating) / sum(n.score), 4) AS predicted_rating, count(*) AS support
  FROM movie_ratings r JOIN neighbours n ON n.movie_id = r.movie_id
  WHERE r.rating IS NOT NULL
  GROUP BY r.user_id, n.similar_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (
           PARTITION BY user_id ORDER BY predicted_rating DESC, support DESC, movie_id) AS INTEGER) AS rank
  FROM scored s
  WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = s.user_id AND r.movie_id = s.movie_id))
SELECT user_id, rank, ranked.movie_id, title, predicted_rating, support
FROM ranked LEFT JOIN movies ON movies.movie_id = ranked.movie_id
WHERE rank <= 10
"""
