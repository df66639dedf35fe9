import math

from pyspark.sql import functions as F

from loomkit.plans.predictions import movie_rating_predictions_job, predict_ratings


def test_predictions_beat_movie_means(spark, data_root):
    rows = movie_rating_predictions_job(spark, f"{data_root}/sf0.01").collect()
    error = math.sqrt(sum((r.rating - r.predicted_rating) ** 2 for r in rows) / len(rows))
    assert len(rows) > 1000 and error < 0.88  # the movies' means alone reach 0.926


def test_unseen_movies_and_users_get_the_average(spark):
    known = spark.createDataFrame([(1, 1, 2), (2, 1, 4)], "user_id long, movie_id long, rating int")
    wanted = spark.createDataFrame([(9, 9, 1)], known.schema)
    assert predict_ratings(known, wanted).first().predicted_rating == 3.0
    assert predict_ratings(known.where(F.lit(False)), wanted).first().predicted_rating == 3.0
