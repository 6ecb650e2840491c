"""Personal movie recommendations from a graph of similar movies.

The bias model of :mod:`feedlines.operators.model` expects the same order of movies from every user.
What it leaves over is taste: how much more or less than expected a user liked a movie. Two movies are
similar where the users of both have much the same left over for them.

Only well-known movies take part in the graph, those that a share of all users rated. There are at most
as many of them as users rate movies on average, divided by that share. This bounds the pairs that even
the most active user adds, and the number doesn't grow with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlines.functions.ordering import top_rows
from feedlines.operators.model import BiasModel, best_of_others, fit_saved_order, held_out, on_scale
from feedlines.session import join_path

DAMPING = 0.5  # pulls a forecast from few or hardly similar movies towards the common order


def leftovers(train: DataFrame, model: BiasModel) -> DataFrame:
    """How much more than expected each user liked each movie: user_id, movie_id, extra.

    Several ratings of one movie by one user count as their mean. They are together already once the
    users' biases are joined, so the means need no shuffle of their own.
    """
    expected = model.global_mean + F.col("user_bias") + F.col("movie_bias")
    means = train.join(model.user_bias.hint("shuffle_hash"), "user_id").groupBy(
        "user_id", "movie_id", "user_bias").agg(F.avg("rating").alias("rating"))
    return means.join(model.movie_bias.hint("shuffle_hash"), "movie_id").select(
        "user_id", "movie_id", (F.col("rating") - expected).alias("extra"))


def similar_movies(extras: DataFrame, percent: float = 1, neighbours: int = 20,
                   certainty: float = 4.5) -> DataFrame:
    """Each well-known movie's most similar ones: movie_id, like_id, likeness (0 to 1).

    ``extras`` are rows of :func:`leftovers`. A movie is well known when ``percent`` of all users rated
    it. Likeness is the correlation of what the users of both movies have left over. It counts from
    ``certainty`` standard errors above 0, so that chance makes no links. A movie keeps at most
    ``neighbours`` links, the likest first.
    """
    n_users = extras.agg(F.count_distinct("user_id")).scalar()
    well_known = extras.groupBy("movie_id").agg(F.count("*").alias("n")).where(
        100 * F.col("n") >= percent * n_users)
    extras = extras.join(well_known.select("movie_id"), "movie_id")
    one = extras.select("user_id", F.col("movie_id").alias("a"), F.col("extra").alias("x"))
    other = extras.select("user_id", F.col("movie_id").alias("b"), F.col("extra").alias("y"))
    likeness = F.try_divide(F.sum(F.col("x") * F.col("y")),
                            F.sqrt(F.sum(F.col("x") ** 2) * F.sum(F.col("y") ** 2)))
    pairs = one.join(other, "user_id").where("a < b").groupBy("a", "b").agg(
        likeness.alias("likeness"), F.count("*").alias("n")).where(
        F.col("likeness") * F.sqrt("n") >= certainty)
    ends = F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("like_id")),
                   F.struct(F.col("b").alias("movie_id"), F.col("a").alias("like_id")))
    links = pairs.select(F.explode(ends).alias("end"), "likeness").select("end.*", "likeness")
    return top_rows(links, [F.desc("likeness"), F.col("like_id").asc()], neighbours,
                    partition_by=["movie_id"]).select("movie_id", "like_id", "likeness")


def forecast_taste(extras: DataFrame, similar: DataFrame) -> DataFrame:
    """What each user will have left over for movies like those they rated: user_id, movie_id, extra."""
    liked = extras.withColumnRenamed("movie_id", "like_id").join(similar, "like_id")
    return liked.groupBy("user_id", "movie_id").agg(
        (F.sum(F.col("likeness") * F.col("extra")) / (F.sum("likeness") + DAMPING)).alias("extra"))


def recommend_by_taste(records: DataFrame, model_dir: str, k: int = 10,
                       movie_reg: float = 30.0, percent: float = 1) -> DataFrame:
    """The ``k`` movies that each user has not rated and will like best: user_id, rank, movie_id, score.

    Learns from the records that are not held out. The bias model and the graph (``similar``) are saved
    under ``model_dir``. Movies that the graph can't judge for a user keep their place in the common
    order, which is all that is left where tastes don't differ. Equal scores keep it too.
    """
    spark = records.sparkSession
    train = on_scale(records).filter(~held_out())
    train, model, ranked = fit_saved_order(train, model_dir, movie_reg)

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(join_path(model_dir, name))
        return spark.read.parquet(join_path(model_dir, name))

    extras = saved(leftovers(train, model), "extras")
    similar = saved(similar_movies(extras, percent), "similar")
    judged = forecast_taste(extras, similar).select("user_id", "movie_id", F.col("extra").alias("taste"))
    rated = extras.select("user_id", "movie_id", F.lit(True).alias("rated"))
    known = saved(rated.join(judged, ["user_id", "movie_id"], "full"), "known")

    by_taste = known.where("rated IS NULL").join(ranked, "movie_id").select(
        "user_id", "movie_id", "place", (F.col("points") / 1000 + F.col("taste")).alias("worth"))
    by_order = best_of_others(known.select("user_id", "movie_id"), ranked, k).select(
        "user_id", "movie_id", "place", (F.col("points") / 1000).alias("worth"))
    best = top_rows(by_taste.union(by_order), [F.desc("worth"), F.col("place").asc()], k,
                    partition_by=["user_id"])
    return best.join(model.user_bias, "user_id").select(
        "user_id", F.col("rank").cast("int"), "movie_id",
        (model.global_mean + F.col("user_bias") + F.col("worth")).alias("score"))
