"""Movie scores that don't depend on how generous a movie's audience is."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlines.operators.model import on_scale
from feedlines.session import join_path


def fair_movie_scores(records: DataFrame, work: str, pull: float = 5.0, precision: float = 1e-5) -> DataFrame:
    """Every movie's score once its users' leanings are taken off: movie_id, n_ratings, score.

    Each rating is explained as the movie's score plus the user's leaning. The squares of what remains
    are made as small as possible together with ``pull`` times the squares of leanings and of the
    scores' distances from the mean rating, which holds back ids with few ratings.

    The leanings follow from the scores, so only scores are searched, by conjugate gradients. A step
    sends each movie's number to its users and back. The counts of ratings by user and movie are stored
    twice in the new folder ``work``, dealt out by user and by movie. So they stay where they are, and a
    step moves only the numbers, added up in each task.

    If all scores rose by 1, what is left to solve for a movie would change by ``firm``. Since movies only
    hold each other back, no score is further off than the largest share of ``left`` in ``firm``, however
    many movies there are. The search stops once that is ``precision``.
    """
    spark = records.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = uuid.uuid4().hex

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(join_path(work, name))
        return spark.read.schema(frame.schema).parquet(join_path(work, name))

    def dealt(frame: DataFrame, key: str) -> DataFrame:
        frame.write.bucketBy(tasks, key).option("path", join_path(work, key)).saveAsTable(f"{key}_{run}")
        return spark.table(f"{key}_{run}")

    by_user = dealt(on_scale(records).repartition(tasks, "user_id").groupBy("user_id", "movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")), "user_id")
    by_movie = dealt(by_user.select("user_id", "movie_id", "n").repartition(tasks, "movie_id"), "movie_id")
    mean = by_user.agg(F.coalesce(F.sum("total") / F.sum("n"), F.lit(0.0))).first()[0]

    above = F.col("total") - F.col("n") * mean
    held = F.sum("n") + pull
    leanings = by_user.groupBy("user_id").agg((F.sum(above) / held).alias("leaning"), (pull / held).alias("slack"))
    # What is left to solve where every score is the mean, and the first direction to search.
    movies = by_user.join(leanings.hint("shuffle_hash"), "user_id").groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"), F.sum(above - F.col("n") * F.col("leaning")).alias("left"),
        (F.sum(F.col("n") * F.col("slack")) + pull).alias("firm"))
    weight = F.col("n_ratings") + pull
    movies = stored(movies.select("*", F.lit(0.0).alias("moved"), (F.col("left") / weight).alias("way")), "start")

    def remaining(frame: DataFrame) -> tuple[float, float]:
        return frame.agg(F.coalesce(F.max(F.abs("left") / F.col("firm")), F.lit(0.0)),
                         F.coalesce(F.sum(F.col("left") ** 2 / weight), F.lit(0.0))).first()

    off, weighted = remaining(movies)
    step = 0
    while off > precision:
        ways = movies.select("movie_id", "way").hint("shuffle_hash")
        sent = by_movie.join(ways, "movie_id").groupBy("user_id").agg(
            (F.sum(F.col("n") * F.col("way")) / held).alias("sent"))
        returned = by_user.join(sent.hint("shuffle_hash"), "user_id").groupBy("movie_id").agg(
            F.sum(F.col("n") * F.col("sent")).alias("returned"))
        tried = stored(movies.join(returned, "movie_id").withColumn(
            "bend", weight * F.col("way") - F.col("returned")).drop("returned"), f"step={step}")
        far = weighted / tried.agg(F.sum(F.col("way") * F.col("bend"))).first()[0]
        movies = tried.withColumns({"moved": F.col("moved") + far * F.col("way"),
                                    "left": F.col("left") - far * F.col("bend")}).drop("bend")
        before = weighted
        off, weighted = remaining(movies)
        movies = movies.withColumn("way", F.col("left") / weight + weighted / before * F.col("way"))
        step += 1
    for key in ("user_id", "movie_id"):
        spark.sql(f"DROP TABLE {key}_{run}")  # forgets the name; the files stay in ``work``
    return movies.select("movie_id", "n_ratings", (mean + F.col("moved")).alias("score"))
