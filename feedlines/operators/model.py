"""Rating prediction from users' and movies' rating tendencies (a regularised bias model).

A rating is predicted as ``mean + movie_bias + user_bias``, clipped to the 1-5 scale. The
biases are fitted by alternating least squares on the residuals: each half-step is one
``groupBy`` over the training records joined with the other side's biases, so the work is
distributed by user and by movie; a heavy user or a popular movie is handled by partial
aggregation and adaptive skew joins. The training set is written once and each iteration's
bias tables are written to the model folder and read back, which keeps the lineage one
iteration long.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlines.session import join_path

LOW, HIGH = 1, 5  # the rating scale the model learns and predicts


@dataclass
class BiasModel:
    """A fitted model: the global mean and the per-user and per-movie bias tables."""

    global_mean: float
    user_bias: DataFrame  # user_id, user_bias
    movie_bias: DataFrame  # movie_id, movie_bias

    def save(self, path: str) -> None:
        spark = self.user_bias.sparkSession
        spark.createDataFrame([(self.global_mean,)], "global_mean double").write.mode(
            "overwrite").parquet(join_path(path, "global"))
        self.user_bias.write.mode("overwrite").parquet(join_path(path, "users"))
        self.movie_bias.write.mode("overwrite").parquet(join_path(path, "movies"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BiasModel":
        mean = spark.read.parquet(join_path(path, "global")).first()["global_mean"]
        return BiasModel(mean, spark.read.parquet(join_path(path, "users")),
                         spark.read.parquet(join_path(path, "movies")))

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``prediction`` to records with user_id and movie_id (unknown ids get bias 0)."""
        raw = (F.lit(self.global_mean) + F.coalesce("user_bias", F.lit(0.0))
               + F.coalesce("movie_bias", F.lit(0.0)))
        return (records.join(self.user_bias, "user_id", "left")
                .join(self.movie_bias, "movie_id", "left")
                .withColumn("prediction", F.least(F.greatest(raw, F.lit(float(LOW))),
                                                  F.lit(float(HIGH))))
                .drop("user_bias", "movie_bias"))


def on_scale(records: DataFrame) -> DataFrame:
    """Records whose rating lies on the 1-5 scale."""
    return records.filter(F.col("rating").between(LOW, HIGH))


def fit_bias_model(train: DataFrame, work: str, iterations: int = 4,
                   movie_reg: float = 3.0, user_reg: float = 3.0) -> BiasModel:
    """Fit the bias model on ``train`` (user_id, movie_id, rating).

    ``movie_reg`` and ``user_reg`` shrink the biases of ids with few ratings towards 0. Without
    any training record, the mean is the middle of the scale.
    """
    spark = train.sparkSession
    # The training set is written once as a compact table: every half-step then reads three
    # columns instead of parsing the feed again, and its lineage starts at this table. Joins
    # with the bias tables still shuffle by their key, so adaptive execution can split a
    # very active user or a very popular movie. Biases are one small row per id, so they are
    # hashed and the training set needs no sort.
    train_path = join_path(work, "train")
    train.select("user_id", "movie_id", F.col("rating").cast("double")).write.mode(
        "overwrite").parquet(train_path)
    train = spark.read.parquet(train_path)
    mean = train.agg(F.coalesce(F.avg("rating"), F.lit((LOW + HIGH) / 2))).first()[0]
    users = spark.createDataFrame([], "user_id string, user_bias double")
    movies = None
    for step in range(iterations):
        resid = train.join(users.hint("shuffle_hash"), "user_id", "left").select(
            "movie_id", (F.col("rating") - mean - F.coalesce("user_bias", F.lit(0.0))).alias("r"))
        movies = resid.groupBy("movie_id").agg(
            (F.sum("r") / (F.count("*") + movie_reg)).alias("movie_bias"))
        movies_path = join_path(work, f"iteration={step}", "movies")
        movies.write.mode("overwrite").parquet(movies_path)
        movies = spark.read.parquet(movies_path)
        resid = train.join(movies.hint("shuffle_hash"), "movie_id", "left").select(
            "user_id", (F.col("rating") - mean - F.coalesce("movie_bias", F.lit(0.0))).alias("r"))
        users = resid.groupBy("user_id").agg(
            (F.sum("r") / (F.count("*") + user_reg)).alias("user_bias"))
        users_path = join_path(work, f"iteration={step}", "users")
        users.write.mode("overwrite").parquet(users_path)
        users = spark.read.parquet(users_path)
    return BiasModel(float(mean), users, movies)


def held_out(seq_col: str = "seq", every: int = 10):
    """Rows held out for evaluation: those whose seq is divisible by ``every``."""
    return F.pmod(F.col(seq_col), F.lit(every)) == 0


def train_and_predict(records: DataFrame, model_dir: str) -> DataFrame:
    """Hold out records by seq, fit on the rest, save the model under ``model_dir`` and
    predict the held-out records: seq, user_id, movie_id, rating, prediction."""
    scaled = on_scale(records)
    model = fit_bias_model(scaled.filter(~held_out()), join_path(model_dir, "fit"))
    model.save(join_path(model_dir, "model"))
    saved = BiasModel.load(records.sparkSession, join_path(model_dir, "model"))
    return saved.predict(scaled.filter(held_out())).select(
        "seq", "user_id", "movie_id", "rating", "prediction")


def rank_movies(movies: DataFrame) -> DataFrame:
    """Movies numbered from the best: movie_id, points (thousandths of bias) and place.

    Movies are counted by points and a slice of their hashed ids first, so that no task sorts all
    of them.
    """
    key = F.xxhash64("movie_id")
    movies = movies.select("movie_id", F.round(1000 * F.col("movie_bias")).cast("int").alias("points"),
                           key.alias("_key"), F.shiftright(key, 58).alias("_slice"))
    before = Window.orderBy(F.desc("points"), "_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = movies.groupBy("points", "_slice").agg(F.count("*").alias("n")).select(
        "points", "_slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("points", "_slice").orderBy("_key", "movie_id"))
    return movies.join(slices, ["points", "_slice"]).select(
        "movie_id", "points", (F.col("before") + within).alias("place"))


def best_of_others(known: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best movies outside ``known`` (user_id, movie_id; no pair twice), best first:
    user_id, pos (from 0), movie_id, points, place.

    Movies have one order for all users. So a user's n-th other movie stands n places after the
    start, plus one for each known movie with fewer than n others before it. No user meets every
    movie.
    """
    known = known.join(ranked.hint("shuffle_hash"), "movie_id")
    others = F.col("place") - F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    places = known.select("user_id", others.alias("others")).groupBy("user_id").agg(
        F.array(*(n + F.count_if(F.col("others") < n) for n in range(1, k + 1))).alias("places"))
    return places.select("user_id", F.posexplode("places").alias("pos", "place")).join(
        ranked, "place").select("user_id", "pos", "movie_id", "points", "place")


def fit_saved_order(train: DataFrame, model_dir: str,
                    movie_reg: float) -> tuple[DataFrame, BiasModel, DataFrame]:
    """The training set (user_id, movie_id, rating), the model fitted on it and its movies in order, all
    saved under ``model_dir``."""
    spark = train.sparkSession
    fit_bias_model(train, join_path(model_dir, "fit"), movie_reg=movie_reg).save(
        join_path(model_dir, "model"))
    model = BiasModel.load(spark, join_path(model_dir, "model"))
    ranked_path = join_path(model_dir, "ranked")
    rank_movies(model.movie_bias).write.mode("overwrite").parquet(ranked_path)
    return spark.read.parquet(join_path(model_dir, "fit", "train")), model, spark.read.parquet(ranked_path)


def recommend_movies(records: DataFrame, model_dir: str, k: int = 10,
                     movie_reg: float = 30.0) -> DataFrame:
    """The ``k`` best movies that each user has not rated: user_id, rank, movie_id, score.

    Learns from the records that are not held out and saves the model under ``model_dir``. The high
    ``movie_reg`` favours movies that many users liked.
    """
    train = on_scale(records).filter(~held_out())
    train, model, ranked = fit_saved_order(train, model_dir, movie_reg)
    chosen = best_of_others(train.select("user_id", "movie_id").distinct(), ranked, k)
    return chosen.join(model.user_bias, "user_id").select(
        "user_id", (F.col("pos") + 1).alias("rank"), "movie_id",
        (model.global_mean + F.col("user_bias") + F.col("points") / 1000).alias("score"))


def movie_mean_baseline(records: DataFrame) -> DataFrame:
    """The reference predictor: a movie's mean training rating, else the global mean."""
    scaled = on_scale(records)
    train, test = scaled.filter(~held_out()), scaled.filter(held_out())
    mean = train.agg(F.coalesce(F.avg("rating"), F.lit((LOW + HIGH) / 2))).first()[0]
    movie_means = train.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    return test.join(movie_means, "movie_id", "left").select(
        "seq", "user_id", "movie_id", "rating",
        F.coalesce("movie_mean", F.lit(mean)).alias("prediction"))


def rmse(predictions: DataFrame) -> float:
    return predictions.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
