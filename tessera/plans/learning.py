"""Learned analyses: regularised rating baselines, a review sentiment
classifier, movie recommendations, subscriber clusters and review topics.

All training runs on Spark (DataFrame joins and aggregations, or Spark ML
estimators); nothing is collected to the driver except scalars and the
fitted models' parameters.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import (HashingTF, IDF, RegexTokenizer, StandardScaler,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import line_value
from tessera.operators.indexing import dense_index
from tessera.operators.nearest import Best, best_partners, dealt, in_blocks
from tessera.functions.text import TOKEN_DELIMITERS
from tessera.plans import ratings as R
from tessera.plans import reviews as V
from tessera.session import checkpoint_root

# ---------------------------------------------------------------------------
# baseline biases


# Largest table of movie biases (rows) shipped to every task by broadcast; larger ones
# are joined where the ratings lie by movie.
BIAS_BROADCAST_MAX_ROWS = 500_000

# Ratings that one task goes through in a sweep.
RATINGS_PER_TASK = 1_000_000


def rating_baseline_biases(ratings: DataFrame, reg: float = 10.0, max_sweeps: int = 300,
                           tol: float = 1e-10, check_every: int = 3,
                           relaxation: float = 1.25) -> DataFrame:
    """User and movie biases minimising
    sum (r - mu - b_u - b_m)^2 + reg * (sum b_u^2 + sum b_m^2).

    The minimiser solves a sparse symmetric positive-definite system, found
    by block successive over-relaxation. Each sweep moves every user bias
    towards its exact update given the movie biases, then every movie bias
    likewise given the new user biases:

        b_u <- (1 - w) b_u + w * sum over the user's rows of (r - mu - b_m) / (reg + n_u)
        b_m <- (1 - w) b_m + w * sum over the movie's rows of (r - mu - b_u) / (reg + n_m)

    For w in (0, 2) this converges to the unique minimiser; w = 1 is plain
    alternation, and the default 1.25 needs about half as many sweeps.

    Ratings are reduced once to one row per (user, movie) pair holding the
    sum and count of (r - mu), all the objective needs, and cached by user.
    User biases are joined where those pairs lie and never broadcast, so a
    sweep shuffles them and partial sums per movie and task. Movie
    biases go to the tasks by broadcast while their row count is at most
    ``BIAS_BROADCAST_MAX_ROWS`` (counted, not assumed). Beyond that, a second
    copy of the pairs lies by movie and sends partial sums per user instead.
    Step tables are cached, and every ``check_every`` sweeps both bias tables
    are checkpointed to the shared checkpoint folder, so lineage never spans
    more than ``check_every`` sweeps (the most a lost executor can cost); at
    that point the largest change of a movie bias is compared with ``tol``.

    Returns (entity, id, n_ratings, baseline = mu + bias).
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)

    cached: list[DataFrame] = []

    def kept(df: DataFrame) -> DataFrame:
        """Cache a step's table; it is filled when the next step joins it."""
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(df)
        return df

    valid = R.valid_ratings(ratings)
    mu, n_valid = valid.agg(F.avg("rating"), F.count(F.lit(1))).first()
    if mu is None:
        schema = "entity string, id bigint, n_ratings bigint, baseline double"
        return spark.createDataFrame([], schema)
    tasks = max(spark.sparkContext.defaultParallelism, -(-n_valid // RATINGS_PER_TASK))

    def pairs_by(key: str) -> DataFrame:
        return (valid.select("user_id", "movie_id", "rating").repartition(tasks, key).groupBy("user_id", "movie_id")
                .agg((F.sum("rating") - F.count(F.lit(1)) * F.lit(mu)).alias("s"), F.count(F.lit(1)).alias("n"))
                .persist(StorageLevel.MEMORY_AND_DISK))

    by_user = pairs_by("user_id")
    few_movies = by_user.select("movie_id").distinct().count() <= BIAS_BROADCAST_MAX_ROWS
    by_movie = None if few_movies else pairs_by("movie_id")

    def beside(rows: DataFrame, biases: DataFrame | None, key: str, name: str, small: bool = False) -> DataFrame:
        """``rows`` with the bias of their ``key`` as column ``name``, 0 before the first sweep."""
        if biases is None:
            return rows.withColumn(name, F.lit(0.0))
        side = biases.select(key, F.col("b").alias(name))
        return rows.join(F.broadcast(side) if small else side.hint("shuffle_hash"), key)

    def update(rows: DataFrame, key: str, old: DataFrame | None) -> DataFrame:
        """New biases per ``key`` from pairs with the ``other`` side's bias. The old biases
        join the sum as rows of their own, with no ratings."""
        parts = rows.select(key, (F.col("s") - F.col("n") * F.col("other")).alias("s"), "n", F.lit(0.0).alias("old"))
        if old is not None:
            parts = parts.unionByName(old.select(key, F.lit(0.0).alias("s"), F.lit(0).cast("bigint").alias("n"),
                                                 F.col("b").alias("old")))
        exact = F.sum("s") / (F.lit(reg) + F.sum("n"))
        return parts.groupBy(key).agg(F.sum("n").alias("n"), (
            F.lit(1.0 - relaxation) * F.sum("old") + F.lit(relaxation) * exact).alias("b")).coalesce(tasks)

    b_u = b_m = None
    for sweep in range(1, max_sweeps + 1):
        b_u = kept(update(beside(by_movie or by_user, b_m, "movie_id", "other", few_movies), "user_id", b_u))
        new_m = kept(update(beside(by_user, b_u, "user_id", "other"), "movie_id", b_m))
        change = None
        if sweep % check_every == 0 or sweep == max_sweeps:
            # Cut lineage here: checkpoint both tables, then drop the caches
            # of the sweeps before.
            new_m, b_u = new_m.checkpoint(), b_u.checkpoint()
            if b_m is not None:
                change = (new_m.join(b_m.select("movie_id", F.col("b").alias("old")), "movie_id")
                          .agg(F.max(F.abs(F.col("b") - F.col("old")))).first()[0])
            for frame in cached:
                frame.unpersist()
            cached = []
        b_m = new_m
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"biases still move by {change} after {max_sweeps} sweeps; allow more")
    for frame in (by_user, by_movie):
        if frame is not None:
            frame.unpersist()
    users = b_u.select(F.lit("user").alias("entity"), F.col("user_id").alias("id"),
                       F.col("n").cast("bigint").alias("n_ratings"),
                       (F.lit(mu) + F.col("b")).alias("baseline"))
    movies = b_m.select(F.lit("movie").alias("entity"), F.col("movie_id").alias("id"),
                        F.col("n").cast("bigint").alias("n_ratings"),
                        (F.lit(mu) + F.col("b")).alias("baseline"))
    return users.unionByName(movies)


# ---------------------------------------------------------------------------
# review sentiment


def _is_held_out():
    return F.col("id").endswith("0")


def sentiment_training_rows(reviews: DataFrame) -> DataFrame:
    """Labelled rows: non-null review, sentiment exactly 'positive' or
    'negative'; ``label`` is 1.0 for positive."""
    rows = V.drop_header_rows(reviews).filter(
        F.col("review").isNotNull() & F.col("sentiment").isin("positive", "negative"))
    return rows.withColumn("label", (F.col("sentiment") == "positive").cast("double"))


def sentiment_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Lower-cased word tokens (so letter case never changes a prediction),
    hashed term frequencies with IDF weights, and a regularised logistic
    regression."""
    tokens = RegexTokenizer(inputCol="review", outputCol="tokens", pattern=TOKEN_DELIMITERS,
                            toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20,
                               regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[tokens, tf, idf, model])


def sentiment_fit_rows(reviews: DataFrame) -> DataFrame:
    """The labelled rows the classifier learns from: ids not ending in 0."""
    return sentiment_training_rows(reviews).filter(~_is_held_out())


def train_sentiment_model(reviews: DataFrame) -> PipelineModel:
    """Fit on labelled rows whose id does not end in 0 (those are held out)."""
    return sentiment_pipeline().fit(sentiment_fit_rows(reviews))


def predict_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """(id, predicted) for every non-header row with a non-null review."""
    rows = V.drop_header_rows(reviews).filter(F.col("review").isNotNull())
    scored = model.transform(rows)
    label = F.when(F.col("prediction") == 1.0, "positive").otherwise("negative")
    return scored.select("id", label.alias("predicted"))


def held_out_accuracy(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """One row: held-out labelled rows and the share predicted correctly."""
    held = sentiment_training_rows(reviews).filter(_is_held_out())
    scored = model.transform(held)
    return scored.agg(F.count(F.lit(1)).alias("n_held_out"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double"))
                      .alias("accuracy"))


def has_rows(df: DataFrame) -> bool:
    """True when ``df`` has at least one row (reads at most one)."""
    return df.limit(1).count() > 0


def review_sentiment_classifier(reviews: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train, optionally save the model, and predict every review; no rows
    when there is nothing labelled to learn from."""
    if not has_rows(sentiment_fit_rows(reviews)):
        return reviews.sparkSession.createDataFrame([], "id string, predicted string")
    model = train_sentiment_model(reviews)
    if model_path:
        model.write().overwrite().save(model_path)
    return predict_sentiment(model, reviews)


# ---------------------------------------------------------------------------
# recommendations


INT_MAX = 2 ** 31 - 1

# Users and movies that are scored in one go, and the blocks of movies that a task holds.
USER_BLOCK, MOVIE_BLOCK, HELD_BLOCKS = 2048, 65_536, 16


def _int_ids(pairs: DataFrame, col: str) -> tuple[DataFrame, DataFrame | None]:
    """Spark ALS takes int ids. Ids already within the int range are used as
    they are; otherwise a dense index replaces them and is returned."""
    lo, hi = pairs.agg(F.min(col), F.max(col)).first()
    if lo is None or (lo >= 0 and hi <= INT_MAX):
        return pairs, None
    mapping = dense_index(pairs, col, "_idx").persist()
    return (pairs.join(mapping, col).drop(col).withColumnRenamed("_idx", col)), mapping


def fit_rating_factors(ratings: DataFrame, rank: int = 10, reg: float = 0.1, iterations: int = 10,
                       seed: int = 7):
    """Alternating least squares on valid ratings; repeated (user, movie)
    ratings are averaged first. Returns the model, the (user, movie,
    rating) pairs it was fitted on (in model ids) and the id mappings
    (None where the original ids were used)."""
    pairs = (R.valid_ratings(ratings).groupBy("user_id", "movie_id")
             .agg(F.avg("rating").alias("rating")))
    pairs, user_map = _int_ids(pairs, "user_id")
    pairs, movie_map = _int_ids(pairs, "movie_id")
    als = ALS(rank=rank, regParam=reg, maxIter=iterations, seed=seed, userCol="user_id",
              itemCol="movie_id", ratingCol="rating", coldStartStrategy="drop",
              nonnegative=False)
    return als.fit(pairs), pairs, (user_map, movie_map)


def _first(rows: pa.StructArray) -> tuple[np.ndarray, Best, np.ndarray]:
    return rows.field("id").to_numpy(), Best(rows.field("wanted").to_numpy()), _matrix(rows)


def _matrix(rows: pa.StructArray) -> np.ndarray:
    return rows.field("features").flatten().to_numpy().reshape(len(rows), -1)


def _score(_, best: Best, users: np.ndarray, movies: pa.StructArray) -> None:
    """Add the scores of ``movies``, longest factors first. A score is at most the product of both lengths, so
    users drop out once no later movie can reach their best."""
    factors, ids = _matrix(movies), movies.field("id").to_numpy()
    lengths, reach = np.linalg.norm(factors, axis=1), np.linalg.norm(users, axis=1) * 1.0001
    order = np.argsort(-lengths, kind="stable")
    size, start = 1024, 0
    while start < len(ids):
        part = order[start:start + size]
        open_ = np.flatnonzero(reach * lengths[part[0]] >= best.bar)
        if not len(open_):
            break
        best.add(open_, ids[part], users[open_] @ factors[part].T)
        start, size = start + size, min(2 * size, 8192)


def recommendation_candidates(model, seen: DataFrame, k: int) -> DataFrame:
    """Best-scored movies per user (user_id, movie_id, score), enough to hold ``k`` unseen ones.

    A user who rated n movies needs ``k + n`` candidates. Blocks of users meet blocks of movies in memory, and only
    candidates leave a task. Beyond a million movies, each further million gives candidates of its own.
    """
    wanted = seen.groupBy(F.col("user_id").alias("id")).agg((F.count(F.lit(1)) + k).alias("wanted"))
    users, movies = model.userFactors, model.itemFactors
    user_blocks, movie_blocks = (math.ceil(t.count() / size) for t, size in ((users, USER_BLOCK), (movies, MOVIE_BLOCK)))
    return best_partners(in_blocks(dealt(users.join(wanted, "id"), "id", user_blocks)),
                         in_blocks(dealt(movies, "id", movie_blocks)).coalesce(math.ceil(movie_blocks / HELD_BLOCKS)),
                         _first, _score).toDF("user_id", "movie_id", "score")


def movie_recommendations(ratings: DataFrame, movies: DataFrame, k: int = 10, fitted=None) -> DataFrame:
    """Top ``k`` unseen movies per user from a factor model.

    Exact for the model's scores: see ``recommendation_candidates``.
    ``fitted`` takes the result of ``fit_rating_factors`` to reuse a model.
    """
    if fitted is None and not has_rows(R.valid_ratings(ratings)):
        return ratings.sparkSession.createDataFrame(
            [], "user_id bigint, rank int, movie_id bigint, title string, score double")
    model, pairs, (user_map, movie_map) = fitted or fit_rating_factors(ratings)
    seen = pairs.select("user_id", "movie_id")
    flat = recommendation_candidates(model, seen, k)
    unseen = flat.join(seen, ["user_id", "movie_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id"))
    top = unseen.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    for col, mapping in (("user_id", user_map), ("movie_id", movie_map)):
        if mapping is not None:
            original = mapping.withColumnRenamed(col, "_orig").withColumnRenamed("_idx", col)
            top = top.join(original, col).drop(col).withColumnRenamed("_orig", col)
    titles = R.movie_dimension(movies).select("movie_id", "title")
    return (top.join(titles, "movie_id", "left")
            .select(F.col("user_id").cast("bigint"), "rank", F.col("movie_id").cast("bigint"),
                    F.coalesce("title", F.lit(R.UNKNOWN))
                    .alias("title"), F.col("score").cast("double").alias("score")))


# ---------------------------------------------------------------------------
# subscriber clusters


def subscriber_features(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per subscriber with at least one line: distinct orders, spend and days
    since the last purchase (measured from the newest purchase overall)."""
    per_order = (lines.groupBy("order_id").agg(F.sum(line_value()).alias("value"))
                 .join(orders.select("order_id", "customer_trx_id", "purchase_ts"), "order_id")
                 .join(customers.select("customer_trx_id", "subscriber_id"), "customer_trx_id"))
    newest = orders.agg(F.max("purchase_ts")).first()[0]
    per = per_order.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("spend"),
        F.max("purchase_ts").alias("last_ts"))
    recency = (F.lit(newest).cast("long") - F.col("last_ts").cast("long")) / 86400.0
    return per.withColumn("recency_days", F.coalesce(recency, F.lit(None).cast("double")))


def subscriber_clusters(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                        k: int = 4, seed: int = 11) -> DataFrame:
    """K-means groups of subscribers over standardised log order count, log
    spend and recency. Returns (subscriber_id, n_orders, spend,
    recency_days, cluster). Without any purchase time recency is null, and
    average to the model."""
    feats = subscriber_features(customers, orders, lines)
    if not has_rows(feats):
        return feats.sparkSession.createDataFrame(
            [], "subscriber_id string, n_orders bigint, spend double, recency_days double, "
                "cluster int")
    usual = feats.agg(F.avg("recency_days")).first()[0] or 0.0
    prepared = (feats.withColumn("f_orders", F.log1p("n_orders"))
                .withColumn("f_spend", F.log1p(F.greatest(F.col("spend"), F.lit(0.0))))
                .withColumn("f_recency", F.coalesce("recency_days", F.lit(usual))))
    assemble = VectorAssembler(inputCols=["f_orders", "f_spend", "f_recency"], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assemble, scale, kmeans]).fit(prepared)
    return model.transform(prepared).select("subscriber_id", "n_orders", "spend",
                                            "recency_days", "cluster")


# ---------------------------------------------------------------------------
# review topics


def review_topics(reviews: DataFrame, stopwords: DataFrame, k: int = 5, iterations: int = 20,
                  num_features: int = 1 << 16, seed: int = 13) -> DataFrame:
    """Topics learned by LDA from all tokens of cleaned reviews (hashed); returns
    (id, topic, weight) for each review's topic mixture."""
    rows = V.clean_reviews(reviews, stopwords).filter(F.col("clean_review").isNotNull())
    if not has_rows(rows.filter(F.col("clean_review") != "")):
        return rows.sparkSession.createDataFrame([], "id string, topic int, weight double")
    tokens = RegexTokenizer(inputCol="clean_review", outputCol="tokens",
                            pattern=TOKEN_DELIMITERS, toLowercase=True)
    counts = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    lda = LDA(k=k, maxIter=iterations, seed=seed, optimizer="online",
              topicDistributionCol="mixture")
    model = Pipeline(stages=[tokens, counts, lda]).fit(rows)
    mixed = model.transform(rows).select("id", F.posexplode(vector_to_array("mixture"))
                                         .alias("topic", "weight"))
    return mixed.select("id", F.col("topic").cast("int"), "weight")


