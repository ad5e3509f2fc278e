"""Segmentation and repeat-purchase models, trained with Spark ML on one row per customer."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.plans.reports.customers import compute_customer_rfm
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import cached, staged
from tillhouse.sources.tables import Source, read_table

log = logging.getLogger(__name__)

QUARTER_DAYS = 91


def customer_segments(
    spark: SparkSession,
    source: Source,
    *,
    today: date = defaults.TODAY,
    segments: int = 5,
    starts: int = 3,
) -> DataFrame:
    """Segment customers by k-means on standardized recency, log frequency and log spend.

    K-means can converge to a poor local optimum, so the best of several seeded runs is used.
    """
    rfm_df = staged(compute_customer_rfm(read_table(spark, source, "ops_sales"), today))
    features = [
        F.col("recency_days").cast("double"),
        F.log1p("frequency"),
        F.log1p(F.greatest("monetary", F.lit(0))),
    ]
    feature_stats = rfm_df.agg(
        *[F.array(F.avg(x), F.stddev_pop(x)) for x in features]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return rfm_df.withColumn("segment", F.lit(0))
    scaled_features = [
        (x - mean) / (stddev or 1) for x, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    estimators = [
        KMeans(
            k=segments,
            seed=seed,
            initSteps=4,
            maxIter=100,
            tol=0.01,
            predictionCol="segment",
        )
        for seed in range(starts)
    ]
    with cached(features_df.select("features")) as training_df:
        models = run_concurrently(
            spark, [partial(estimator.fit, training_df) for estimator in estimators]
        )

    def get_selection_key(model) -> tuple[int, float]:
        num_nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return segments - num_nonempty_clusters, model.summary.trainingCost

    return min(models, key=get_selection_key).transform(features_df).drop("features")


def customer_return_scores(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = defaults.LAST_QUARTER_START,
    days: int = QUARTER_DAYS,
) -> DataFrame:
    """Return each customer's repeat-purchase probability and outcome within ``days`` of ``as_of``.

    A logistic regression is trained on a label window just before ``as_of``, using recency and
    frequency at its start to predict a purchase during it. Training and scoring use the same
    lookback length. The label window is capped at a third of the history; if it is shorter than
    ``days``, the odds are scaled up proportionally. Later sales never leak into the score.
    """
    sales_df = read_table(spark, source, "ops_sales")
    visits_df = sales_df.select("client_id", F.to_date("sale_date_time").alias("day"))
    (history_days,) = visits_df.agg(
        F.zeroifnull(F.date_diff(F.lit(as_of), F.min("day")))
    ).first()
    label_days = max(1, min(days, history_days // 3))
    look_back = max(1, history_days - label_days)
    get_stats = partial(_visit_stats, look_back=look_back, recent=label_days)
    training_stats = get_stats(as_of - timedelta(days=label_days), label_days)
    scoring_stats = get_stats(as_of, days)
    customers_df = (
        visits_df.distinct()
        .groupBy("client_id")
        .agg(training_stats.alias("past"), scoring_stats.alias("now"))
    )
    customers_df = staged(customers_df)
    training_df = _with_features(customers_df.select("past.*"), look_back)
    scoring_df = _with_features(customers_df.select("client_id", "now.*"), look_back)

    num_samples, num_positives = training_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < num_positives < num_samples:
        labelled_df = training_df.withColumn(
            "label", F.col("bought_again").cast("double")
        )
        scoring_df = (
            LogisticRegression(regParam=0.001, tol=1e-4)
            .fit(labelled_df)
            .transform(scoring_df)
        )
        # Recency never exceeds the lookback in training, so decay the odds beyond that point.
        decay_factor = F.greatest(F.col("recency_days") / look_back, F.lit(1))
        odds = F.exp(vector_to_array("rawPrediction")[1]) / decay_factor
    else:
        log.warning(
            "%d of %d customers came back, so scores follow recency alone",
            num_positives,
            num_samples,
        )
        odds = (
            (num_positives + 1)
            / (num_samples - num_positives + 1)
            * label_days
            / (F.col("recency_days") + label_days / 2)
        )
    probability = 1 - 1 / (1 + odds * days / label_days)
    return scoring_df.select(
        "client_id", "recency_days", "bought_again", probability.alias("probability")
    )


def _visit_stats(on: date, ahead: int, look_back: int, recent: int) -> Column:
    """Aggregate a client's visits before ``on`` and flag any visit in the next ``ahead`` days."""
    days_ago = F.date_diff(F.lit(on), "day")
    days_ago_in_window = F.when(days_ago.between(1, look_back), days_ago)
    return F.struct(
        F.min(F.when(days_ago > 0, days_ago)).alias("recency_days"),
        F.coalesce(F.max(days_ago_in_window), F.lit(look_back)).alias("tenure_days"),
        F.greatest(F.count(days_ago_in_window), F.lit(1)).alias("visits"),
        F.count_if(days_ago_in_window <= recent).alias("recent_visits"),
        F.bool_or(days_ago.between(1 - ahead, 0)).alias("bought_again"),
    )


def _with_features(stats_df: DataFrame, look_back: int) -> DataFrame:
    """Add features. A last visit before the lookback window counts as one visit at its start."""
    recency = F.least("recency_days", F.lit(look_back))
    log_features = map(F.log1p, [recency, "tenure_days", "visits", "recent_visits"])
    features = array_to_vector(F.array(F.sqrt(recency), *log_features))
    return stats_df.filter(F.isnotnull("recency_days")).withColumn("features", features)
