"""Learned and derived alert scores: a predicted open rate and an engagement score.

Both start from merged sends (one row per send with its highest restated
counters), so restated vendor rows neither weigh twice in training nor
multiply consumption.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushlens.functions import category_arena, category_kind, has_non_ascii, send_hour, send_time_hms
from pushlens.operators.attribution import consumption_report
from pushlens.operators.filters import DateLike, as_date, filter_date_range, previous_day, push_app_hits
from pushlens.plans.alert_reports import SEND_KEY, alert_counters_latest
from pushlens.plans.consumption import MAIN_SUITE
from pushlens.sources import load_tables

CATEGORICAL = ["platform_key", "kind", "arena", "audience_tag"]
NUMERIC = ["send_hour", "weekday", "message_length", "non_ascii"]


def send_features(sends: DataFrame) -> DataFrame:
    """The features a send is known by before it goes out."""
    return sends.withColumns({
        "platform_key": F.lower("alert_platform"),
        "kind": F.coalesce(category_kind("category"), F.lit("(none)")),
        "arena": category_arena("category"),
        "audience_tag": F.coalesce("audience", F.lit("(none)")),
        "send_hour": F.coalesce(send_hour(send_time_hms("send_time")), F.lit(-1)).cast("double"),
        "weekday": F.dayofweek("send_date").cast("double"),
        "message_length": F.coalesce(F.length("message"), F.lit(0)).cast("double"),
        "non_ascii": has_non_ascii("message").cast("double"),
    })


def open_rate_model(alerts: DataFrame, train_before: DateLike = "2024-06-01",
                    predict_from: DateLike = "2024-06-01", predict_to: DateLike = "2024-06-30",
                    max_iter: int = 40, seed: int = 7) -> DataFrame:
    """Predict the direct open rate of later sends from a model fit on earlier ones.

    Gradient-boosted trees with absolute loss, so the fit targets the median
    open rate of similar sends; categorical features are indexed and treated
    as categories by the trees.  Predictions are clipped at zero.
    """
    sends = send_features(alert_counters_latest(alerts).where(F.col("open_rate_pct").isNotNull()))
    train = sends.where(F.col("send_date") < F.lit(as_date(train_before)))
    scoring = filter_date_range(sends, "send_date", predict_from, predict_to)
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    index = indexer.fit(train)
    most_categories = max(map(len, index.labelsArray)) + 1  # one more for values not seen in training
    gbt = GBTRegressor(labelCol="open_rate_pct", featuresCol="features", lossType="absolute",
                       maxIter=max_iter, maxDepth=5, maxBins=max(128, most_categories), stepSize=0.1, seed=seed)
    model = Pipeline(stages=[index, assembler, gbt]).fit(train)
    return model.transform(scoring).select(
        *["send_date", "send_time", "message", "alert_platform", "category", "audience", "send_week"],
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_open_rate_pct"))


SCORED_KEYS = [*SEND_KEY, "send_time_hms"]


def alert_engagement_score(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                           hits_from: DateLike = "2024-03-15", run_date: DateLike = "2024-07-01") -> DataFrame:
    """Score each merged send 0-100 on opens, depth of visit and video time, within its week and platform.

    The score weighs the send's open rate (half), its page views per
    attributed visitor and its video minutes per attributed visitor (a
    quarter each), each as a percentile rank among the sends of the same ISO
    week and platform, so editorial volume and platform reach do not shift
    it.  Consumption comes from the attribution report with one group per
    send, so no send is multiplied by restated rows.
    """
    last = previous_day(run_date)
    sends = filter_date_range(alert_counters_latest(alerts), "send_date", hits_from, last).drop("versions")
    report = consumption_report(sends, push_app_hits(hits, suite, hits_from, last), SCORED_KEYS, hit_labels=[])
    rate = F.coalesce(F.col("open_rate_pct"),
                      F.when(F.col("deliveries") > 0, 100.0 * F.col("opens") / F.col("deliveries")))

    def per_visitor(c: str):
        return F.when(F.col("uniques") > 0, F.col(c) / F.col("uniques")).otherwise(F.lit(0.0))

    scored = report.withColumns({"_rate": rate, "_depth": per_visitor("page_views"),
                                 "_watch": per_visitor("video_time_spent_mins"),
                                 "_cohort_plat": F.lower("alert_platform")})
    cohort = Window.partitionBy("send_week", "_cohort_plat")
    score = 100.0 * (0.5 * F.percent_rank().over(cohort.orderBy(F.col("_rate").asc_nulls_first()))
                     + 0.25 * F.percent_rank().over(cohort.orderBy("_depth"))
                     + 0.25 * F.percent_rank().over(cohort.orderBy("_watch")))
    return scored.select(*SEND_KEY, "opens", "deliveries", "open_rate_pct", "uniques", "visits", "page_views",
                         "video_time_spent_mins", F.round(score, 4).alias("engagement_score"))


def open_rate_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (alerts,) = load_tables(spark, tables_dir, "alerts")
    return open_rate_model(alerts)


def alert_engagement_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, alerts = load_tables(spark, tables_dir, "hits", "alerts")
    return alert_engagement_score(hits, alerts)
