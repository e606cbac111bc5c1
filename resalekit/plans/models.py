"""Price model and median forecast, trained and applied as distributed Spark jobs.

``resale_price_model`` fits a log-linear regression with Spark ML: categorical
attributes are indexed and one-hot encoded, numeric ones (log area, storey, lease
age, months since 2000) are assembled into a vector, and the normal-equation
solver makes one pass of aggregated statistics over the training rows. The
baseline it must beat predicts area times the training lower-median price per m2
of the town and flat type.

``median_price_forecast`` fits a price level for each group and one trend for all to
the log of the latest quarterly medians, from sums computed by one aggregation, then
projects them forward; no group's series leaves Spark.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalekit.functions import round_half_away
from resalekit.operators.joins import join_lookup
from resalekit.operators.summaries import summarize
from resalekit.plans.marts import quarterly_trends_frame, staged_sales
from resalekit.session import shared_dir
from resalekit.sources.sinks import table_location, warehouse_or_new

log = logging.getLogger(__name__)

TEST_FROM = "2026-01-01"
CATEGORICAL = ["town", "flat_type", "flat_model", "storey_range"]
OUTPUT_COLUMNS = [
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "floor_area_sqm",
    "resale_price",
]


def usable_sales(staged: DataFrame) -> DataFrame:
    """Sales a model can learn from: town and flat type known, positive price and area."""
    return staged.where(
        F.col("town").isNotNull()
        & F.col("flat_type").isNotNull()
        & (F.col("resale_price") > 0)
        & (F.col("floor_area_sqm") > 0)
    )


def features(sales: DataFrame) -> DataFrame:
    """Model inputs: categorical text (NULL as its own level) and numeric columns."""
    storey_low = F.regexp_extract(F.col("storey_range"), r"^(\d+)", 1).try_cast("double")
    storey_high = F.regexp_extract(F.col("storey_range"), r"(\d+)$", 1).try_cast("double")
    storey_mid = F.coalesce((storey_low + storey_high) / 2, F.lit(0.0))
    months = (F.year("month") - 2000) * 12 + F.month("month") - 1
    lease_age = F.year("month") - F.col("lease_commence_date")
    out = sales
    for c in CATEGORICAL:
        out = out.withColumn(f"_cat_{c}", F.coalesce(F.col(c), F.lit("(missing)")))
    return out.select(
        "*",
        F.log(F.col("floor_area_sqm")).alias("_log_area"),
        storey_mid.alias("_storey"),
        months.cast("double").alias("_months"),
        (months * months / 1000.0).cast("double").alias("_months_sq"),
        F.coalesce(lease_age, F.lit(0)).cast("double").alias("_lease_age"),
        lease_age.isNull().cast("double").alias("_lease_missing"),
        F.log(F.col("resale_price")).alias("_log_price"),
    )


def build_pipeline() -> Pipeline:
    """Indexing, encoding, assembling and a normal-equation fit; deterministic for fixed inputs."""
    # One indexer over all categorical columns: a single pass to learn the levels.
    indexer = StringIndexer(
        inputCols=[f"_cat_{c}" for c in CATEGORICAL],
        outputCols=[f"_idx_{c}" for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"_idx_{c}" for c in CATEGORICAL], outputCols=[f"_oh_{c}" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"_oh_{c}" for c in CATEGORICAL] + ["_log_area", "_storey", "_months", "_months_sq", "_lease_age", "_lease_missing"],
        outputCol="_features",
    )
    reg = LinearRegression(
        featuresCol="_features", labelCol="_log_price", predictionCol="_log_pred", solver="normal", regParam=1e-4
    )
    return Pipeline(stages=[indexer, encoder, assembler, reg])


def baseline_prediction(train: DataFrame, test: DataFrame) -> DataFrame:
    """Area times the training lower-median price per m2 of the town and flat type.

    Falls back to the flat type's median when the pair has no training sales.
    Returns the test rows with a ``_baseline`` column.
    """
    ppsqm = F.col("resale_price") / F.col("floor_area_sqm")
    pair = summarize(train, ["town", "flat_type"], median_of=ppsqm, median_name="_pair_ppsqm", many_values=True).drop("transaction_count")
    by_type = summarize(train, ["flat_type"], median_of=ppsqm, median_name="_type_ppsqm", many_values=True).drop("transaction_count")
    joined = join_lookup(
        join_lookup(test, pair, ["town", "flat_type"], "left", materialize=True), by_type, ["flat_type"], "left", materialize=True
    )
    return joined.withColumn(
        "_baseline", F.col("floor_area_sqm") * F.coalesce(F.col("_pair_ppsqm"), F.col("_type_ppsqm"))
    )


def _median_relative_error(df: DataFrame, pred: str) -> float:
    err = F.abs(F.col(pred) - F.col("resale_price")) / F.col("resale_price")
    return df.select(F.percentile_approx(err, 0.5, 10000).alias("e")).first()["e"]


def resale_price_model(
    spark: SparkSession,
    tables_dir: str,
    test_from: dt.date | str = TEST_FROM,
    warehouse: str | None = None,
) -> DataFrame:
    """Train on sales before ``test_from``, predict the later ones, save the model, report errors."""
    sales = features(usable_sales(staged_sales(spark, tables_dir)))
    cutoff = F.lit(str(test_from)).cast("date")
    # The fit makes several passes (levels, statistics, the normal equations), so
    # the training rows are kept on the executors, spilling to disk, until it ends.
    train = sales.where(F.col("month") < cutoff).persist(StorageLevel.MEMORY_AND_DISK)
    test = sales.where(F.col("month") >= cutoff)
    model = build_pipeline().fit(train)
    wh = warehouse_or_new(spark, warehouse)
    model.write().overwrite().save(table_location(wh, "resale_price_model"))
    scored = model.transform(baseline_prediction(train, test))
    out = scored.select(*OUTPUT_COLUMNS, F.exp(F.col("_log_pred")).alias("predicted_price"), "_baseline")
    written = spark.read.parquet(_write(out, table_location(wh, "resale_price_predictions")))
    model_err = _median_relative_error(written, "predicted_price")
    base_err = _median_relative_error(written.where(F.col("_baseline").isNotNull()), "_baseline")
    train.unpersist()
    log.info("median relative error: model %.4f, baseline %.4f", model_err or float("nan"), base_err or float("nan"))
    return written.select(*OUTPUT_COLUMNS, "predicted_price")


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def load_price_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# Forecast --------------------------------------------------------------------------


def median_price_forecast(
    spark: SparkSession, tables_dir: str, history: int = 8, horizon: int = 4
) -> DataFrame:
    """The medians of the ``horizon`` quarters after the latest one, per town and flat type."""
    return forecast_medians(quarterly_trends_frame(staged_sales(spark, tables_dir)), history, horizon)


def forecast_medians(trends: DataFrame, history: int = 8, horizon: int = 4) -> DataFrame:
    """Forecast quarterly medians from a table of quarterly trends.

    Each group has its own price level, and all groups share one trend: few groups have
    enough sales for a trend of their own. Both are fitted to the logarithms of each
    group's last ``history`` medians, weighted by their sales. Columns: town, flat_type,
    quarter, horizon (quarters after the latest quarter of all groups), forecast_median
    (0 decimals), last_quarter and last_median of the group, fitted_quarters.
    """
    recent_first = Window.partitionBy("town", "flat_type").orderBy(F.col("quarter").desc())
    x = (F.year("quarter") - 2000) * 4 + F.quarter("quarter") - 1
    recent = (
        trends.where("median_resale_price > 0 and quarter is not null")
        .withColumns({"x": x.cast("double"), "y": F.log("median_resale_price"), "w": F.col("transaction_count").cast("double")})
        .withColumn("age", F.row_number().over(recent_first))
        .where(F.col("age") <= history)
    )
    groups = recent.groupBy("town", "flat_type").agg(
        F.count(F.lit(1)).alias("fitted_quarters"),
        F.max("quarter").alias("last_quarter"),
        F.max_by("median_resale_price", "quarter").alias("last_median"),
        F.sum("w").alias("w"),
        F.expr("sum(w * x) / sum(w)").alias("x"),
        F.expr("sum(w * y) / sum(w)").alias("y"),
        F.expr("sum(w * x * x)").alias("xx"),
        F.expr("sum(w * x * y)").alias("xy"),
    )
    # One row per town and flat type, used for the common trend and for the forecasts.
    shared_dir(trends.sparkSession)
    groups = groups.checkpoint()
    common = groups.agg(
        F.expr("try_divide(sum(xy - w * x * y), sum(xx - w * x * x))").alias("slope"), F.max("last_quarter").alias("latest")
    ).first()
    slope, latest = common["slope"] or 0.0, F.lit(common["latest"]).cast("date")
    ahead = (F.year(latest) - 2000) * 4 + F.quarter(latest) - 1 + F.col("horizon") - F.col("x")
    return groups.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        "town",
        "flat_type",
        F.add_months(latest, F.col("horizon") * 3).alias("quarter"),
        "horizon",
        round_half_away(F.exp(F.col("y") + slope * ahead), 0).alias("forecast_median"),
        "last_quarter",
        "last_median",
        "fitted_quarters",
    )
