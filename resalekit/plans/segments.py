"""Market segments that the data itself forms, and streets that were misspelt."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.operators.similar_names import closest_names
from resalekit.plans.marts import staged_locations, staged_sales, window_start
from resalekit.session import new_run_dir

SEGMENTS = 6
# The best of so many fits is taken, as a single one may end in a poor arrangement.
FITS = 8


def segment_streets(offers: DataFrame, k: int = SEGMENTS, seed: int = 1) -> DataFrame:
    """Add ``segment``, 1 to ``k``, to rows with ``avg_resale_price`` and ``avg_price_per_sqm``.

    Rows are grouped by the logarithms of both, each scaled to a standard deviation of 1, and
    segments are numbered by rising price level. There are fewer segments than ``k`` if
    fewer rows differ. An empty table gives an empty result.
    """
    spark = offers.sparkSession
    levels = {"_price": F.ln("avg_resale_price"), "_rate": F.ln("avg_price_per_sqm")}
    spread = offers.agg(*[f(v).alias(f"{name}{n}") for name, v in levels.items() for n, f in enumerate((F.avg, F.stddev_pop))]).first()

    def scaled(name: str, level):
        mean, deviation = spread[f"{name}0"], spread[f"{name}1"]
        # Equal values may differ in their last digit.
        return (level - mean) / deviation if deviation and deviation > 1e-9 else F.lit(0.0)

    points = offers.select("*", *[scaled(name, level).alias(name) for name, level in levels.items()])
    path = f"{new_run_dir(spark, 'segments')}/points"
    # Written in order, so that the fits see the same rows in the same places each time.
    points.orderBy("avg_resale_price", "avg_price_per_sqm", *offers.columns).write.parquet(path)
    points = VectorAssembler(inputCols=list(levels), outputCol="_point").transform(spark.read.parquet(path)).cache()
    if points.isEmpty():
        return offers.withColumn("segment", F.lit(1))
    fits = [KMeans(k=k, seed=seed + i, featuresCol="_point", predictionCol="_cluster").fit(points) for i in range(FITS)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost).transform(points)
    order = [r["_cluster"] for r in best.groupBy("_cluster").agg(F.avg(levels["_price"]).alias("level")).orderBy("level").collect()]
    number = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("_cluster"))
    return best.select(*offers.columns, number.cast("int").alias("segment"))


def market_segments(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, k: int = SEGMENTS) -> DataFrame:
    """Group each street's flat types by price level and price per square metre.

    Sales of the 24 months before ``as_of`` count, as for the affordability index.
    """
    recent = staged_sales(spark, tables_dir).where(
        (F.col("month") >= window_start(as_of)) & F.col("street_name").isNotNull() & F.col("flat_type").isNotNull()
    )
    offers = recent.where("resale_price > 0 and floor_area_sqm > 0").groupBy("street_name", "flat_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("resale_price").alias("avg_resale_price"),
        F.avg(F.col("resale_price") / F.col("floor_area_sqm")).alias("avg_price_per_sqm"),
    )
    return segment_streets(offers, k)


def misspelt_streets(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    """For each street without a location the located street that it most likely means."""
    located = (
        staged_locations(spark, tables_dir)
        .where("street_name is not null and latitude is not null and longitude is not null")
        .groupBy(F.col("street_name").alias("located_street"))
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    )
    streets = staged_sales(spark, tables_dir).where("street_name is not null").groupBy("street_name")
    missing = streets.agg(F.count(F.lit(1)).alias("transaction_count")).join(
        located, F.col("street_name") == F.col("located_street"), "left_anti"
    )
    found = closest_names(missing.select("street_name"), located.select("located_street"), max_edits)
    return (
        missing.join(found, F.col("street_name") == F.col("name"), "left")
        .join(located, F.col("match") == F.col("located_street"), "left")
        .select("street_name", "transaction_count", "located_street", "edits", "latitude", "longitude")
    )
