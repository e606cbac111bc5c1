"""Market analytics over the staged sales and the marts.

Every query is a DataFrame plan: rankings use window functions over already
aggregated rows (one row per town or street, never per sale), medians use the
skew-tolerant ``summarize`` operator, and the approximate queries use Spark's
mergeable sketches (``percentile_approx``, ``approx_count_distinct``) whose
memory per group is bounded whatever the group's size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalekit.functions import (
    normalize_key,
    parse_month_strict,
    percent_change,
    round_exact_mean,
    round_half_away,
    round_ratio,
    safe_double,
)
from resalekit.operators.joins import join_lookup
from resalekit.operators.staging import stage_transactions
from resalekit.operators.summaries import ROWS, VALUE, Measure, finish_groups, merge_partials, partial_groups, summarize
from resalekit.plans.marts import (
    _price_area_summary,
    price_area_columns,
    price_area_measures,
    affordability_index_expr,
    affordability_index_frame,
    monthly_summary_frame,
    quarterly_trends_frame,
    staged_locations,
    staged_sales,
)
from resalekit.schemas import RAW_COLUMNS
from resalekit.session import new_run_dir
from resalekit.sources import tables

# Relative rank error of the quantile sketches (1 / accuracy). 1/2000 keeps the
# error well inside 1% of a group's size and leaves groups of a few hundred exact.
SKETCH_ACCURACY = 2000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Width of the price bands in which a trailing median is first looked for.
PRICE_BAND = 10_000


def _ppsqm() -> Column:
    return F.try_divide(F.col("resale_price"), F.col("floor_area_sqm"))


# Rankings ---------------------------------------------------------------------


def town_growth_frame(staged: DataFrame, base_year: int = 2021, final_year: int = 2025) -> DataFrame:
    """Per town and flat type with sales in both years: lower medians and growth, with rank.

    The rank is 1 + the number of towns of the same flat type with strictly greater
    growth, so ties share a rank.
    """
    sales = staged.where(
        F.col("town").isNotNull() & F.col("flat_type").isNotNull() & F.col("resale_price").isNotNull()
    ).withColumn("year", F.year("month"))
    sales = sales.where(F.col("year").isin(base_year, final_year))
    medians = summarize(sales, ["town", "flat_type", "year"], median_of=F.col("resale_price"), median_name="m")
    both = medians.groupBy("town", "flat_type").agg(
        F.max(F.when(F.col("year") == base_year, F.col("m"))).alias("median_base"),
        F.max(F.when(F.col("year") == final_year, F.col("m"))).alias("median_final"),
    )
    growth = both.where(
        F.col("median_base").isNotNull() & F.col("median_final").isNotNull() & (F.col("median_base") != 0)
    ).withColumn("growth_pct", percent_change(F.col("median_final"), F.col("median_base")))
    rank = F.rank().over(Window.partitionBy("flat_type").orderBy(F.col("growth_pct").desc()))
    return growth.select(
        "flat_type", "town", "median_base", "median_final", "growth_pct", rank.cast("int").alias("growth_rank")
    )


def town_growth_ranking(
    spark: SparkSession, tables_dir: str, base_year: int = 2021, final_year: int = 2025, k: int = 5
) -> DataFrame:
    """Towns ranked per flat type by median-price growth between two years; ranks up to k."""
    return town_growth_frame(staged_sales(spark, tables_dir), base_year, final_year).where(
        F.col("growth_rank") <= k
    )


def affordability_rank_frame(afford: DataFrame) -> DataFrame:
    ranked = afford.where(
        F.col("town").isNotNull() & F.col("flat_type").isNotNull() & F.col("affordability_index").isNotNull()
    )
    rank = F.rank().over(Window.partitionBy("flat_type").orderBy(F.col("affordability_index").asc()))
    return ranked.select(
        "flat_type",
        "town",
        "affordability_index",
        "transaction_count",
        rank.cast("int").alias("affordability_rank"),
    )


def most_affordable_towns(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, k: int = 5
) -> DataFrame:
    """Towns per flat type with the lowest affordability index (ties share a rank), ranks up to k."""
    afford = affordability_index_frame(staged_sales(spark, tables_dir), as_of)
    return affordability_rank_frame(afford).where(F.col("affordability_rank") <= k)


def growth_and_affordability(
    spark: SparkSession,
    tables_dir: str,
    base_year: int = 2021,
    final_year: int = 2025,
    as_of: dt.date | str | None = None,
    k: int = 10,
) -> DataFrame:
    """Towns in the top k for both growth and affordability within a flat type."""
    staged = staged_sales(spark, tables_dir)
    growth = town_growth_frame(staged, base_year, final_year).where(F.col("growth_rank") <= k)
    afford = affordability_rank_frame(affordability_index_frame(staged, as_of)).where(
        F.col("affordability_rank") <= k
    )
    return growth.join(afford, ["flat_type", "town"], "inner").select(
        "flat_type", "town", "growth_pct", "growth_rank", "affordability_index", "affordability_rank"
    )


# Segments and mixes --------------------------------------------------------------

DEFAULT_PRICE_EDGES = (0, 300000, 500000, 700000, 1000000)


def price_band_segments(
    spark: SparkSession, tables_dir: str, edges: Sequence[float] = DEFAULT_PRICE_EDGES
) -> DataFrame:
    """Sales per year, flat type and price band, with each band's share of the year and type."""
    edges = [float(e) for e in edges]
    if edges != sorted(edges) or len(edges) < 1:
        raise ValueError("edges must be ascending")
    price = F.col("resale_price")
    # CASE chain from the highest edge down: the first edge not above the price.
    low = F.when(price >= F.lit(edges[-1]), F.lit(edges[-1]))
    high = F.when(price >= F.lit(edges[-1]), F.lit(None).cast("double"))
    for i in range(len(edges) - 2, -1, -1):
        low = low.when(price >= F.lit(edges[i]), F.lit(edges[i]))
        high = high.when(price >= F.lit(edges[i]), F.lit(edges[i + 1]))
    banded = (
        staged_sales(spark, tables_dir)
        .where(F.col("flat_type").isNotNull() & price.isNotNull() & (price >= F.lit(edges[0])))
        .select(F.year("month").alias("year"), "flat_type", low.alias("band_low"), high.alias("band_high"))
    )
    counts = banded.groupBy("year", "flat_type", "band_low", "band_high").agg(F.count(F.lit(1)).alias("transaction_count"))
    total = F.sum("transaction_count").over(Window.partitionBy("year", "flat_type"))
    return counts.select(
        "year",
        "flat_type",
        "band_low",
        "band_high",
        "transaction_count",
        round_ratio(F.col("transaction_count"), total, 2, factor=100, decimals=0).alias("share_pct"),
    )


def flat_type_mix_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each flat type in each town's staged sales."""
    counts = staged_sales(spark, tables_dir).groupBy("town", "flat_type").agg(
        F.count(F.lit(1)).alias("transaction_count")
    )
    total = F.sum("transaction_count").over(Window.partitionBy("town"))
    return counts.select(
        "town",
        "flat_type",
        "transaction_count",
        round_ratio(F.col("transaction_count"), total, 2, factor=100, decimals=0).alias("share_pct"),
    )


# Time windows ---------------------------------------------------------------------


def rolling_12m_median(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Trailing twelve-month count and lower median per town and flat type, for months with sales.

    Sales are counted per month and price, and those counts per month and price band. Only
    the bands' counts are copied to the ``months`` target months whose window contains them;
    they tell in which band a window's median lies and at which position. Then the prices of
    that band alone are looked at. A target month is kept when it has sales of its own.
    """
    keys = ["town", "flat_type"]
    path = f"{new_run_dir(spark, 'rolling_median')}/prices"
    partial_groups(staged_sales(spark, tables_dir), keys + ["month"], (), F.col("resale_price")).write.parquet(path)
    prices = spark.read.parquet(path).withColumn("_band", F.rint(F.col(VALUE) / PRICE_BAND))
    bands = prices.groupBy(*keys, "month", "_band").agg(F.sum(ROWS).alias("_n"))
    offsets = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_offset")
    windows = (
        bands.select("*", offsets)
        .groupBy(F.add_months("month", F.col("_offset")).alias("target_month"), *keys, "_band")
        .agg(F.sum("_n").alias("_n"), F.min("_offset").alias("_offset"))
    )
    by_band = Window.partitionBy("target_month", *keys).orderBy(F.col("_band").asc_nulls_last())
    whole = by_band.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    priced = F.when(F.col("_band").isNotNull(), F.col("_n")).otherwise(0)
    counted = windows.select(
        "*",
        (F.sum(priced).over(by_band.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - priced).alias("_before"),
        F.floor((F.sum(priced).over(whole) + 1) / 2).alias("_middle"),
        F.sum("_n").over(whole).alias("window_count"),
        F.min("_offset").over(whole).alias("_own"),
    ).where(F.col("_own") == 0)
    columns = ["target_month", *keys, "window_count"]
    # Without any price the middle is 0, and the one band is NULL.
    unpriced = counted.where(F.col("_middle") == 0).select(*columns, F.lit(None).cast("double").alias("_median"))
    middle = counted.where((F.col("_before") < F.col("_middle")) & (F.col("_middle") <= F.col("_before") + priced)).select(
        *columns, F.col("_band").alias("_of_band"), (F.col("_middle") - F.col("_before")).alias("_position"), offsets
    )
    asked = middle.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        F.add_months("target_month", -F.col("_offset")).alias("_of_month"),
        "target_month",
        "window_count",
        "_of_band",
        "_position",
    )
    match = (F.col("month") == F.col("_of_month")) & (F.col("_band") == F.col("_of_band"))
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    near = prices.join(asked, match).groupBy(*columns, "_position", VALUE).agg(F.sum(ROWS).alias("_n"))
    running = F.sum("_n").over(Window.partitionBy("target_month", *keys).orderBy(VALUE))
    medians = near.withColumn("_cum", running).where(
        (F.col("_cum") >= F.col("_position")) & (F.col("_cum") - F.col("_n") < F.col("_position"))
    )
    return medians.select(*columns, F.col(VALUE).alias("_median")).unionByName(unpriced).select(
        F.col("target_month").alias("month"),
        "town",
        "flat_type",
        "window_count",
        round_half_away(F.col("_median"), 0).alias("window_median"),
    )


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly count, mean and median price, mean area and price per m2 by town and flat type."""
    staged = staged_sales(spark, tables_dir).withColumn("year", F.year("month"))
    return _price_area_summary(staged, ["year", "town", "flat_type"])


def yoy_monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly median against the same town and flat type exactly twelve months earlier.

    A range frame over a month index picks the row 12 months back without a self-join.
    """
    mart = monthly_summary_frame(staged_sales(spark, tables_dir), staged_locations(spark, tables_dir))
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("town", "flat_type").orderBy(idx).rangeBetween(-12, -12)
    prev = F.max("median_resale_price").over(w)
    return mart.select(
        "month",
        "town",
        "flat_type",
        "median_resale_price",
        prev.alias("prev_year_median"),
        percent_change(F.col("median_resale_price"), prev).alias("yoy_change_pct"),
    )


def price_index_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly median as an index of the group's first quarter with a median (= 100)."""
    q = quarterly_trends_frame(staged_sales(spark, tables_dir))
    w = Window.partitionBy("town", "flat_type").orderBy("quarter").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base = F.first("median_resale_price", ignorenulls=True).over(w)
    return q.select(
        "quarter",
        "town",
        "flat_type",
        "median_resale_price",
        base.alias("base_median"),
        round_ratio(F.col("median_resale_price"), base, 2, factor=100).alias("price_index"),
    )


def quarter_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly rows whose comparison quarter is not the calendar quarter just before."""
    q = quarterly_trends_frame(staged_sales(spark, tables_dir))
    prev = F.lag("quarter").over(Window.partitionBy("town", "flat_type").orderBy("quarter"))
    gaps = q.select("quarter", "town", "flat_type", prev.alias("previous_quarter"))
    skipped = (F.months_between("quarter", "previous_quarter") / 3 - 1).cast("int")
    return gaps.select("quarter", "town", "flat_type", "previous_quarter", skipped.alias("skipped_quarters")).where(
        F.col("skipped_quarters") > 0
    )


def default_history_dates() -> list[dt.date]:
    """First day of every quarter from 2022-01-01 to 2026-10-01."""
    return [dt.date(y, m, 1) for y in range(2022, 2027) for m in (1, 4, 7, 10)]


def affordability_index_history(
    spark: SparkSession, tables_dir: str, dates: Sequence[dt.date | str] | None = None, months: int = 24
) -> DataFrame:
    """The affordability index evaluated at each date on the sales known by that date.

    Sales are reduced to mergeable partials per (town, flat type, month, price);
    each partial row is copied to the dates whose window (``months`` before the
    date's month through the date's month) contains its month, and the copies are
    merged and finished per date. The dates are a short parameter list.
    """
    dates = default_history_dates() if dates is None else dates
    date_array = F.array(*[F.lit(str(d)).cast("date") for d in dates])
    keys = ["town", "flat_type"]
    measures = price_area_measures()
    partials = partial_groups(staged_sales(spark, tables_dir), keys + ["month"], measures, F.col("resale_price"))
    in_window = F.filter(
        date_array,
        lambda d: (F.col("month") >= F.add_months(F.trunc(d, "month"), -months)) & (F.col("month") <= F.trunc(d, "month")),
    )
    spread = partials.select(F.explode(in_window).alias("as_of"), *[c for c in partials.columns if c != "month"])
    merged = merge_partials(spread, ["as_of", *keys], measures)
    s = price_area_columns(finish_groups(merged, ["as_of", *keys], measures, True, "_median"), ["as_of", *keys])
    return s.select(
        "as_of",
        "town",
        "flat_type",
        "transaction_count",
        "avg_resale_price",
        "median_resale_price",
        "avg_floor_area_sqm",
        "avg_price_per_sqm",
        affordability_index_expr().alias("affordability_index"),
    )


# Top-k -------------------------------------------------------------------------------


def top_priced_sales(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k highest-priced sales per year, town and flat type, ties included.

    Each group's sales are dealt into a few lots by their hash. The k-th highest of the lots'
    top prices is reached by at least k sales, so cheaper ones can't rank. Only the few
    others are sorted, and no task holds all its sales.
    """
    group = ["year", "town", "flat_type"]
    raw = tables.raw_sales(spark, tables_dir).where(F.col("month").isNotNull())
    # Only these four columns are cleaned for all sales.
    year = F.year(parse_month_strict("month")).alias("year")
    keyed = raw.select(
        "*", year, *[normalize_key(c).alias(f"_{c}") for c in group[1:]], safe_double("resale_price").alias("_price")
    ).where(F.col("_town").isNotNull() & F.col("_flat_type").isNotNull() & F.col("_price").isNotNull())
    keys = ["year", "_town", "_flat_type"]
    lots = keyed.groupBy(*keys, F.pmod(F.xxhash64("month", "_price"), F.lit(4 * k))).agg(F.max("_price").alias("_top"))
    tops = lots.groupBy(*keys).agg(F.sort_array(F.collect_list("_top"), asc=False).alias("_tops"))
    least = tops.select(*keys, F.get("_tops", F.lit(k - 1)).alias("_least"))
    high = join_lookup(keyed, least, keys, "inner", materialize=True).where(
        F.col("_least").isNull() | (F.col("_price") >= F.col("_least"))
    )
    sales = stage_transactions(high.select(*RAW_COLUMNS)).withColumn("year", F.year("month"))
    by_price = Window.partitionBy(*group).orderBy(F.col("resale_price").desc())
    return sales.withColumn("price_rank", F.rank().over(by_price)).where(F.col("price_rank") <= k).select(
        "year",
        "town",
        "flat_type",
        "month",
        "block",
        "street_name",
        "storey_range",
        "floor_area_sqm",
        "resale_price",
        "price_rank",
    )


def top_streets_by_volume(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k busiest streets of each town by staged sales; ties by street name."""
    counts = (
        staged_sales(spark, tables_dir)
        .where(F.col("town").isNotNull() & F.col("street_name").isNotNull())
        .groupBy("town", "street_name")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("town").orderBy(F.col("transaction_count").desc(), F.col("street_name").asc())
    )
    return counts.select("town", "street_name", "transaction_count", rank.cast("int").alias("rank_in_town")).where(
        F.col("rank_in_town") <= k
    )


# Approximate, bounded-memory summaries ----------------------------------------------


def approx_group_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly groups as in the monthly summary with a sketch-based median price."""
    staged = staged_sales(spark, tables_dir)
    locations = staged_locations(spark, tables_dir).select(F.col("street_name").alias("_loc_street")).where(
        F.col("_loc_street").isNotNull()
    )
    joined = join_lookup(
        staged.select("month", "town", "flat_type", "street_name", "resale_price"),
        locations,
        ("street_name", "_loc_street"),
        "left",
    )
    g = joined.groupBy("month", "town", "flat_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.percentile_approx("resale_price", 0.5, SKETCH_ACCURACY).alias("_m"),
    )
    return g.select(
        "month", "town", "flat_type", "transaction_count", round_half_away(F.col("_m"), 0).alias("approx_median_price")
    )


def approx_price_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based deciles 1-9 of price per m2 in each town, with the exact value count.

    Each percentage is nudged below d/10 by far less than one rank, so the
    sketch's target rank ceil(p * n) is exactly ceil(d * n / 10) in floating point.
    """
    values = (
        staged_sales(spark, tables_dir)
        .where(F.col("town").isNotNull())
        .select("town", _ppsqm().alias("v"))
        .where(F.col("v").isNotNull())
    )
    percentages = [d / 10 - 1e-12 for d in range(1, 10)]
    g = values.groupBy("town").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", percentages, SKETCH_ACCURACY).alias("_q"),
    )
    return g.select("town", F.posexplode("_q").alias("_i", "price_per_sqm"), "n").select(
        "town", (F.col("_i") + 1).cast("int").alias("decile"), "n", "price_per_sqm"
    )


def approx_distinct_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per town: staged rows (exact) and a HyperLogLog++ estimate of distinct streets."""
    return (
        staged_sales(spark, tables_dir)
        .groupBy("town")
        .agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.approx_count_distinct("street_name", DISTINCT_RSD).alias("approx_streets"),
        )
    )


# Attribute summaries -------------------------------------------------------------------


def lease_cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and lower-median price per m2 by town and lease start year."""
    staged = staged_sales(spark, tables_dir).where(F.col("lease_commence_date").isNotNull())
    s = summarize(staged, ["town", "lease_commence_date"], median_of=_ppsqm(), median_name="_m")
    return s.select(
        "town", "lease_commence_date", "transaction_count", round_half_away(F.col("_m"), 0).alias("median_price_per_sqm")
    )


def remaining_lease_years(col: Column) -> Column:
    """Years left on the lease from text such as ``65 years 06 months`` or ``65 years``; NULL otherwise."""
    years = F.regexp_extract(col, r"^([0-9]+) years?( ([0-9]+) months?)?$", 1).try_cast("int")
    months = F.regexp_extract(col, r"^([0-9]+) years?( ([0-9]+) months?)?$", 3).try_cast("int")
    return years + F.coalesce(months, F.lit(0)) / 12.0


def lease_decay_summary(spark: SparkSession, tables_dir: str, band_years: int = 10) -> DataFrame:
    """Price per m2 by remaining-lease band and flat type, to show how lease run-down relates to price.

    The band is the remaining lease in whole ``band_years`` (60 means 60 up to 70
    years left). Sales whose remaining lease text cannot be read (it is NULL for
    older sales) are left out. Median is the lower median, 0 decimals.
    """
    staged = staged_sales(spark, tables_dir)
    left = remaining_lease_years(F.col("remaining_lease"))
    banded = staged.select(
        "flat_type",
        (F.floor(left / band_years) * band_years).cast("int").alias("remaining_lease_band"),
        "floor_area_sqm",
        "resale_price",
    ).where(F.col("remaining_lease_band").isNotNull())
    s = summarize(
        banded,
        ["flat_type", "remaining_lease_band"],
        measures=[Measure("_area", "exact_mean", F.col("floor_area_sqm"))],
        median_of=_ppsqm(),
        median_name="_m",
        many_values=True,
    )
    return s.select(
        "flat_type",
        "remaining_lease_band",
        "transaction_count",
        round_half_away(F.col("_m"), 0).alias("median_price_per_sqm"),
        round_exact_mean(F.col("_area"), 1).alias("avg_floor_area_sqm"),
    )


def flat_model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, lower-median price and mean area per flat model and flat type."""
    s = summarize(
        staged_sales(spark, tables_dir),
        ["flat_model", "flat_type"],
        measures=[Measure("_area", "exact_mean", F.col("floor_area_sqm"))],
        median_of=F.col("resale_price"),
        median_name="_m",
    )
    return s.select(
        "flat_model",
        "flat_type",
        "transaction_count",
        round_half_away(F.col("_m"), 0).alias("median_resale_price"),
        round_exact_mean(F.col("_area"), 1).alias("avg_floor_area_sqm"),
    )


def storey_range_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, lower-median price and mean price per m2 per storey band and flat type."""
    s = summarize(
        staged_sales(spark, tables_dir),
        ["storey_range", "flat_type"],
        measures=[Measure("_ppsqm", "mean", _ppsqm())],
        median_of=F.col("resale_price"),
        median_name="_m",
    )
    return s.select(
        "storey_range",
        "flat_type",
        "transaction_count",
        round_half_away(F.col("_m"), 0).alias("median_resale_price"),
        round_half_away(F.col("_ppsqm"), 0).alias("avg_price_per_sqm"),
    )


# Streets and map cells ---------------------------------------------------------------------


def street_points(staged_locs: DataFrame) -> DataFrame:
    """One point per normalised street: the mean of its staged location rows."""
    return (
        staged_locs.where(F.col("street_name").isNotNull())
        .groupBy("street_name")
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    )


def street_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised street: sales, lower-median price, first and last month, mean location."""
    staged = staged_sales(spark, tables_dir).where(F.col("street_name").isNotNull())
    s = summarize(
        staged,
        ["street_name"],
        measures=[Measure("first_month", "min", F.col("month")), Measure("last_month", "max", F.col("month"))],
        median_of=F.col("resale_price"),
        median_name="_m",
    )
    points = street_points(staged_locations(spark, tables_dir))
    return join_lookup(s, points, ["street_name"], "left").select(
        "street_name",
        "transaction_count",
        round_half_away(F.col("_m"), 0).alias("median_resale_price"),
        "first_month",
        "last_month",
        "latitude",
        "longitude",
    )


def price_heatmap_grid(spark: SparkSession, tables_dir: str, cell: float = 0.01) -> DataFrame:
    """Located sales per year and map cell with the cell's lower-median price.

    A sale's point is its street's mean staged location, so each sale counts once.
    """
    points = street_points(staged_locations(spark, tables_dir)).select(
        F.col("street_name").alias("_loc_street"), "latitude", "longitude"
    )
    staged = staged_sales(spark, tables_dir).select("month", "street_name", "resale_price")
    located = join_lookup(staged, points, ("street_name", "_loc_street"), "inner")
    gridded = located.select(
        F.year("month").alias("year"),
        (F.floor(F.col("latitude") / cell) * cell).alias("cell_lat"),
        (F.floor(F.col("longitude") / cell) * cell).alias("cell_lon"),
        "resale_price",
    )
    s = summarize(gridded, ["year", "cell_lat", "cell_lon"], median_of=F.col("resale_price"), median_name="_m")
    return s.select(
        "year", "cell_lat", "cell_lon", "transaction_count", round_half_away(F.col("_m"), 0).alias("median_resale_price")
    )
