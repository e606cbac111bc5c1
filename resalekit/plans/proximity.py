"""The nearest station and school of every sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.functions import normalize_key
from resalekit.operators.joins import join_lookup
from resalekit.plans.marts import staged_locations, staged_sales
from resalekit.schemas import STAGED_COLUMNS
from resalekit.session import new_run_dir
from resalekit.sources.sinks import overwrite_table
from resalekit.sources.tables import read_table

EARTH_RADIUS_M = 6371008.8
KINDS = ("STATION", "SCHOOL")
# Cell widths of the search, in metres; the last one holds the whole earth.
CELL_WIDTHS_M = (4, 16, 64, 250, 1_000, 4_000, 16_000, 64_000, 512_000, 4_096_000, 16_000_000)
# The search starts with the widest cells that hold at most so many places of a kind.
PLACES_PER_CELL = 16


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres on a sphere, by the haversine formula."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), 2
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(width_m: float) -> list[Column]:
    """The cube of this width, in space, that holds a point of the earth's surface."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * EARTH_RADIUS_M / width_m) for axis in axes]


def first_width(places: DataFrame) -> int:
    """The index of the cell width to start with: the denser the places, the smaller the cells."""
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), *[c.alias(a) for c, a in zip(_cell(w), "xyz")]) for i, w in enumerate(CELL_WIDTHS_M)]))
    counts = places.select("kind", cells.alias("cell")).groupBy("kind", "cell").count()
    fullest = counts.groupBy("cell.i").agg(F.max("count").alias("n")).where(F.col("n") <= PLACES_PER_CELL)
    return fullest.agg(F.max("i")).first()[0] or 0


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each point the nearest place of each kind, at whatever distance.

    ``points`` has ``street_name``, ``latitude`` and ``longitude``; ``places`` has
    ``place_name``, ``kind`` and its position. Points look into their own cube, which also
    lists the places of the cubes around it. A place found within one cube's width is the nearest; the other points look
    again with wider cubes. The first cubes hold few places, so the pairs compared grow with
    the points and not with points times places. At equal distance the smallest name wins.
    """
    spark = points.sparkSession
    folder, parts = new_run_dir(spark, "nearest"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = places.groupBy("kind", "latitude", "longitude").agg(F.min("place_name").alias("place_name"))
    places.write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    open_points = points.select("*", F.explode(F.array(*[F.lit(kind) for kind in KINDS])).alias("kind"))
    done = None
    point = ["street_name", "kind", "latitude", "longitude"]
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    for width in CELL_WIDTHS_M[first_width(places) :]:
        x, y, z = _cell(width)
        there = (
            places.select("*", x.alias("_x"), y.alias("_y"), z.alias("_z"))
            .select("*", F.explode(around).alias("_dx"))
            .select("*", F.explode(around).alias("_dy"))
            .select("*", F.explode(around).alias("_dz"))
            .select(
                "kind",
                "place_name",
                F.col("latitude").alias("_lat"),
                F.col("longitude").alias("_lon"),
                F.struct(F.col("_x") + F.col("_dx"), F.col("_y") + F.col("_dy"), F.col("_z") + F.col("_dz")).alias("cell"),
            )
        )
        distance = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        best = F.min(F.when(F.col("_lat").isNotNull(), F.struct(distance.alias("distance_m"), "place_name"))).alias("best")
        # Few bytes make many pairs, so the points are spread whatever their size.
        asked = open_points.withColumn("cell", F.struct(x, y, z)).repartition(parts, *point)
        found = asked.join(there, ["kind", "cell"], "left").groupBy(*point).agg(best)
        path = f"{folder}/{width}"
        found.write.parquet(path)
        found = spark.read.parquet(path)
        last = width == CELL_WIDTHS_M[-1]
        sure = F.lit(True) if last else F.coalesce(F.col("best.distance_m") < 0.999 * width, F.lit(False))
        settled = found.where(sure).select("street_name", "kind", "best.*")
        done = settled if done is None else done.unionByName(settled)
        open_points = found.where(~sure).drop("best")
        if last or open_points.isEmpty():
            return done


def proximity_enrichment(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write every staged sale with its nearest station and school and return that table.

    A sale lies at the mean position of its street's staged locations. Places without a
    position, or at 0, 0, don't count. Distances are found once per street.
    """
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    points = (
        staged_locations(spark, tables_dir)
        .where(both & F.col("street_name").isNotNull())
        .groupBy("street_name")
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    )
    places = read_table(spark, tables_dir, "places", ["place_name", "kind", "latitude", "longitude"])
    places = places.withColumn("kind", normalize_key("kind")).where(
        both & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)) & F.col("kind").isin(*KINDS)
    )
    station, school = F.col("kind") == "STATION", F.col("kind") == "SCHOOL"
    per_street = (
        nearest_places(points, places)
        .groupBy(F.col("street_name").alias("_street"))
        .agg(
            F.max(F.when(station, F.col("place_name"))).alias("nearest_station"),
            F.max(F.when(station, F.col("distance_m"))).alias("station_distance_m"),
            F.max(F.when(school, F.col("place_name"))).alias("nearest_school"),
            F.max(F.when(school, F.col("distance_m"))).alias("school_distance_m"),
        )
    )
    sales = join_lookup(staged_sales(spark, tables_dir), per_street, ("street_name", "_street"), "left")
    enriched = sales.select(
        *STAGED_COLUMNS, "nearest_station", "station_distance_m", "nearest_school", "school_distance_m"
    )
    return overwrite_table(spark, enriched, "sales_with_places", warehouse)
