"""How the catalogue service is used: slow hours and the audience of each endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelstack.operators.percentiles import exact_percentiles
from panelstack.session import run_folder
from panelstack.sources.tables import read_input
from panelstack.warehouse import Warehouse

WEEK_SECONDS = 7 * 24 * 3600
#: An hour is slow if its median is more than so many times the usual one.
SLOW_FACTOR = 2
#: A sketch of 2 ** 15 registers is off by about half a percent.
SKETCH_BITS = 15
AUDIENCE_SCHEMA = "day timestamp, endpoint string, requests bigint, clients binary"


def endpoint() -> Column:
    """The request's path with title ids replaced by ``{id}``."""
    return F.regexp_replace("path", r"^/manga/[^/]+(/chapters)?\z", "/manga/{id}$1")


def _median(values: Column) -> Column:
    """The median of a sorted, non-empty array."""
    half = F.floor(F.size(values) / 2).cast("int")
    return F.when(F.size(values) % 2 == 1, values[half]).otherwise((values[F.greatest(half - 1, F.lit(0))] + values[half]) / 2)


def slow_hours(requests: DataFrame) -> DataFrame:
    """Per hour and endpoint the median response time, the usual one of the week before, and whether the hour was slow.

    The hour's median is exact without gathering a busy hour in one task. The
    usual time is the median over the hours of the 7 days before, each counting
    once, so one window holds at most 168 numbers.
    """
    timed = requests.filter("duration_ms IS NOT NULL").select(
        F.struct(F.date_trunc("hour", "ts").alias("hour"), endpoint().alias("endpoint")).alias("cell"), "duration_ms"
    )
    hours = exact_percentiles(timed, "cell", "duration_ms", [0.5], scale=10, result_type="double")
    hours = hours.select("cell.hour", "cell.endpoint", F.col("p50").alias("median_ms"))
    week = Window.partitionBy("endpoint").orderBy(F.unix_seconds("hour")).rangeBetween(-WEEK_SECONDS, -1)
    before = hours.withColumn("_before", F.array_sort(F.collect_list("median_ms").over(week)))
    usual = before.withColumn("usual_ms", F.when(F.size("_before") > 0, _median(F.col("_before"))))
    slow = F.coalesce(F.col("median_ms") > SLOW_FACTOR * F.col("usual_ms"), F.lit(False))
    return usual.select("hour", "endpoint", "median_ms", "usual_ms", slow.alias("slow"))


def daily_audience(requests: DataFrame) -> DataFrame:
    """Per UTC day and endpoint the number of requests and a mergeable sketch of its clients."""
    return requests.groupBy(F.date_trunc("day", "ts").alias("day"), endpoint().alias("endpoint")).agg(
        F.count("*").alias("requests"), F.hll_sketch_agg("client_ip", F.lit(SKETCH_BITS)).alias("clients")
    )


def audience(days: DataFrame, period: str) -> DataFrame:
    """Requests and distinct clients per ``period`` ("day", "month", ...) and endpoint, from daily summaries alone."""
    return days.groupBy(F.date_trunc(period, "day").alias("starts"), "endpoint").agg(
        F.sum("requests").alias("requests"), F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients")
    ).select(F.lit(period).alias("period"), "starts", "endpoint", "requests", "clients")


def endpoint_audience(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Store the daily summaries of whole days, then report all stored days and months.

    A day that is summarised again replaces its summary.
    """
    keys = ["day", "endpoint"]
    days = warehouse.merge_keyed("endpoint_days", daily_audience(requests), keys, lambda current, new: upsert_days(current, new, keys),
                                 StructType.fromDDL(AUDIENCE_SCHEMA))
    return audience(days, "day").unionByName(audience(days, "month"))


def upsert_days(current: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Replace stored summaries by new ones of the same day and endpoint; requests without a path are an endpoint of their own."""
    same = [current[key].eqNullSafe(new[key]) for key in keys]
    return current.join(new, same, "left_anti").unionByName(new)


# -- runs over a folder of landed inputs -------------------------------------------
def run_slow_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return slow_hours(read_input(spark, source_dir, "request_log"))


def run_endpoint_audience(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    warehouse = Warehouse(spark, root or run_folder(spark, "endpoint_audience"))
    return endpoint_audience(warehouse, read_input(spark, source_dir, "request_log"))
