"""Reports over sliding spans of days, from summaries stored once per day.

A day's summary is a sketch that can be merged with those of other days. New
days only add rows to the stored summaries; old reports and trips are never
read again, whatever spans are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.spans import daily_spine, merged_over_spans
from tablewright.plans.credit import parse_reports, read_reports
from tablewright.plans.trips import clean_trips, read_trips
from tablewright.session import new_work_dir
from tablewright.sources.warehouse import stored

ACTIVE_SPANS = (7, 30, 90)
TREND_DAYS = 28

# 2^15 registers: counts are within about 0.6 % (one standard error).
DISTINCT_PRECISION = 15
# Ranks are within about 0.3 % of the number of values.
QUANTILE_PRECISION = 1_000


def daily_accounts(parsed: DataFrame) -> DataFrame:
    """Per date, a sketch of the accounts with a report pulled on it."""
    dated = parsed.filter(F.col("account_id").isNotNull() & F.col("pulled_at").isNotNull())
    return dated.groupBy(F.to_date("pulled_at").alias("date")).agg(F.hll_sketch_agg("account_id", DISTINCT_PRECISION).alias("accounts"))


def active_accounts(daily: DataFrame, spans: Sequence[int] = ACTIVE_SPANS) -> DataFrame:
    """For every date and span, about how many accounts had a report in it."""
    merged = merged_over_spans(daily_spine(daily, "date"), "date", "accounts", spans, F.hll_union)
    counts = [
        F.struct(F.lit(days).alias("days"), F.coalesce(F.hll_sketch_estimate(f"accounts_{days}"), F.lit(0)).cast("long").alias("accounts"))
        for days in spans
    ]
    return merged.select("date", F.inline(F.array(*counts)))


def rolling_active_accounts(spark: SparkSession, data_dir: str, spans: Sequence[int] = ACTIVE_SPANS, store: str | None = None) -> DataFrame:
    """Accounts with a recent report, for each day and several spans. The daily
    summaries are written to ``store``."""
    daily = daily_accounts(parse_reports(read_reports(spark, data_dir)))
    return active_accounts(stored(daily, store or new_work_dir(spark, "daily_accounts")), spans)


def daily_durations(clean: DataFrame) -> DataFrame:
    """Per pickup date and vendor, the trips and a sketch of their durations."""
    dated = clean.filter(F.col("pickup_datetime").isNotNull())
    return dated.groupBy(F.to_date("pickup_datetime").alias("date"), "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_bigint("trip_duration", QUANTILE_PRECISION).alias("durations"))


def duration_trend(daily: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Trips and about the quartiles of their duration per date and vendor, over
    the date and the ``days`` - 1 dates before it."""
    spine = daily_spine(daily, "date", ["vendor_id"])
    merged = merged_over_spans(spine, "date", "durations", [days], F.kll_sketch_merge_bigint, ["vendor_id"])
    span = Window.partitionBy("vendor_id").orderBy("date").rowsBetween(1 - days, 0)
    quartiles = [
        F.kll_sketch_get_quantile_bigint(f"durations_{days}", F.lit(q)).alias(name) for name, q in (("q25", 0.25), ("median", 0.5), ("q75", 0.75))
    ]
    counted = merged.withColumn("trips", F.sum("trips").over(span)).filter("trips > 0")
    return counted.select("date", "vendor_id", "trips", *quartiles)


def trip_duration_trend(spark: SparkSession, data_dir: str, days: int = TREND_DAYS, store: str | None = None) -> DataFrame:
    """Typical trip duration per vendor over the last four weeks, for every day.
    The daily summaries are written to ``store``."""
    daily = daily_durations(clean_trips(read_trips(spark, data_dir)))
    return duration_trend(stored(daily, store or new_work_dir(spark, "daily_durations")), days)
