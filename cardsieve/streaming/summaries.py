"""Stateful aggregates over the stream of submitted lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.constants import ACCEPTED
from cardsieve.functions import date_value, merchant_key
from cardsieve.operators import summary, validation
from cardsieve.session import new_run_folder
from cardsieve.sources import read_submission_files
from cardsieve.sources.submissions import VERSION
from cardsieve.streaming.changelog import Changelog, run_until_caught_up
from cardsieve.streaming.sources import stream_table


def tagged_line_stream(spark: SparkSession, base: str, max_files_per_trigger=None) -> DataFrame:
    rows = stream_table(spark, base, "submission_rows", max_files_per_trigger)
    return validation.tag_reject_reason(read_submission_files(rows))


def observe_lines(tagged: DataFrame) -> DataFrame:
    """The same lines; their numbers in each trigger are observed on the way."""
    accepted = F.col("reject_reason") == ACCEPTED
    return tagged.observe("lines", F.count("*").alias("total"), F.count_if(accepted).alias("accepted"),
                          F.count_if(~accepted).alias("rejected"))


def maintain_version_counters(tagged: DataFrame, root: str) -> Changelog:
    """Keep every version's counters in the state store and log each update.

    No watermark: a version's lines may arrive in any trigger, and all are counted.
    """
    log = Changelog(f"{root}/counters", VERSION)
    counts = observe_lines(tagged).groupBy(*VERSION).agg(*summary.counter_aggregates())
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(log.write_batch),
                        f"{root}/checkpoint")
    return log


def quality_summary_stream(spark: SparkSession, base: str, root: str,
                           max_files_per_trigger=None) -> DataFrame:
    log = maintain_version_counters(tagged_line_stream(spark, base, max_files_per_trigger), root)
    return summary.summary_from_counters(log.latest(spark))


def stream_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-version quality summary kept current as lines stream in."""
    return quality_summary_stream(spark, base, new_run_folder(spark, "stream_quality_summary"))


def reject_rate_alerts_stream(spark: SparkSession, base: str, root: str, min_lines: int = 50,
                              max_rate: float = 0.2, max_files_per_trigger=None) -> DataFrame:
    log = maintain_version_counters(tagged_line_stream(spark, base, max_files_per_trigger), root)
    counts = log.latest(spark)
    rate = F.col("rejected") / F.col("n_lines")
    return (counts.where((F.col("n_lines") >= min_lines) & (rate > F.lit(max_rate)))
            .select(*VERSION, "n_lines", F.col("rejected").alias("n_rejected"),
                    rate.alias("reject_rate")))


def stream_reject_rate_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One alert per version whose share of rejected lines is too high."""
    return reject_rate_alerts_stream(spark, base, new_run_folder(spark, "stream_alerts"))


def landing_hourly_volume_stream(spark: SparkSession, base: str, root: str,
                                 max_files_per_trigger=None) -> DataFrame:
    """Lines, versions and rejections per landing hour.

    A version's landing time fixes its hour, so state is kept per (hour,
    version); the hour totals are a sum over versions, which also gives the
    exact distinct version count without a distinct aggregate on the stream.
    """
    tagged = tagged_line_stream(spark, base, max_files_per_trigger)
    hour = F.window("landed_at", "1 hour").start.alias("window_start")
    per_version = tagged.groupBy(hour, *VERSION).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reject_reason") != ACCEPTED).alias("n_rejected"))
    log = Changelog(f"{root}/hours", ["window_start", *VERSION])
    run_until_caught_up(per_version.writeStream.outputMode("update").foreachBatch(log.write_batch),
                        f"{root}/checkpoint")
    return (log.latest(spark).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_versions"), F.sum("n_lines").alias("n_lines"),
        F.sum("n_rejected").alias("n_rejected")))


def stream_landing_hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    return landing_hourly_volume_stream(spark, base, new_run_folder(spark, "stream_hourly"))


def utc_event_time(date_text):
    """Transaction time as a zoned timestamp, reading the wall-clock text as UTC.

    Watermarks need a zoned timestamp; reading the text as UTC keeps day
    windows on calendar days whatever the session time zone is.
    """
    def part(start: int, length: int):
        return F.substr(date_text, F.lit(start), F.lit(length)).cast("int")

    stamp = F.make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                             part(18, 2), F.lit("UTC"))
    return F.when(date_value(date_text).isNotNull(), stamp)


def daily_volume_with_watermark_stream(spark: SparkSession, base: str, root: str,
                                       delay: str = "30 days",
                                       max_files_per_trigger=None) -> DataFrame:
    """Accepted transactions per merchant and transaction day, final once the watermark passes.

    Event time is the converted transaction date. Days are emitted in append
    mode when the watermark (latest event time seen minus ``delay``) passes
    their end; lines older than the watermark when they arrive are dropped.
    """
    tagged = tagged_line_stream(spark, base, max_files_per_trigger)
    events = (tagged.where(F.col("reject_reason") == ACCEPTED)
              .withColumn("event_time", utc_event_time(F.col("date")))
              .where(F.col("event_time").isNotNull())
              .withWatermark("event_time", delay))
    daily = events.groupBy(merchant_key(F.col("file_id")).alias("merchant_key"),
                           F.window("event_time", "1 day").alias("day")).agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("total_amount"))
    day = F.date_from_unix_date((F.unix_seconds(F.col("day.start")) / 86400).cast("int"))
    out = daily.select("merchant_key", day.alias("transaction_day"), "n_transactions",
                       "total_amount")
    path = f"{root}/days"
    run_until_caught_up(out.writeStream.outputMode("append").format("parquet").option("path", path),
                        f"{root}/checkpoint")
    return spark.read.parquet(path)


def stream_daily_volume_with_watermark(spark: SparkSession, base: str) -> DataFrame:
    return daily_volume_with_watermark_stream(spark, base, new_run_folder(spark, "stream_daily"))
