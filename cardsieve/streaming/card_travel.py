"""Alerts on cards used in person in two states within a short time, as lines stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators import card_travel, validation
from cardsieve.session import new_run_folder, path_exists, small_side
from cardsieve.sources import SourceTables, read_submission_files
from cardsieve.streaming.changelog import run_until_caught_up
from cardsieve.streaming.sources import stream_table

_USES = "card_id string, date timestamp_ntz, merchant_state string, batch_id int, month int"


def _month(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


class CardTravelAlerts:
    """Raises an alert once, in the trigger that brings the later arriving of its two uses.

    Lines may arrive in any order and months late, so no watermark drops them: all distinct
    uses are kept in a table by trigger and month. A trigger reads only the months around its
    own new uses. Trigger N writes ``uses/batch_id=N`` and ``alerts/batch_id=N`` and reads uses
    of earlier triggers only, so repeating it after a stop gives the same files. A file's entry
    in ``landed_files`` must be there when its lines arrive.
    """

    def __init__(self, spark: SparkSession, base: str, root: str, minutes: int = 60):
        self.spark, self.base, self.root, self.minutes = spark, base, root.rstrip("/"), minutes
        self.uses, self.raised = f"{self.root}/uses", f"{self.root}/alerts"

    def _earlier(self, new: DataFrame, batch_id: int) -> DataFrame:
        """Uses of earlier triggers, from the months that the pairs of ``new`` uses can reach."""
        known = self.spark.read.schema(_USES).parquet(self.uses).where(F.col("batch_id") < batch_id)
        span = F.make_dt_interval(mins=F.lit(self.minutes))
        months = new.select(F.explode(F.sequence(_month(F.col("date") - span), _month(F.col("date") + span))).alias("month")).distinct()
        return known.join(small_side(months), "month", "left_semi").select(*card_travel.USE)

    def take(self, rows: DataFrame, batch_id: int) -> None:
        """Store the new uses among ``rows`` (of ``submission_rows``) and the alerts that they raise."""
        tagged = validation.validate_submissions(read_submission_files(rows), SourceTables(self.spark, self.base).landed_files)
        uses = card_travel.in_person_uses(tagged).withColumn("month", _month(F.col("date")))
        if batch_id and path_exists(self.spark, self.uses):
            known = self._earlier(uses, batch_id)
            uses = uses.join(known, card_travel.USE, "left_anti")
        path = f"{self.uses}/batch_id={batch_id}"
        uses.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
        new = self.spark.read.schema(_USES).parquet(self.uses).where(F.col("batch_id") == batch_id).select(*card_travel.USE)
        alerts = card_travel.travel_alerts(new, self._earlier(new, batch_id), self.minutes)
        alerts.write.mode("overwrite").parquet(f"{self.raised}/batch_id={batch_id}")

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Take all lines that have arrived."""
        rows = stream_table(self.spark, self.base, "submission_rows", max_files_per_trigger)
        run_until_caught_up(rows.writeStream.foreachBatch(self.take), f"{self.root}/checkpoint")

    def alerts(self) -> DataFrame:
        return self.spark.read.parquet(self.raised).drop("batch_id")


def stream_card_travel_alerts(spark: SparkSession, base: str, minutes: int = 60) -> DataFrame:
    """Every use of a card in one state that follows one in another within ``minutes``."""
    job = CardTravelAlerts(spark, base, new_run_folder(spark, "card_travel"), minutes)
    job.run()
    return job.alerts()
