"""Idempotent micro-batch sink for aggregates emitted in update mode."""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

LOG = logging.getLogger("cardsieve.streams")


class Changelog:
    """Each micro-batch's updated rows go to ``path/batch_id=N`` (overwritten on retry).

    Reading takes, per key, the row of the highest batch: with update-mode
    output that row carries the key's complete aggregate.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def latest(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(self.path)
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        newest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


class TotalsLog(StreamingQueryListener):
    """Logs the totals that a stream observes, once for each trigger."""

    def __init__(self):
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        for name, totals in event.progress.observedMetrics.items():
            if any(totals):  # a trigger without input has none
                LOG.info("trigger %s %s: %s", event.progress.batchId, name, totals.asDict())

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.set()


def run_until_caught_up(writer, checkpoint: str):
    """Start a stream that processes everything available now, and wait for it.

    What the stream observes is logged for each trigger.
    """
    streams, totals = SparkSession.active().streams, TotalsLog()
    streams.addListener(totals)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        totals.ended.wait(10)  # the last events come a little later than the end
    finally:
        streams.removeListener(totals)
    return query
