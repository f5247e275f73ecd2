"""Ledger kept current from the stream of status updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans.stored_ledger import StoredLedger
from cardsieve.session import new_run_folder
from cardsieve.sources import SourceTables
from cardsieve.streaming.changelog import run_until_caught_up
from cardsieve.streaming.sources import stream_table


def ledger_stream(spark: SparkSession, base: str, root: str,
                  max_files_per_trigger=None) -> DataFrame:
    """Apply status updates as they arrive; later-happening updates win over later-arriving ones.

    Each trigger merges its own updates into the stored ledger, which knows the time of every
    job's latest change: a late message with an earlier time cannot win, and a repeated
    message or trigger changes nothing. Buckets of other jobs stay as they are.
    """
    stored = StoredLedger(spark, f"{root}/job_info")
    if not stored.exists():  # a restart goes on with what is stored
        stored.replace(SourceTables(spark, base).job_info)
    changes = stream_table(spark, base, "status_changes", max_files_per_trigger)
    run_until_caught_up(changes.writeStream.foreachBatch(lambda batch, batch_id: stored.merge(batch)),
                        f"{root}/checkpoint")
    return stored.read()


def stream_ledger_current(spark: SparkSession, base: str) -> DataFrame:
    return ledger_stream(spark, base, new_run_folder(spark, "stream_ledger"))
