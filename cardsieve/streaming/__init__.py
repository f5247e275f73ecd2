"""Structured Streaming versions of the ingestion jobs.

Every stream runs with a durable checkpoint, so a restart resumes where it
stopped. Stateful results are kept by Spark's state store and emitted in
``update`` mode to :class:`~cardsieve.streaming.changelog.Changelog` sinks,
which write each micro-batch to its own folder (overwritten on retry), so a
re-executed micro-batch never counts twice.
"""

from cardsieve.streaming.card_travel import stream_card_travel_alerts
from cardsieve.streaming.ledger import stream_ledger_current
from cardsieve.streaming.summaries import (
    stream_daily_volume_with_watermark, stream_landing_hourly_volume, stream_quality_summary,
    stream_reject_rate_alerts,
)

__all__ = [
    "stream_card_travel_alerts", "stream_daily_volume_with_watermark",
    
    "stream_landing_hourly_volume", "stream_ledger_current", "stream_quality_summary",
    "stream_reject_rate_alerts",
]
