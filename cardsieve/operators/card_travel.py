"""Cards that are used in person in two states within a short time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.constants import ACCEPTED
from cardsieve.functions import date_value, microseconds_between, ntz_literal
from cardsieve.session import materialize

USE = ["card_id", "date", "merchant_state"]

# Uses that a task compares, which it holds in memory.
USES_PER_TASK = 500_000


def in_person_uses(tagged: DataFrame) -> DataFrame:
    """Each distinct (card_id, date, merchant_state) of the accepted lines with a real time that weren't online.

    Most uses are distinct, so the number of tasks follows that of the lines.
    """
    in_person = F.col("merchant_state").isNotNull() & (F.lower("use_chip") != "online")  # null if there is no use_chip
    uses = materialize(tagged.where((F.col("reject_reason") == ACCEPTED) & in_person).select(
        "card_id", date_value(F.col("date")).alias("date"), "merchant_state").where("date IS NOT NULL"), "card_uses")
    return uses.repartition(uses.count() // USES_PER_TASK + 1, *USE).distinct()


def _slot(minutes: int) -> Column:
    """Number of the time slot, ``minutes`` long, that a use falls into."""
    return F.floor(microseconds_between(ntz_literal("1970-01-01 00:00:00"), F.col("date")) / (max(minutes, 1) * 60_000_000))


def travel_alerts(new: DataFrame, earlier: DataFrame, minutes: int) -> DataFrame:
    """Pairs of uses of a card in different states, at most ``minutes`` apart, with at least one use in ``new``.

    ``new`` and ``earlier`` hold distinct uses and share none. Two uses of a pair lie in the
    same slot of time or in neighbouring ones, so they meet by card and slot: a card with very
    many uses is spread over its slots, and only ``earlier`` uses near a new one take part.
    The number of tasks follows that of the new uses.
    """
    tasks = new.count() // USES_PER_TASK + 1
    slot = _slot(minutes)
    fresh = new.select(*USE, slot.alias("slot"))
    near = fresh.select("card_id", F.explode(F.array(*(F.col("slot") + d for d in (-1, 0, 1)))).alias("slot")).distinct()
    known = earlier.select(*USE, slot.alias("slot")).join(near, ["card_id", "slot"], "left_semi")
    uses = fresh.withColumn("is_new", F.lit(True)).unionByName(known.withColumn("is_new", F.lit(False)))
    first = uses.select("card_id", F.explode(F.array(F.col("slot"), F.col("slot") + 1)).alias("slot"), F.col("date").alias("first_date"),
                        F.col("merchant_state").alias("first_state"), F.col("is_new").alias("first_new"))
    second = uses.withColumnsRenamed({"date": "second_date", "merchant_state": "second_state"})
    apart = microseconds_between(F.col("first_date"), F.col("second_date"))
    in_order = (apart > 0) | ((apart == 0) & (F.col("first_state") < F.col("second_state")))
    return first.repartition(2 * tasks, "card_id", "slot").join(second.repartition(2 * tasks, "card_id", "slot"), ["card_id", "slot"]).where(
        (F.col("first_new") | F.col("is_new")) & (F.col("first_state") != F.col("second_state")) & in_order & (apart <= minutes * 60_000_000)
    ).select("card_id", "first_date", "first_state", "second_date", "second_state")
