"""Travel alerts on made-up lines that arrive out of order, and after a stop."""

import datetime as dt

import pytest

from cardsieve.streaming.card_travel import CardTravelAlerts
from rows import STANDARD_HEADER, T0, line
from tablesets import write_table

LATER = T0 + dt.timedelta(days=90)


def use(at, state, card="7", chip="Chip", **more):
    return line(date=f"2024-{at}:00", merchant_state=state, card_id=card, use_chip=chip, **more)


FIRST = [
    use("01-31 23:30", "ND"), use("01-31 23:30", "ND"), use("02-10 10:00", "ND"), use("02-10 10:00", "AZ"),
    use("02-12 10:00", "ND"), use("02-12 11:01", "MN"),        # a minute too late
    use("02-13 10:00", "ND"), use("02-13 10:20", "MN", card="8"),
    use("02-14 10:00", "ND"), use("02-14 10:20", "MN", chip="ONLINE"), use("02-14 10:20", "SD", chip=None),
    use("02-14 10:20", None), use("02-14 10:20", "WI", amount="$-5.00"), use("02-30 10:00", "ND"), use("02-30 10:00", "MN")]
SECOND = [use("02-01 00:30", "MN", landed_at=LATER), use("01-31 23:30", "ND", landed_at=LATER)]
THIRD = [use("01-31 23:00", "WI", landed_at=LATER)]
WANTED = sorted([
    ("7", "01-31 23:30", "ND", "02-01 00:30", "MN"), ("7", "02-10 10:00", "AZ", "02-10 10:00", "ND"),
    ("7", "01-31 23:00", "WI", "01-31 23:30", "ND")])


def _rows(alerts):
    return sorted((r[0], f"{r[1]:%m-%d %H:%M}", r[2], f"{r[3]:%m-%d %H:%M}", r[4]) for r in alerts.collect())


def _listing(spark, base):
    write_table(spark, base, "landed_files", [[("landing/20519_1.csv", 9, at, STANDARD_HEADER) for at in (T0, LATER)]])


@pytest.mark.parametrize("chunks", [[FIRST, SECOND, THIRD], [THIRD, SECOND, FIRST], [FIRST + SECOND + THIRD]])
def test_any_order_of_arrival(spark, scratch, chunks):
    base = f"{scratch}/tables"
    _listing(spark, base)
    write_table(spark, base, "submission_rows", chunks)
    job = CardTravelAlerts(spark, base, f"{scratch}/run")
    job.run(max_files_per_trigger=1)
    assert _rows(job.alerts()) == WANTED


@pytest.mark.parametrize("stop_before", [True, False])
def test_stopped_trigger_loses_and_repeats_nothing(spark, scratch, monkeypatch, stop_before):
    base = f"{scratch}/tables"
    _listing(spark, base)
    write_table(spark, base, "submission_rows", [FIRST])
    CardTravelAlerts(spark, base, f"{scratch}/run").run()
    write_table(spark, base, "submission_rows", [SECOND + THIRD])
    take = CardTravelAlerts.take

    def stopping(self, rows, batch_id):
        if not stop_before:
            take(self, rows, batch_id)
        raise RuntimeError("stopped in the trigger")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped in the trigger"):
        patched.setattr(CardTravelAlerts, "take", stopping)
        CardTravelAlerts(spark, base, f"{scratch}/run").run()
    job = CardTravelAlerts(spark, base, f"{scratch}/run")
    job.run()
    assert _rows(job.alerts()) == WANTED


def test_the_number_of_tasks_follows_the_uses(spark, monkeypatch):
    from cardsieve.operators import card_travel
    monkeypatch.setattr(card_travel, "USES_PER_TASK", 10)
    lines = [(f"{n % 4}", f"2024-01-05 09:{n % 60:02d}:00", "ND" if n % 2 else "SD", "Chip", "-") for n in range(120)]
    tagged = spark.createDataFrame(lines, "card_id string, date string, merchant_state string, use_chip string, reject_reason string")
    uses = card_travel.in_person_uses(tagged)
    assert uses.rdd.getNumPartitions() == 13 and uses.count() == len({line[:3] for line in lines})
