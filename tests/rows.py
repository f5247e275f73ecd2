"""Small hand-made inputs for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from cardsieve import schemas
from cardsieve.constants import RAW_FIELDS

STANDARD_HEADER = ",".join(RAW_FIELDS)
T0 = dt.datetime(2024, 1, 10, 8, 0, 0)


def line(path="landing/20519_1.csv", landed_at=T0, **fields):
    base = dict(id="1", date="2024-01-05 09:30:00", client_id="11", card_id="21", amount="$14.50",
                use_chip="Chip", merchant_id="20519", merchant_city="Fargo", merchant_state="ND",
                zip="58102.0", mcc="5411", errors=None)
    base.update(fields)
    return (path, landed_at, *[base[f] for f in RAW_FIELDS])


def submission_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.SUBMISSION_ROWS)


def landed_frame(spark, rows):
    """rows: (path, size_bytes, landed_at, header)."""
    return spark.createDataFrame(rows, schemas.LANDED_FILES)


# The golden file: 20 lines of one submission, with its expected verdicts.
GOLDEN = [
    dict(id="1"),
    dict(id="2", amount="$0.00", zip="58102"),
    dict(id="3", amount="$-7.00"),
    dict(id="4", amount="$-7.00", errors="Insufficient Balance"),
    dict(id="5", amount="$-7.00", errors="Bad PIN,Insufficient Balance"),
    dict(id="6", amount=None, errors="Insufficient Balance"),
    dict(id="7", amount="$1,200.50"),
    dict(id="8", client_id=None, amount="$5.00"),
    dict(id="9", date="01/05/2024", amount="$5.00"),
    dict(id="10", date=None, amount="$5.00"),
    dict(id="11", card_id=None, amount="$5.00"),
    dict(id="12", date=None, client_id=None, card_id=None, amount="abc"),
    dict(id="13", date="bad", client_id=None, card_id=None, amount="$5.00"),
    dict(id="14", date="2024-01-05T09:30:00", card_id=None, amount="$5.00"),
    dict(id="15", amount="$5.00", use_chip="Online", merchant_city="ONLINE", merchant_state=None, zip=None),
    dict(id="16", amount="$5.00", merchant_state=None),
    dict(id="17", amount="$5.00", merchant_city=None, merchant_state=None),
    dict(id="18", amount="$5.00", merchant_city="Boston", merchant_state="MA", zip="2134.0"),
    dict(id="19", amount="$5.00", use_chip=None),
    dict(id="20", amount="$5.00", merchant_city="online", merchant_state=None),
]

GOLDEN_SUMMARY = {
    ("Records", 9, 11),
    ("Rejected due to Invalid Amount", 5, None),
    ("Rejected due to Invalid client_id", 2, None),
    ("Rejected due to Invalid Date", 3, None),
    ("Rejected due to Invalid card_id", 1, None),
    ("Chip", 8, 1),
    ("ZipCode", 7, 2),
    ("Merchant State", 6, 2),
}
