"""Properties of validation and the summary on generated lines (all values made up)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardsieve.constants import RAW_FIELDS
from cardsieve.operators import summary, validation
from cardsieve.sources import read_submission_files
from rows import submission_frame

AMOUNTS = st.one_of(st.none(), st.sampled_from(
    ["$1.00", "$-2.50", "0", "$0.00 ", "1,000.00", "(3.00)", "NaN", "n/a", "$-0.00", " 7 "]))
TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "a", "ONLINE", "online", "58102.0", "2134"]))
DATES = st.one_of(st.none(), st.sampled_from(
    ["2024-01-05 09:30:00", "2024-02-30 10:00:00", "2024-01-05", "01/05/2024 09:30", "x"]))
ERRORS = st.one_of(st.none(), st.sampled_from(
    ["Insufficient Balance", " Insufficient Balance", "Bad PIN,Insufficient Balance"]))
FILES = st.sampled_from([("landing/1_1.csv", dt.datetime(2024, 1, 1)),
                         ("landing/1_1.csv", dt.datetime(2024, 2, 1)),
                         ("landing/2_1.csv", dt.datetime(2024, 1, 1))])


@st.composite
def line_rows(draw):
    path, landed = draw(FILES)
    values = {f: draw(TEXT) for f in RAW_FIELDS}
    values.update(amount=draw(AMOUNTS), date=draw(DATES), errors=draw(ERRORS))
    return (path, landed, *[values[f] for f in RAW_FIELDS])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line_rows(), min_size=0, max_size=40))
def test_counter_invariants(spark, rows):
    tagged = validation.tag_reject_reason(read_submission_files(submission_frame(spark, rows)))
    counters = summary.version_counters(tagged).collect()
    assert sum(c.n_lines for c in counters) == len(rows)
    for c in counters:
        assert c.accepted + c.rejected == c.n_lines
        assert (c.rejected_amount + c.rejected_client_id + c.rejected_date
                + c.rejected_card_id) == c.rejected
        assert c.chip_valid + c.chip_invalid == c.accepted
        assert c.zip_valid + c.zip_invalid == c.accepted
        assert c.state_valid + c.state_invalid + c.state_unknown == c.accepted


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line_rows(), min_size=1, max_size=40))
def test_many_files_equal_each_file_alone(spark, rows):
    def counts(frame_rows):
        tagged = validation.tag_reject_reason(read_submission_files(submission_frame(spark, frame_rows)))
        return {(c.file_id, c.landed_at): tuple(c[2:]) for c in summary.version_counters(tagged).collect()}

    together = counts(rows)
    alone = {}
    for key in {(r[0], r[1]) for r in rows}:
        alone.update(counts([r for r in rows if (r[0], r[1]) == key]))
    assert together == alone
