"""Feed validation and ingest on invented bursts. Every value is made up for the tests,
including the deliberately malformed times, prices and labels."""

import datetime as dt
from decimal import Decimal as D

from tests import fixtures as fx
from tillroll import schemas
from tillroll.operators import feed

RECV = dt.datetime(2024, 4, 1, 10, 0, 0)


def line(batch, no, received=RECV, ts="2024-04-01 09:59:00", customer=1, product=1, rep=1,
         qty=1, price=100.0, discount=0.1, cost=60.0, status="Completed", channel="Online"):
    return (batch, no, received, ts, customer, product, rep, qty, price, discount, cost,
            status, channel)


def make_feed(spark, rows):
    return spark.createDataFrame(rows, schemas.SALE_FEED)


def dims(spark):
    return {"products": fx.products(spark), "customers": fx.customers(spark),
            "sales_reps": fx.reps(spark)}


def test_rules_name_every_broken_column(spark):
    rows = [
        line(1, 1, ts=None),
        line(2, 1, ts="2024-02-30 10:00:00"),
        line(3, 1, ts="31/12/2024 10:00"),
        line(4, 1, status="S" * 21, channel="C" * 31),
        line(5, 1, price=100_000_000.0),
        line(6, 1, price=99_999_999.99, qty=500),
        line(7, 1, discount=None, status=None, channel=None),
        line(8, 1, qty=None, cost=None),
    ]
    got = {(r.batch_id, r.rule) for r in feed.feed_violations(make_feed(spark, rows)).collect()}
    assert got == {(1, "null:sale_ts"), (2, "format:sale_ts"), (3, "format:sale_ts"),
                   (4, "length:status"), (4, "length:channel"), (5, "overflow:unit_price"),
                   (6, "overflow:revenue"), (6, "overflow:profit"), (8, "null:quantity"),
                   (8, "null:cost_price")}


def test_earliest_copy_of_a_redelivered_line_counts(spark):
    later = RECV + dt.timedelta(hours=2)
    rows = [line(1, 1), line(1, 1), line(1, 1, received=later, qty=7)]
    out = feed.feed_lines(make_feed(spark, rows)).collect()
    assert len(out) == 1 and out[0].received_at == RECV and out[0].quantity == 1


def test_defaults_fill_only_omissions(spark):
    rows = [line(1, 1, discount=None, status=None, channel=None),
            line(1, 2, status="", channel="online ")]
    out = {r.line_no: r for r in feed.feed_defaults(make_feed(spark, rows)).collect()}
    assert (out[1].discount, out[1].status, out[1].channel) == (0.0, "Completed", "Direct")
    assert (out[2].status, out[2].channel) == ("", "online ")


def test_a_bad_line_rejects_its_whole_burst(spark):
    rows = [line(1, 1), line(1, 2, customer=99), line(2, 1), line(2, 2, qty=-3)]
    verdicts = feed.line_verdicts(make_feed(spark, rows), dims(spark))
    accepted = feed.accepted_lines(verdicts).collect()
    assert sorted((r.batch_id, r.line_no) for r in accepted) == [(2, 1), (2, 2)]
    neg = [r for r in accepted if r.line_no == 2][0]
    assert neg.revenue == D("-270.00")
    rejected = feed.rejected_batches(make_feed(spark, rows), dims(spark)).collect()
    assert [(r.batch_id, r.lines, r.bad_lines, r.rules) for r in rejected] == \
        [(1, 2, 1, ["orphan:customer_id"])]


def test_late_lines_report_delay(spark):
    rows = [line(1, 1, ts="2024-04-01 08:59:59"), line(2, 1, ts="2024-04-01 09:00:00"),
            line(3, 1, ts="bad")]
    out = feed.late_lines(make_feed(spark, rows)).collect()
    assert [(r.batch_id, r.delay_seconds) for r in out] == [(1, 3601)]
