"""Channel attribution on hand-built contact histories."""

import pytest

from repdesk.plans.attribution import channel_attribution

ACTIVITY = "activity_id bigint, account_id bigint, occurred_at timestamp, logged_at timestamp, outcome string, channel string"
INVOICE = "invoice_id bigint, account_id bigint, issued_at timestamp, status string, doc_type string"


def _tables(spark, contacts, sales):
    a = spark.createDataFrame([(i, acc, at, out, ch) for i, (acc, at, out, ch) in enumerate(contacts)], "i bigint, acc bigint, at int, o string, c string")
    s = spark.createDataFrame([(i, acc, at) for i, (acc, at) in enumerate(sales)], "i bigint, acc bigint, at int")
    return (a.selectExpr("i activity_id", "acc account_id", "timestamp_seconds(at) occurred_at", "timestamp_seconds(at) logged_at", "o outcome", "c channel"),
            s.selectExpr("i invoice_id", "acc account_id", "timestamp_seconds(at) issued_at", "'issued' status", "'FAC' doc_type"))


def test_shares_follow_the_removal_of_a_channel(spark):
    """Paths: call > sold, call > unsold, visit > call > sold. Unreached contacts, the walk-in account and sales without contact don't count."""
    contacts = [(2, 10, "sale", "call"), (2, 30, " Interested", "call"), (3, 10, "callback", "visit"), (3, 20, "sale", "call"),
                (3, 5, "busy", "visit"), (1, 5, "sale", "visit"), (None, 5, "sale", "visit")]
    sales = [(2, 10), (3, 25), (3, 26), (1, 9), (4, 7)]
    found = {r.channel: r for r in channel_attribution(*_tables(spark, contacts, sales)).collect()}
    assert {c: (r.contacts, r.sold_paths) for c, r in found.items()} == {"call": (3, 2), "visit": (1, 1)}
    assert found["call"].removal_effect == pytest.approx(1) and found["visit"].removal_effect == pytest.approx(1 / 3)
    assert found["call"].share == pytest.approx(0.75) and found["visit"].share == pytest.approx(0.25)


def test_no_sale_gives_no_share(spark):
    row = channel_attribution(*_tables(spark, [(2, 10, "sale", "call")], [(5, 1)])).first()
    assert (row.contacts, row.sold_paths, row.removal_effect, row.share) == (1, 0, None, None)


def test_no_contacts(spark):
    a, s = _tables(spark, [(2, 10, "busy", "call")], [(2, 11)])
    assert channel_attribution(a, s).isEmpty()
