"""Alerts for promised callbacks that nobody made in time, raised by timers on keyed stream state.

Two stateful steps follow each other. The first remembers who an activity was
with, since only its first row counts for that. The second keeps the contacts
of one customer within one span of time, and a timer for each promised
callback: when it expires without another contact, the alert is written, even
if nothing more is ever heard of the customer.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from repdesk.functions.text import norm_outcome
from repdesk.sources.versioned import append_part, read_parts
from repdesk.streaming.feeds import feed, fresh_root, run_available

ALERTS = "activity_id bigint, rep_id bigint, account_id bigint, lead_uid string, due_at timestamp, alert_at timestamp"
HOUR_US = 3_600_000_000
DAY_MS = 86_400_000
TIES_MS = 1000   # rows logged in the same instant may come in different micro-batches

ID_BITS = 6      # ids of activities count up, so 64 neighbours share one state entry

VERSION = "activity_id bigint, rep_id bigint, account_id bigint, lead_uid string, occurred bigint, first_logged bigint, logged bigint, logged_at timestamp, callback boolean, opens boolean"
ALERT = "activity_id bigint, rep_id bigint, account_id bigint, lead_uid string, due bigint, alert bigint"
Version, Alert = (Row(*[c.split()[0] for c in columns.split(", ")]) for columns in (VERSION, ALERT))


class FirstRows(StatefulProcessor):
    """Gives all rows of an activity the rep, customer and times of its first one."""

    def __init__(self, keep_days: int):
        self.keep_ms = keep_days * DAY_MS

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.first = handle.getValueState("first", "rows array<struct<activity_id: bigint, rep_id: bigint, account_id: bigint, lead_uid: string, occurred: bigint, logged: bigint>>")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        kept = self.first.get()
        first = {r[0]: tuple(r) for r in kept[0]} if kept else {}
        before = len(first)
        for r in sorted({(r.activity_id, r.logged): r for r in rows}.values(), key=lambda r: r.logged):
            opens = r.activity_id not in first
            if opens:
                first[r.activity_id] = (r.activity_id, r.rep_id, r.account_id, r.lead_uid, r.occurred, r.logged)
            yield Version(*first[r.activity_id], r.logged, r.logged_at, r.callback, opens)
        if len(first) > before:
            self._keep(list(first.values()), new=not before)

    def _keep(self, rows: list[tuple], new: bool) -> None:
        self.first.update((rows,))
        if new:
            self.handle.registerTimer(min(r[5] for r in rows) // 1000 + self.keep_ms)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        since = (timerValues.getCurrentWatermarkInMs() - self.keep_ms) * 1000 + 999
        kept = self.first.get()
        young = [tuple(r) for r in kept[0] if r[5] > since] if kept else []
        if young:
            self._keep(young, new=True)
        else:
            self.first.clear()
        return iter([])

    def close(self) -> None:
        pass


class OpenPromises(StatefulProcessor):
    """The contacts of a customer in one span, and the promises made in it that are not judged yet."""

    def __init__(self, window: int, span: int, keep_days: int):
        self.window, self.span, self.keep_ms = window, span, keep_days * DAY_MS

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # judge_ms is the timer of a promise; it is null for contacts of the next span
        self.rows = handle.getListState("rows", "activity_id bigint, rep_id bigint, account_id bigint, lead_uid string, occurred bigint, alert bigint, "
                                                "logged bigint, callback boolean, opens boolean, judge_ms bigint")
        self.judged = handle.getValueState("judged", "until bigint")

    def _ends(self, key: Any) -> int:
        """When no row of the span can arrive any more."""
        return ((key[2] + 1) * self.span + self.window) // 1000 + self.keep_ms

    def _judged_until(self) -> int:
        judged = self.judged.get()
        return judged[0] if judged else -1

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        until, added, timers = self._judged_until(), [], {self._ends(key)}
        for r in rows:
            judge = max(r.alert // 1000 - TIES_MS, until + 1) if r.own else None
            added.append((r.activity_id, r.rep_id, r.account_id, r.lead_uid, r.occurred, r.alert, r.logged, r.callback, r.opens, judge))
            if r.own and r.callback:
                timers.add(judge)
        self.rows.appendList(added)
        for at in timers:
            self.handle.registerTimer(at)
        return iter([])

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        expired, now, until = expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs(), self._judged_until()
        if expired > until:   # one pass judges all promises that are due, so their other timers find nothing left
            yield from self._judge(until, now)
            self.judged.update((now,))
        if expired >= self._ends(key):
            self.rows.clear()
            self.judged.clear()

    def _judge(self, until: int, now: int) -> Iterator[Row]:
        rows = list(self.rows.get())
        latest: dict[int, Any] = {}
        for r in rows:
            activity, alert, logged, judge = r[0], r[5], r[6], r[9]
            if judge is not None and until < judge <= now and logged <= alert and (activity not in latest or logged > latest[activity][6]):
                latest[activity] = r
        due = [r for r in latest.values() if r[7]]
        contacts = sorted((r[4], r[6], r[0]) for r in rows if r[8]) if due else []
        for activity, rep, account, lead, occurred, alert, *_ in due:
            if not answered(contacts, activity, occurred, occurred + self.window, alert):
                yield Alert(activity, rep, account, lead, occurred + self.window, alert)

    def close(self) -> None:
        pass


def answered(contacts: list[tuple[int, int, int]], activity: int, after: int, up_to: int, known_by: int) -> bool:
    """Whether another activity lies in the time given and was logged by ``known_by``; contacts are sorted (occurred, logged, id)."""
    for occurred, logged, other in contacts[bisect_right(contacts, after, key=lambda c: c[0]):]:
        if occurred > up_to:
            return False
        if other != activity and logged <= known_by:
            return True
    return False


def callback_alerts(activities: DataFrame, hours: int = 72, keep_days: int = 60) -> DataFrame:
    """One row per activity that promised a callback after which nobody contacted the customer within ``hours``.

    ``activities`` is a stream in the order of ``logged_at``, which is also its
    clock. A promise is judged once, when its time runs out, or when it is
    logged if that is later. What is logged afterwards changes nothing. State
    is dropped ``keep_days`` after an activity; rows logged later than that
    after they occurred are ignored. Activities without a customer are too.

    A customer's state is split into spans four times as long as the deadline.
    A contact belongs to its own span and, if it is near the beginning, also to
    the one before, whose promises it can keep.
    """
    window, span = hours * HOUR_US, 4 * hours * HOUR_US
    rows = (activities.filter(F.col("logged_at") <= F.col("occurred_at") + F.make_dt_interval(F.lit(keep_days)))
            .withWatermark("logged_at", f"{TIES_MS} milliseconds")
            .select("activity_id", "rep_id", "account_id", "lead_uid", F.unix_micros("occurred_at").alias("occurred"), F.unix_micros("logged_at").alias("logged"),
                    "logged_at", (norm_outcome("outcome") == "callback").alias("callback")))
    known = rows.withColumn("ids", F.shiftright("activity_id", ID_BITS)).groupBy("ids").transformWithState(
        FirstRows(2 * keep_days), VERSION, "append", "eventtime", eventTimeColumnName="logged_at")

    at = F.floor(F.col("occurred") / F.lit(span))
    spans = F.when(F.col("opens"), F.array_distinct(F.array(at, F.floor((F.col("occurred") - window) / F.lit(span))))).otherwise(F.array(at))
    by_span = (known.filter("account_id IS NOT NULL OR lead_uid IS NOT NULL")
               .withColumn("alert", F.greatest(F.col("occurred") + window, "first_logged")).filter("logged <= alert")
               .select("*", F.explode(spans).alias("span"), F.when(F.col("account_id").isNull(), F.col("lead_uid")).alias("lead"))
               .withColumn("own", F.col("span") == at))
    due = by_span.groupBy("account_id", "lead", "span").transformWithState(OpenPromises(window, span, keep_days), ALERT, "append", "eventtime")
    return due.select("activity_id", "rep_id", "account_id", "lead_uid", F.timestamp_micros("due").alias("due_at"), F.timestamp_micros("alert").alias("alert_at"))


def stream_callback_alerts(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None) -> None:
    """Judge the promises that ran out with the activities available in ``source``, and add their alerts to the table at ``root``.

    Timers need the RocksDB state store, which is set for this stream only.
    """
    setting, store = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    before = spark.conf.get(setting)
    spark.conf.set(setting, store)
    try:
        run_available(callback_alerts(feed(spark, source, "activities", files_per_trigger)),
                      lambda df, batch_id: append_part(df, os.path.join(root, "alerts"), batch_id + 1), os.path.join(root, "_checkpoint"))
    finally:
        spark.conf.set(setting, before)


def callback_alerts_table(spark: SparkSession, root: str) -> DataFrame:
    return read_parts(spark, os.path.join(root, "alerts"), ALERTS)


def stream_callback_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_root(spark, "stream_callback_alerts")
    stream_callback_alerts(spark, base, root)
    return callback_alerts_table(spark, root)


STREAM_CALLBACK_ALERTS_SQL = """
WITH f AS (SELECT activity_id, arg_min(struct_pack(r := rep_id, a := account_id, l := lead_uid, o := occurred_at), logged_at) AS v, min(logged_at) AS logged_at
           FROM activities GROUP BY 1),
a AS (SELECT activity_id, v.r AS rep_id, v.a AS account_id, v.l AS lead_uid, v.o AS occurred_at, logged_at, v.o + INTERVAL 72 HOUR AS due_at,
             greatest(v.o + INTERVAL 72 HOUR, logged_at) AS alert_at, coalesce(CAST(v.a AS VARCHAR), 'lead ' || v.l) AS customer FROM f),
j AS (SELECT a.activity_id, arg_max(lower(trim(outcome)), x.logged_at) AS outcome
      FROM a JOIN activities x ON x.activity_id = a.activity_id AND x.logged_at <= a.alert_at GROUP BY 1)
SELECT activity_id, rep_id, account_id, lead_uid, due_at, alert_at FROM a JOIN j USING (activity_id)
WHERE outcome = 'callback' AND customer IS NOT NULL AND alert_at <= (SELECT max(logged_at) FROM activities)
  AND NOT EXISTS (SELECT 1 FROM a b WHERE b.customer = a.customer AND b.activity_id <> a.activity_id
                  AND b.occurred_at > a.occurred_at AND b.occurred_at <= a.due_at AND b.logged_at <= a.alert_at)
"""
