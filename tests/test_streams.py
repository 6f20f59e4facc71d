"""Stream jobs: results against reference SQL, and restarts from the checkpoint repeating nothing."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gemline.operators.common import running_max_before
from gemline.plans import streams
from gemline.sources.tables import table_path
from gemline.streaming import feed_changes, fx_guard
from tests.conftest import data_root, rows_of, same_bag, sql_rows

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_fx_guard_stream_matches_reference_sql(spark, scale):
    root = data_root(scale)
    assert same_bag(rows_of(streams.stream_fx_guard(spark, root)), sql_rows(root, streams.STREAM_FX_GUARD_SQL))


@pytest.mark.parametrize("scale", SCALES)
def test_feed_changes_stream_matches_reference_sql(spark, scale):
    root = data_root(scale)
    assert same_bag(rows_of(streams.stream_feed_changes(spark, root)), sql_rows(root, streams.stream_feed_changes_sql()))


@pytest.mark.parametrize("scale", SCALES)
def test_unanswered_requests_stream_matches_reference_sql(spark, scale):
    root = data_root(scale)
    assert same_bag(rows_of(streams.stream_unanswered_requests(spark, root)),
                    sql_rows(root, streams.stream_unanswered_requests_sql()))


@pytest.mark.parametrize("scale", SCALES)
def test_matched_responses_match_reference_sql(spark, scale):
    root = data_root(scale)
    assert same_bag(rows_of(streams.stream_request_responses(spark, root)), sql_rows(root, streams.stream_request_responses_sql()))


def _landing(spark, root, table, key, parts):
    """Split a table by ``key`` into ``parts`` files landing one after another in a new folder."""
    folder = tempfile.mkdtemp(prefix=f"landing-{table}-")
    src = spark.read.parquet(table_path(root, table))
    cuts = src.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    files = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(key) > lo)
        if hi is not None:
            cond = cond & (F.col(key) <= hi)
        files.append(src.filter(cond))
    return folder, files


@pytest.mark.parametrize("job,table,key", [
    ("stream_fx_guard", "fx_quotes", "poll_id"),
    ("stream_feed_changes", "stock_changes", "change_id"),
    ("stream_unanswered_requests", "appl_access_log", "access_log_idn"),
    ("stream_request_responses", "appl_access_log", "access_log_idn"),
])
def test_restart_from_checkpoint_repeats_nothing(spark, job, table, key):
    root = data_root("sf0.001")
    folder, parts = _landing(spark, root, table, key, 4)
    out_dir = tempfile.mkdtemp(prefix=f"{job}-")
    run = getattr(streams, job)
    # the job reads table_path(root, table); point it at a folder that holds only the landing folder
    staged = tempfile.mkdtemp(prefix="tables-")
    os.symlink(folder, table_path(staged, table))
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(folder)
    run(spark, staged, out_dir=out_dir, max_files=1)
    for p in parts[2:]:
        p.coalesce(1).write.mode("append").parquet(folder)
    resumed = rows_of(run(spark, staged, out_dir=out_dir, max_files=1))
    once = rows_of(run(spark, root))
    assert same_bag(resumed, once)
    keys = [r[0] for r in resumed] if job != "stream_feed_changes" else [(r[0], r[1]) for r in resumed]
    assert len(keys) == len(set(keys))


def test_late_quote_changes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="quotes-")
    t0 = dt.datetime(2024, 1, 1, 12)
    rows = [(1, 1, "INR", t0, Decimal("70.00")), (2, 1, "INR", t0 - dt.timedelta(hours=1), Decimal("90.00")),
            (3, 1, "INR", t0 + dt.timedelta(hours=1), Decimal("71.00")), (4, 1, "INR", t0, Decimal("71.10")),
            (5, 1, "INR", t0 + dt.timedelta(hours=2), Decimal("75.00"))]
    spark.createDataFrame(rows, "poll_id bigint, co_idn int, currency string, ts timestamp_ntz, rate decimal(10,4)") \
        .coalesce(1).write.parquet(table_path(folder, "fx_quotes"))
    out_dir = tempfile.mkdtemp(prefix="guard-")
    got = {r.poll_id: r.outcome for r in streams.stream_fx_guard(spark, folder, out_dir=out_dir).collect()}
    assert got == {1: "accepted", 2: "late", 3: "accepted", 4: "late", 5: "rejected"}
    hist = {r.poll_id: (r.valid_to, r.stt) for r in streams.stream_fx_history(spark, folder, out_dir=out_dir).collect()}
    assert hist == {1: (t0 + dt.timedelta(hours=1), 0), 3: (None, 1)}


def test_running_max_before_any_partitioning(spark):
    data = [(i, (i * 37) % 11) for i in range(200)] + [(50, (50 * 37) % 11)]
    df = spark.createDataFrame(data, "k bigint, v bigint").repartition(7)
    got = {r.k: r.m for r in running_max_before(df, "k", "v", "m", distinct=True).collect()}
    best, expected = None, {}
    for k, v in sorted(set(data)):
        expected[k] = best
        best = v if best is None else max(best, v)
    assert got == expected


def test_quotes_in_shuffled_files_are_judged_in_poll_order(spark):
    """Many small files that hold the quotes in no order, named by a URI, give what one file gives."""
    root = data_root("sf0.001")
    staged = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(table_path(root, "fx_quotes")).repartition(70).write.parquet(table_path(staged, "fx_quotes"))
    assert same_bag(rows_of(streams.stream_fx_guard(spark, f"file://{staged}")), sql_rows(root, streams.STREAM_FX_GUARD_SQL))


def test_change_delivered_again_is_not_late(spark):
    folder, out_dir = tempfile.mkdtemp(prefix="changes-"), tempfile.mkdtemp(prefix="feed-")
    t0 = dt.datetime(2024, 1, 1, 12)
    day = dt.timedelta(days=1)
    schema = "change_id bigint, co_idn int, pkt_code string, old_status string, status string, ts timestamp_ntz"
    for batch in ([(1, 1, "7", None, "MKAV", t0), (2, 1, "8", None, "MKAV", t0 + day)],
                  [(1, 1, "7", None, "MKAV", t0), (3, 1, "9", None, "MKAV", t0)]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(table_path(folder, "stock_changes"))
        late = streams.stream_feed_late_rows(spark, folder, out_dir=out_dir).collect()
    assert [r.change_id for r in late] == [3]


def test_slices_of_one_currency_agree_with_one_by_one(spark):
    """A made-up series with jumps that stay and late quotes, cut into many slices, with and without a first rate."""
    draw, t0 = random.Random(11), dt.datetime(2024, 1, 1)
    rows, rate = [], 830_000
    for k in range(600):
        rate += draw.choice((0, 900, -900, 14_000, -14_000)) + (16_000 if k % 97 == 0 else 0)
        late = draw.randint(0, 40) if k % 5 == 0 else 0
        rows.append((k, 1, "INR", t0 + dt.timedelta(minutes=k - late), draw.choice((rate, rate, rate, 0, None, rate + 40_000))))
    quotes = spark.createDataFrame(rows, "poll_id long, co_idn int, currency string, ts timestamp_ntz, rate_u long")
    schema = "co_idn int, currency string, last struct<rate_u:bigint,ts:timestamp_ntz,poll_id:bigint>"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for first in (None, (835_000, t0 + dt.timedelta(minutes=30), -5)):
            last, want = first, {}
            for poll, _, _, ts, r in rows:
                if last and ts < last[1]:
                    outcome = "late"
                elif not r:
                    outcome = "missing" if last else "no_current"
                else:
                    outcome = "accepted" if not last or fx_guard.accepts(r, last[0]) else "rejected"
                want[poll] = (outcome, last[2] if last and outcome == "accepted" else None)
                last = (r, ts, poll) if outcome == "accepted" else last
            judged = fx_guard.judge_slices(quotes, spark.createDataFrame([(1, "INR", first)] if first else [], schema))
            assert {r.poll_id: (r.outcome, r.prev_accepted) for r in judged.collect()} == want
            assert {"late", "missing", "rejected", "accepted"} <= {o for o, _ in want.values()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ended_periods_are_closed_once(spark):
    root, out_dir = data_root("sf0.001"), tempfile.mkdtemp(prefix="feed-")
    folder, parts = _landing(spark, root, "stock_changes", "change_id", 4)
    staged = tempfile.mkdtemp(prefix="tables-")
    os.symlink(folder, table_path(staged, "stock_changes"))
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(folder)
        routed = streams.stream_feed_changes(spark, staged, out_dir=out_dir)
    out = feed_changes.Outputs(spark, os.path.join(out_dir, "out"))
    closed, still_open = out.read("closed", feed_changes.PERIOD_SCHEMA), out.open_periods()[0]
    assert closed.select("_batch").distinct().count() == 4
    assert closed.count() == closed.select("pkt_code", "window_start").distinct().count()
    assert 0 < still_open.count() < 0.1 * closed.count()
    assert closed.count() + still_open.count() == routed.count()
