"""Skew-safe numbering, ranking and per-key picks against their one-window equivalents."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gemline.operators.common import first_row_per_key, rank_within, sequence_within


def _skewed(spark, n=3000, seed=7):
    # one group holds about a third of the rows, one key inside it repeats often, and keys can be null
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = 0 if i % 3 == 0 else (None if i % 97 == 0 else rnd.randint(1, 40))
        a = None if i % 53 == 0 else (5 if i % 7 == 0 else rnd.randint(0, 30))
        b = None if i % 41 == 0 else rnd.randint(0, 4)
        rows.append((i, g, a, b))
    return spark.createDataFrame(rows, "id int, g int, a int, b int").repartition(5)


def test_rank_within_matches_rank_window_nulls_last(spark):
    df = _skewed(spark)
    w = Window.partitionBy("g").orderBy(F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last())
    want = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(w)).collect()}
    got = {r.id: r.rk for r in rank_within(df, ["g"], ["a", "b"], "rk").collect()}
    assert got == want


def test_rank_within_nulls_first_and_all_ties(spark):
    df = _skewed(spark).withColumn("a", F.when(F.col("g") == 0, F.lit(1)).otherwise(F.col("a")))
    w = Window.partitionBy("g").orderBy(F.col("a").asc_nulls_first())
    want = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(w)).collect()}
    got = {r.id: r.rk for r in rank_within(df, ["g"], ["a"], "rk", nulls_last=False).collect()}
    assert got == want
    assert {r for i, r in got.items() if i % 3 == 0} == {1}


def test_ranks_per_distinct_key_count_their_rows(spark):
    df = _skewed(spark)
    want = {(r.g, r.a, r.rk, r.n) for r in rank_within(df, ["g"], ["a"], "rk").groupBy("g", "a", "rk").agg(F.count("*").alias("n")).collect()}
    got = [tuple(r) for r in rank_within(df, ["g"], ["a"], "rk", distinct=True).collect()]
    assert len(got) == len(want) and set(got) == want


def test_sequence_within_numbers_each_group_densely(spark):
    df = _skewed(spark)
    got = sequence_within(df, ["g"], ["id"]).collect()
    assert len(got) == df.count()
    by_group: dict = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.id, r.seq))
    for rows in by_group.values():
        rows.sort()
        assert [s for _, s in rows] == list(range(1, len(rows) + 1))


def test_first_row_per_key_picks_the_smallest_and_largest_order(spark):
    df = _skewed(spark)
    brute_min, brute_max = {}, {}
    for r in df.collect():
        key = (r.a is not None, r.a, r.id)
        if r.g not in brute_min or key < brute_min[r.g][0]:
            brute_min[r.g] = (key, r.id)
        if r.g not in brute_max or key > brute_max[r.g][0]:
            brute_max[r.g] = (key, r.id)
    first = {r.g: r.id for r in first_row_per_key(df, ["g"], ["a", "id"]).collect()}
    last = {r.g: r.id for r in first_row_per_key(df, ["g"], ["a", "id"], descending=True).collect()}
    assert first == {g: v[1] for g, v in brute_min.items()}
    assert last == {g: v[1] for g, v in brute_max.items()}
    assert first_row_per_key(df, ["g"], ["a", "id"]).columns == df.columns


def test_range_join_matches_brute_force(spark):
    from decimal import Decimal

    from gemline.operators.common import range_join

    rnd = random.Random(3)
    left = spark.createDataFrame(
        [(i, 1 if i % 3 else 2, None if i % 29 == 0 else Decimal(rnd.randint(1, 600)) / 100) for i in range(400)],
        "id int, co_idn int, crtwt decimal(8,2)")
    bands = spark.createDataFrame([(1, Decimal("0.01"), Decimal("0.99"), 1), (1, Decimal("1.00"), Decimal("2.49"), 2),
                                   (1, Decimal("2.50"), Decimal("5.99"), 3), (2, Decimal("0.50"), Decimal("3.00"), 9),
                                   (2, Decimal("4.00"), Decimal("3.00"), 8)],
                                  "co_idn int, lo decimal(8,2), hi decimal(8,2), code int")
    brute = {}
    for r in left.collect():
        hits = [b.code for b in bands.collect() if b.co_idn == r.co_idn and r.crtwt is not None
                and b.lo <= r.crtwt <= b.hi]
        brute[r.id] = sorted(hits) or [None]

    def codes(df):
        out: dict = {}
        for r in df.collect():
            out.setdefault(r.id, []).append(r.code)
        return {k: sorted(v, key=lambda x: (x is None, x)) for k, v in out.items()}

    assert codes(range_join(left, bands, ["co_idn"], "crtwt", "lo", "hi")) == brute


def test_slices_agree_without_exchange_reuse(spark):
    # every read of a range repartition samples its own bounds; the slice table must be read once
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(0, 60000, numPartitions=6).select(
            (F.col("id") % 3 == 0).cast("int").alias("g"), (F.xxhash64("id") % 5000).alias("a"), "id")
        w = Window.partitionBy("g").orderBy("a")
        want = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(w)).collect()}
        assert {r.id: r.rk for r in rank_within(df, ["g"], ["a"], "rk").collect()} == want
        seq = sequence_within(df, ["g"], ["a", "id"]).collect()
        wn = Window.partitionBy("g").orderBy("a", "id")
        assert {r.id: r.seq for r in seq} == {r.id: r.s for r in df.withColumn("s", F.row_number().over(wn)).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_ordered_report_counts_nulls_as_largest(spark):
    from gemline.operators.common import ordered_report

    df = spark.createDataFrame([(1, 5), (1, None), (2, 7), (None, 1), (1, 9)], "k int, v int")
    assert [tuple(r) for r in ordered_report(df, [("k", False), ("v", True)]).collect()] == [
        (1, None), (1, 9), (1, 5), (2, 7), (None, 1)]
