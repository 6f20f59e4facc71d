"""Generic building blocks shared by the business areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gemline.runtime import cut_lineage


def range_join(left: DataFrame, ranges: DataFrame, keys: Sequence[str], value: str, lo: str, hi: str,
               how: str = "left") -> DataFrame:
    """Join ``left`` to the ``ranges`` rows with equal ``keys`` whose ``[lo, hi]`` holds ``left[value]``.

    ``ranges`` must not share column names with ``left`` other than ``keys``.
    The ranges are cut into unit buckets ``floor(lo) .. floor(hi)`` and joined
    on keys and bucket, with the range test as the join condition.  This is an
    equi-join that spreads over the buckets instead of putting every row of a
    key into one nested loop.  Buckets suit ranges a few units wide, such as
    carat bands.
    """
    own = [f"_r_{k}" for k in keys]
    bucketed = (ranges.select(*[F.col(k).alias(r) for k, r in zip(keys, own)], *[c for c in ranges.columns if c not in keys])
                .filter(F.col(lo) <= F.col(hi))
                .withColumn("_r_bucket", F.explode(F.sequence(F.floor(lo).cast("bigint"), F.floor(hi).cast("bigint")))))
    cond = F.col(value).between(F.col(lo), F.col(hi)) & (F.col("_l_bucket") == F.col("_r_bucket"))
    for k, r in zip(keys, own):
        cond = cond & (F.col(k) == F.col(r))
    return (left.withColumn("_l_bucket", F.floor(F.col(value)).cast("bigint")).join(bucketed, cond, how)
            .drop("_l_bucket", "_r_bucket", *own))


def active_rows(df: DataFrame, co, **filters) -> DataFrame:
    """Rows with ``co_idn = co`` and ``stt = 1``, plus each given filter.

    A filter value that is a list, tuple or set is an IN test; any other value
    an equality test; None means the filter is absent.
    """
    cond = (F.col("co_idn") == F.lit(co)) & (F.col("stt") == 1)
    for name, value in filters.items():
        if value is None:
            continue
        if isinstance(value, (list, tuple, set, frozenset)):
            cond = cond & F.col(name).isin(list(value))
        else:
            cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the ``values`` of the row with the greatest ``order`` tuple.

    ``max_by`` over a struct is an ordinary aggregate with a map-side
    partial step, so a key with very many rows never lands whole in one task.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), ordering).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool = False
                      ) -> DataFrame:
    """The first row of each key under ``order`` (a ``LIMIT 1`` per key, for all keys at once).

    Ascending order puts nulls first, descending puts them last.  The pick is
    ``min_by``/``max_by`` over a struct of the whole row, an aggregate with a
    map-side step, so a key holding a third of all rows is reduced in every
    task before the shuffle.  Which row wins among equal ``order`` tuples is
    not fixed; give ``order`` a unique tail when it matters.
    """
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by if descending else F.min_by
    row = pick(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_row")
    picked = df.groupBy(*keys).agg(row).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
    return picked.select(*df.columns)


def ordered_report(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by ``(column, descending)`` pairs with nulls as the largest value."""
    cols = [F.col(c).desc_nulls_first() if desc else F.col(c).asc_nulls_last() for c, desc in keys]
    return df.orderBy(*cols)


def _sliced(ranged: DataFrame) -> DataFrame:
    """Tag each row of a range-partitioned frame with its slice (``_part``) and store it once.

    The slice table is read twice, by the per-slice pass and by the
    per-slice totals.  Each read of a range repartition samples its own
    bounds, so two reads could put a key into different slices; a
    checkpoint in the shared checkpoint folder makes both see the same
    slices, also after an executor is lost.
    """
    return cut_lineage(ranged.withColumn("_part", F.spark_partition_id()), ranged.sparkSession)


def time_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` cut into ranges of ``order``, the range's number in ``_part``; stored once, so that every reader
    sees the same ranges."""
    return _sliced(df.repartitionByRange(*[F.col(c) for c in order]))


def last_within(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, name: str,
                itself: bool = False, sliced: bool = False) -> DataFrame:
    """Add ``name``: the last ``value`` that is not null among the rows before each row of its group in ``order``.

    ``itself`` counts the row's own value too.  ``order`` must be unique within a group.  Each range of rows is
    scanned in a task of its own, so a group that holds a third of all rows is never in one task.  Only the last
    group of a range can go on in the next one, so one row per range hands the last value on.

    ``sliced`` says that ``df`` is ``time_slices(..., [*group, *order])`` or some rows of it.  Such rows are not cut
    again, and ``_part`` stays, so several calls share the slices.
    """
    slices = df if sliced else time_slices(df, [*group, *order])
    near = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    local = slices.withColumn("_near", F.last(value, ignorenulls=True).over(near))
    end = F.max_by(F.struct(F.struct(*group).alias("_group"), value.alias("_value")), F.struct(*group, value.isNotNull(), *order))
    ends = slices.groupBy("_part").agg(end.alias("_end")).select("_part", "_end.*")
    so_far = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    tails = ends.select(F.lead("_part").over(Window.orderBy("_part")).alias("_part"), "_group",
                        F.last("_value", ignorenulls=True).over(so_far).alias("_tail"))
    carried = F.when(F.struct(*group).eqNullSafe(F.col("_group")), F.col("_tail"))
    return (local.join(F.broadcast(tails), "_part", "left").withColumn(name, F.coalesce("_near", carried))
            .drop("_near", "_group", "_tail", *([] if sliced else ["_part"])))


def sequence_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order``, without a one-task window.

    A window partitioned only by the group would put a group that holds a
    third of all rows into one task.  Instead rows are range-partitioned on
    ``group + order``; each task numbers its own slice, and a small table of
    per-task counts (one row per task and group) gives each slice its offset.
    """
    keys = [*group, *order]
    ranged = _sliced(df.repartitionByRange(*[F.col(c) for c in keys]))
    local_w = Window.partitionBy("_part", *group).orderBy(*[F.col(c) for c in order])
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    counts = ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    offset_w = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(offset_w), F.lit(0))).drop("_n")
    # at most one row per task and group; adaptive execution broadcasts it once its measured size is small
    out = local.join(offsets.withColumnsRenamed({c: f"_o_{c}" for c in ["_part", *group]}),
                     [local[c].eqNullSafe(F.col(f"_o_{c}")) for c in ["_part", *group]])
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset", *[f"_o_{c}" for c in ["_part", *group]])


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "rank",
                nulls_last: bool = True, distinct: bool = False) -> DataFrame:
    """Add ``name``: SQL ``rank()`` within each group in ascending ``order``; ties share a rank.

    A row's rank is 1 plus the number of rows of its group with a smaller
    ``order`` key.  Rows are first counted per distinct key (an aggregate with
    a map-side step, so a key repeated by a third of all rows collapses to
    one row).  The counts are summed before each key with range-partitioned
    slices and a per-slice offset table, as in ``sequence_within``, and the
    ranks join back on the key.  Neither a large group nor a hot key ever
    lands whole in one task.  Nulls in ``order`` sort last unless
    ``nulls_last`` is false; null keys and groups match null-safely.
    """
    keys = [*group, *order]
    direction = [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c in order]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranged = _sliced(counts.repartitionByRange(*[F.col(c).asc_nulls_first() for c in group], *direction))
    before_w = Window.partitionBy("_part", *group).orderBy(*direction) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before_w), F.lit(0)))
    slices = ranged.groupBy("_part", *group).agg(F.sum("_n").alias("_slice_n"))
    offset_w = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # ranges keep a group together, so at most one group of a slice goes on from earlier ones
    offsets = (slices.withColumn("_offset", F.sum("_slice_n").over(offset_w)).where(F.col("_offset").isNotNull())
               .drop("_slice_n"))
    ranks = (local.join(F.broadcast(offsets), [local[c].eqNullSafe(offsets[c]) for c in ["_part", *group]], "left")
             .select(*[local[c].alias(f"_k{i}") for i, c in enumerate(keys)], "_n",
                     (F.coalesce("_offset", F.lit(0)) + F.col("_before") + F.lit(1)).cast("int").alias(name)))
    if distinct:
        return ranks.select(*[F.col(f"_k{i}").alias(c) for i, c in enumerate(keys)], name, F.col("_n").alias("rows"))
    cond = [df[c].eqNullSafe(ranks[f"_k{i}"]) for i, c in enumerate(keys)]
    return df.join(ranks.drop("_n"), cond, "left").drop(*[f"_k{i}" for i in range(len(keys))])


def running_max_before(df: DataFrame, order: str, value: str, name: str, distinct: bool = False) -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows strictly before each row in ``order``.

    With ``distinct`` rows repeating an ``order`` value are kept once; the
    range partitioning already places them together, so this adds no shuffle.

    A prefix scan without a one-task window: rows are range-partitioned and
    sorted on ``order``; each task scans its own slice (numpy, vectorised),
    and a table of one maximum per task gives every slice the maximum of the
    slices before it.  Null for the first row.
    """
    import pandas as pd

    ranged = df.repartitionByRange(F.col(order))
    if distinct:
        ranged = ranged.dropDuplicates([order])
    ranged = _sliced(ranged.sortWithinPartitions(order))
    out_schema = StructType([*ranged.schema.fields, StructField(name + "_local", df.schema[value].dataType, True)])

    def scan(batches):
        carry = {}
        for pdf in batches:
            for part, g in pdf.groupby("_part", sort=False):
                before = g[value].cummax().shift(1)
                top = g[value].max()
                if part in carry:
                    before = before.where(before >= carry[part], carry[part])
                    top = carry[part] if pd.isna(top) else max(top, carry[part])
                if pd.notna(top):
                    carry[part] = top
                yield g.assign(**{name + "_local": before})

    local = ranged.mapInPandas(scan, out_schema)
    maxima = ranged.groupBy("_part").agg(F.max(value).alias("_part_max"))
    # one row per task; the frame runs over at most spark.sql.shuffle.partitions rows
    prev_w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select("_part", F.max("_part_max").over(prev_w).alias("_before"))
    return (local.join(offsets, "_part", "left")
            .withColumn(name, F.greatest(F.col(name + "_local"), F.col("_before")))
            .drop("_part", name + "_local", "_before"))


def set_where(table: DataFrame, hits: DataFrame, keys: Sequence[str], column: str, value: str) -> DataFrame:
    """``table`` with ``column`` set to ``value`` on the rows that ``hits`` names by ``keys``."""
    hit = hits.select(*keys).distinct().withColumn("_hit", F.lit(True))
    return table.join(hit, list(keys), "left").withColumn(
        column, F.when(F.col("_hit"), F.lit(value)).otherwise(F.col(column))).select(*table.columns)


def name_lookup(df: DataFrame, names: DataFrame, id_col: str, name_col: str = "nme",
                names_id: str = "nme_idn") -> DataFrame:
    """Add ``name_col``: the display name of ``id_col`` from ``names(names_id, name_col)``, null when unknown.

    The name table grows with the buyers, so it is an ordinary left join;
    adaptive execution broadcasts it when its measured size is small.
    """
    n = names.select(F.col(names_id).alias("_nid"), F.col(name_col).alias("_nme")).dropDuplicates(["_nid"])
    return (df.join(n, F.col(id_col) == F.col("_nid"), "left")
            .withColumn(name_col, F.col("_nme")).drop("_nid", "_nme"))


def outcome_counts(outcomes: DataFrame, keys: Sequence[str], ok: str = "ok") -> DataFrame:
    """Total, succeeded and failed item counts per ``keys`` (a null outcome is a failure)."""
    good = F.coalesce(F.col(ok), F.lit(False))
    return outcomes.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"), F.count_if(good).alias("succeeded"),
                                       F.count_if(~good).alias("failed"))
