"""Stone media (images, videos, certificates, 3D): audits and purges over object listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.functions.bags import bag_value
from gemline.functions.dates import parse_yyyymmdd

MEDIA_KEYS = ("img", "vdo", "cert_img", "3d")
SOLD_STATUSES = ("MKSD", "BRC_MKSD")


def _has_media(key: str) -> F.Column:
    v = bag_value("attr", key)
    return v.isNotNull() & (v != "") & (v != "N")


def _misses_media(key: str) -> F.Column:
    v = bag_value("attr", key)
    return v.isNull() | (v == "N")


def _day_range(d: F.Column, as_of, from_days: int, to_days: int) -> F.Column:
    if as_of is None:
        return d.isNotNull()
    today = F.lit(as_of).cast("timestamp_ntz").cast("date")
    return d.between(F.date_sub(today, int(to_days)), F.date_sub(today, int(from_days)))


def held_kinds(keys: Sequence[str] = MEDIA_KEYS) -> F.Column:
    """The media keys of a stock row that hold a value, in the given order."""
    return F.filter(F.array(*[F.when(_has_media(k), F.lit(k)) for k in keys]), lambda x: x.isNotNull())


def _sold_within(co, as_of, from_days: int, to_days: int) -> F.Column:
    sal = parse_yyyymmdd(bag_value("attr", "sal_dte"))
    return ((F.col("co_idn") == F.lit(co)) & (F.col("stt") == 1) & (F.col("stock_type") == "NR")
            & F.col("status").isin(*SOLD_STATUSES) & _day_range(sal, as_of, from_days, to_days))


def purged_kinds(co, as_of=None, from_days: int = 0, to_days: int = 0, keys: Sequence[str] = MEDIA_KEYS) -> F.Column:
    """``kinds`` of ``media_retention_candidates`` as a column of the stock, null for every other stone."""
    kinds = held_kinds(keys)
    return F.when(_sold_within(co, as_of, from_days, to_days) & (F.size(kinds) > 0), kinds)


def media_retention_candidates(stock: DataFrame, co, as_of=None, from_days: int = 0, to_days: int = 0,
                               keys: Sequence[str] = MEDIA_KEYS, also: Sequence[str] = ()) -> DataFrame:
    """Live sold single stones, sold within the day range, that still hold media.

    The sale date is 8-character ``yyyymmdd`` text; other text excludes the
    stone.  ``kinds`` lists the media keys holding a value, in the given order.
    ``as_of`` None accepts any valid sale date.  ``also`` names further stock columns to return.
    """
    base = stock.filter(_sold_within(co, as_of, from_days, to_days))
    return (base.select("stock_idn", bag_value("attr", "vnm").alias("vnm"), held_kinds(keys).alias("kinds"), *also)
            .filter(F.size("kinds") > 0))


def media_missing(stock: DataFrame, statuses: DataFrame, co, groups: Sequence[str], date_key: str,
                  as_of=None, days: int = 0, keys: Sequence[str] = MEDIA_KEYS) -> DataFrame:
    """Live single stones with an active status in ``groups`` dated within ``[as_of - days, as_of]``
    whose media lack some key (null or 'N').  A date of the wrong length counts as ``as_of``; a
    null date excludes the stone.  ``statuses(status, co_idn, stt, bi_group)`` is a small lookup.
    """
    raw = bag_value("attr", date_key)
    today = F.lit(as_of).cast("timestamp_ntz").cast("date") if as_of is not None else F.current_date()
    d = F.when(raw.isNull(), F.lit(None).cast("date")).when(F.length(raw) != 8, today) \
        .otherwise(F.try_to_date(raw, "yyyyMMdd"))
    st = statuses.filter((F.col("co_idn") == F.lit(co)) & (F.col("stt") == 1)
                         & F.col("bi_group").isin(list(groups))).select("status").distinct()
    missing = F.lit(False)
    for k in keys:
        missing = missing | _misses_media(k)
    base = stock.filter((F.col("co_idn") == F.lit(co)) & (F.col("stt") == 1) & (F.col("stock_type") == "NR")
                        & missing & _day_range(d, as_of, 0, days))
    return base.join(st, "status", "left_semi")


def media_urls(stones: DataFrame, templates: DataFrame, keys: Sequence[str] | F.Column = MEDIA_KEYS) -> DataFrame:
    """One row per stone and media kind with its expected URL and relative path.

    ``keys`` names the kinds of all stones, or is a column with the list of each stone's own.
    ``templates(co_idn, kind, host, base, template)``: every ``vnm`` and then
    every ``cert_no`` in the template is replaced by the stone's values; the
    path is the URL without the base.  Kinds without a template keep null.
    The templates, a few rows per tenant, are sent to every task, so the stones stay where they are.
    """
    kind = keys if isinstance(keys, F.Column) else F.array(*[F.lit(k) for k in keys])
    kinds = stones.select("stock_idn", "co_idn", bag_value("attr", "vnm").alias("vnm"),
                          bag_value("attr", "certno").alias("cert_no"),
                          F.explode(kind).alias("kind"))
    t = templates.select("co_idn", "kind", "host", "base", "template")
    j = kinds.join(F.broadcast(t), ["co_idn", "kind"], "left")
    url = F.replace(F.replace(F.col("template"), F.lit("vnm"), F.coalesce("vnm", F.lit(""))),
                    F.lit("cert_no"), F.coalesce("cert_no", F.lit("")))
    path = F.when(F.startswith(url, F.col("base")), F.substr(url, F.length("base") + 1)).otherwise(url)
    return j.select("stock_idn", "co_idn", "vnm", "kind", "host", "base", url.alias("url"), path.alias("path"))


def media_reconcile(urls: DataFrame, objects: DataFrame) -> DataFrame:
    """Recheck every kind of each stone against an object listing ``objects(host, key)``.

    The attribute becomes the relative path when the object exists, else
    'N' (also when the kind has no template).  Output: one patch bag per
    stone, ready for ``attr_patch``, plus the count of objects found.
    """
    o = objects.select("host", F.col("key").alias("_obj")).distinct().withColumn("_found", F.lit(True))
    object_key = F.regexp_replace(F.col("url"), r"^[a-z]+://[^/]+/", "")
    j = urls.withColumn("_obj", object_key).join(o, ["host", "_obj"], "left")
    value = F.when(F.coalesce(F.col("_found"), F.lit(False)), F.col("path")).otherwise(F.lit("N"))
    return j.groupBy("stock_idn").agg(
        F.map_from_entries(F.collect_list(F.struct("kind", value.alias("v")))).alias("patch"),
        F.count(F.when(F.col("_found"), F.lit(1))).alias("assets_found"))


def media_purge_manifest(urls: DataFrame, objects: DataFrame) -> DataFrame:
    """Object keys to delete for the media kinds a stone has.

    A URL containing ``<vnm>/`` purges the whole folder ``<folder>/<vnm>/``
    (folder = the base without host and slashes); any other URL purges its
    own key.  Folder listings are matched by an equi-join on the first two
    key segments, so ``img/S1/`` never matches ``img/S10/``.
    """
    u = urls.filter(F.col("url").isNotNull())
    folder = F.regexp_replace(F.regexp_replace(F.col("base"), r"^[a-z]+://[^/]+", ""), "/", "")
    is_folder = F.contains(F.col("url"), F.concat(F.col("vnm"), F.lit("/")))
    prefixed = u.filter(is_folder).select("stock_idn", "host", F.concat(folder, F.lit("/"), F.col("vnm")).alias("_prefix"))
    single = u.filter(~is_folder).select("stock_idn", "host",
                                          F.regexp_replace(F.col("url"), r"^[a-z]+://[^/]+/", "").alias("key"))
    o = objects.select("host", "key", F.concat_ws("/", F.slice(F.split("key", "/"), 1, 2)).alias("_prefix"))
    listed = prefixed.join(o, ["host", "_prefix"]).select("stock_idn", "host", "key")
    return listed.unionByName(single).distinct()


def storage_check(stock: DataFrame, files: DataFrame, keys: Sequence[str] = MEDIA_KEYS) -> DataFrame:
    """Stored files that no stone refers to (``orphan``) and paths of stones without a stored file (``missing``).

    ``files`` has ``object_key``.  A path is any media attribute except null, '' and 'N'.  Gives ``object_key``,
    ``issue`` and ``stones``, how many stones name the path.  Both sides fold together by key, so a path that very
    many stones share is counted before the shuffle.
    """
    paths = F.array_distinct(F.filter(F.array(*[F.col("attr")[k] for k in keys]), lambda p: p.isNotNull() & ~p.isin("", "N")))
    named = stock.select(F.explode(paths).alias("object_key"), "stock_idn").distinct().groupBy("object_key").agg(
        F.count(F.lit(1)).alias("stones"))
    both = named.withColumn("stored", F.lit(False)).unionByName(
        files.select("object_key", F.lit(0).cast("long").alias("stones"), F.lit(True).alias("stored")))
    folded = both.groupBy("object_key").agg(F.sum("stones").alias("stones"), F.bool_or("stored").alias("stored"))
    issue = F.when(F.col("stones") == 0, "orphan").when(~F.col("stored"), "missing")
    return folded.select("object_key", issue.alias("issue"), "stones").where("issue IS NOT NULL")


PRIVATE_GROUP = "pri"
TRANSFER_GROUPS = ("cs", "mkt", "lab")
PRIVATE_EXCLUDED_STATUSES = ("MX_AV", "PCHK", "PLAN_CHK", "PROINV", "MKSL1")


def media_missing_by_transfer(stock: DataFrame, statuses: DataFrame, co, as_of=None, days: int = 0,
                              groups: Sequence[str] = TRANSFER_GROUPS, keys: Sequence[str] = MEDIA_KEYS) -> DataFrame:
    """Distinct union: stones missing media by transfer date in ``groups``, and private-group stones
    missing media at any date outside the excluded statuses.  Output ``(stock_idn, co_idn, status, vnm)``.
    """
    cols = ["stock_idn", "co_idn", "status", bag_value("attr", "vnm").alias("vnm")]
    by_date = media_missing(stock, statuses, co, groups, "trf_dte", as_of, days, keys).select(*cols)
    missing = F.lit(False)
    for k in keys:
        missing = missing | _misses_media(k)
    pri = statuses.filter((F.col("co_idn") == F.lit(co)) & (F.col("stt") == 1)
                          & (F.col("bi_group") == PRIVATE_GROUP)
                          & ~F.col("status").isin(*PRIVATE_EXCLUDED_STATUSES)).select("status").distinct()
    private = stock.filter((F.col("co_idn") == F.lit(co)) & (F.col("stt") == 1) & (F.col("stock_type") == "NR")
                           & missing).join(pri, "status", "left_semi").select(*cols)
    return by_date.unionByName(private).distinct()
