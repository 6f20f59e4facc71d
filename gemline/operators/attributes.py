"""Attribute bags of stock items: projection, patching, folding, decoding and encoding.

A bag is an open ``map<string,string>`` (``stock_m.attr``).  Dictionaries
that decode codes to labels (``attr_def``, ``attr_code``) are per-tenant
configuration of a few thousand rows at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gemline.functions.bags import bag_merge, bag_value
from gemline.functions.decimals import trunc_to

PARCEL_TYPES = ("MIX", "SMX")
CARAT_KEY = "crtwt"
NUMBER_SCALE = 18


def _default(default: str | None) -> Column:
    return F.lit(default).cast("string")


def carat_text(text: Column, default: str | None) -> Column:
    """Carat text read as a number, cut toward zero to 2 decimals, shown with 2 decimals."""
    num = text.try_cast(DecimalType(38, 18))
    return F.coalesce(trunc_to(num, 2).cast(DecimalType(38, 2)).cast("string"), _default(default))


def attr_project(stock: DataFrame, keys: Sequence[str], default: str | None = None) -> DataFrame:
    """One string column per bag key, ``default`` when the key is absent, null or the bag is null.

    For parcels the carat weight is numeric text cut to 2 decimals.
    """
    cols = []
    for k in keys:
        v = bag_value("attr", k)
        plain = F.coalesce(v, _default(default))
        if k == CARAT_KEY:
            plain = F.when(F.col("stock_type").isin(*PARCEL_TYPES), carat_text(v, default)).otherwise(plain)
        cols.append(plain.alias(k))
    return stock.select("stock_idn", *cols)


def attr_patch(target: DataFrame, patches: DataFrame | Column, as_of, user: str, key: str = "stock_idn",
               bag: str = "attr") -> DataFrame:
    """Shallow merge of ``patches(key, patch)`` into ``target.bag``; the patch wins.

    Patched rows get ``modified_ts = as_of`` and ``modified_by = user``; a null
    bag stays null; other rows pass unchanged.  Patches hold one row per key.  Applying a patch twice equals once.

    ``patches`` may also be a column that computes each row's patch from the row itself, null for none.  Then
    nothing is joined and the target is not shuffled.
    """
    if isinstance(patches, Column):
        joined = target.withColumn("_patch", patches)
    else:
        joined = target.join(patches.select(key, F.col("patch").alias("_patch")), key, "left")
    hit = F.col("_patch").isNotNull()
    cols = []
    for c in target.columns:
        if c == bag:
            cols.append(F.when(hit, bag_merge(F.col(bag), F.col("_patch"))).otherwise(F.col(bag)).alias(bag))
        elif c == "modified_ts":
            cols.append(F.when(hit, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c))
        elif c == "modified_by":
            cols.append(F.when(hit, F.lit(user)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def attrs_to_map(eav: DataFrame, keys: Sequence[str], name_col: str = "mprp", value_col: str = "srt") -> DataFrame:
    """Fold attribute rows into one bag per ``keys``: lower-cased names, null values skipped.

    A name repeated within one key keeps its greatest value, so the fold does
    not depend on row order.
    """
    kv = eav.filter(F.col(value_col).isNotNull() & F.col(name_col).isNotNull()).select(
        *keys, F.lower(name_col).alias("_k"), F.col(value_col).cast("string").alias("_v"))
    kv = kv.groupBy(*keys, "_k").agg(F.max("_v").alias("_v"))
    return kv.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_k", "_v"))).alias("attr"))


#: A dictionary with so many codes at most is sent to every task.
SMALL_DICTIONARY = 100_000


def _dictionary(attr_def: DataFrame, attr_code: DataFrame, label: Column) -> DataFrame:
    """One row per tenant: ``dictionary``, for each attribute its kind, decimals and the labels of its codes."""
    labels = attr_code.where("code IS NOT NULL").groupBy("co_idn", "attr", F.col("code").cast("string").alias("code")).agg(
        F.max(label).alias("label"))
    labels = labels.groupBy("co_idn", "attr").agg(F.map_from_entries(F.collect_list(F.struct("code", "label"))).alias("labels"))
    defs = attr_def.where("attr IS NOT NULL").groupBy("co_idn", "attr").agg(F.max(F.struct("kind", "decimals")).alias("d"))
    entry = F.struct("attr", F.struct("d.kind", "d.decimals", "labels").alias("entry"))
    found = defs.join(labels, ["co_idn", "attr"], "left").groupBy("co_idn").agg(
        F.map_from_entries(F.collect_list(entry)).alias("dictionary"))
    return F.broadcast(found) if attr_code.count() <= SMALL_DICTIONARY else found


def _shown(attr: Column, value: Column, entry: Column, parcel: Column, cut_carats: bool) -> Column:
    """Display text of one value by the kind of its attribute."""
    number_type = DecimalType(38, NUMBER_SCALE)
    kind = entry["kind"]
    num = F.coalesce(value.try_cast(number_type), F.lit(0).cast(number_type))
    parcel_carats = (attr == CARAT_KEY) & parcel
    digits = F.when(parcel_carats, F.lit(3)).otherwise(entry["decimals"])
    if cut_carats:
        num = F.when(parcel_carats, trunc_to(num, 2).cast(number_type)).otherwise(num)
    fixed = F.concat(num.cast("string"), F.repeat(F.lit("0"), digits - NUMBER_SCALE))
    for k in range(NUMBER_SCALE, -1, -1):
        fixed = F.when(digits == k, F.floor(num, F.lit(k)).cast(DecimalType(38, k)).cast("string")).otherwise(fixed)
    day = F.coalesce(F.when(F.length(value) == 8, F.try_to_date(value, "yyyyMMdd")),
                     F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(value)))
    blank = F.coalesce(value.isin("", "0"), kind == "c")  # a missing number is 0
    return (F.when(blank & kind.isin("c", "n"), value).when(kind == "c", entry["labels"][value])
            .when(kind == "d", F.coalesce(F.date_format(day, "dd-MMM-yyyy"), value))
            .when((kind == "n") & digits.isNotNull(), fixed).otherwise(value))


def decode_attributes(df: DataFrame, attr_def: DataFrame, attr_code: DataFrame, attrs: Sequence[str],
                      channel: str | None = None, partner: str | None = None, key: str = "stock_idn") -> DataFrame:
    """Decode bag values to display text per attribute kind.

    Kinds: ``c`` coded (print label for channels ``qsol``/``qs``, else web
    label; with ``partner`` the partner's label, else the upper-cased print
    label), ``d`` date shown as ``dd-MMM-yyyy``, ``n`` number with the
    configured decimals (3 for a parcel's carats; null and unreadable text as 0; no format keeps
    the text), anything else as is.  Blank and zero pass through; an unknown
    code gives null.  Output: ``key`` plus one column per attribute.

    A tenant's dictionary folds into one map, so each stone is decoded within its row.
    """
    if partner is not None:
        label = F.coalesce(F.nullif(F.col("out_map").getItem(partner), F.lit("")), F.upper("print"))
    else:
        label = F.col("print") if channel in ("qsol", "qs") else F.col("web")
    pairs = F.array(*[F.struct(F.lit(a).alias("attr"), bag_value("attr", a).alias("value")) for a in attrs])
    parcel = F.coalesce(F.col("stock_type").isin(*PARCEL_TYPES), F.lit(False))
    # before they are shown with 3 decimals, a parcel's carats are cut to cents, but not for partners
    shown = F.transform(pairs, lambda p: _shown(p["attr"], p["value"], F.col("dictionary")[p["attr"]], parcel, partner is None))
    decoded = df.join(_dictionary(attr_def, attr_code, label), "co_idn", "left").select(key, shown.alias("_shown"))
    return decoded.select(key, *[F.col("_shown")[i].alias(a) for i, a in enumerate(attrs)])
