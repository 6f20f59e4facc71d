"""Plan pricing: requests to an outside pricing service, and its saved answers patched onto plans.

Requests and answers are JSON text columns built and read with
``to_json``/``from_json`` inside the tasks; the service itself is outside
the job, which reads a table of saved responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.functions.bags import bag_merge, bag_value
from gemline.functions.decimals import trunc_to

GRADE_KEYS = ("sh", "col", "clr", "cut", "pol", "sym", "flr")
PROPORTION_KEYS = ("dp", "tbl", "cr_ang", "cr_hgt", "pav_ang", "pav_dp", "str_ln", "lr_hlf", "grdl_pct")


def plan_price_requests(plans: DataFrame, labels: DataFrame, co, as_of=None) -> DataFrame:
    """One JSON pricing request per active plan row of the day: decoded grades on top, proportions under ``para``.

    ``labels(co_idn, attr, code, label)`` decodes the coded grades (a small
    configuration dictionary); ``pol_sym`` carries the polish grade only.
    """
    rows = plans.filter((F.col("co_idn") == F.lit(co)) & (F.col("stt") == 1))
    if as_of is not None:
        rows = rows.filter(F.to_date("created_ts") == F.lit(as_of).cast("timestamp_ntz").cast("date"))
    # the tenant's dictionary as one map row; each plan's grades are read from it inside the plan's own row
    coded = F.struct(F.concat_ws("=", "attr", F.col("code").cast("string")), F.first("label"))
    lab = labels.filter(F.col("co_idn") == F.lit(co)).groupBy("attr", "code").agg(coded.alias("e")) \
        .agg(F.map_from_entries(F.collect_list("e")).alias("_labels"))
    j = rows.select("attr_id", "crtwt", "attr").join(F.broadcast(lab)).select("attr_id", "crtwt", "attr", *[
        F.try_element_at("_labels", F.concat(F.lit(f"{k}="), bag_value("attr", k))).alias(k) for k in GRADE_KEYS])
    body = F.to_json(F.struct(
        F.col("attr_id").alias("id"), F.col("sh").alias("shape"), F.col("crtwt").cast("string").alias("carat"),
        F.col("col").alias("color"), F.col("clr").alias("clarity"), F.col("cut").alias("cut"),
        F.col("pol").alias("pol_sym"), F.col("flr").alias("fluorescence"),
        F.struct(*[bag_value("attr", k).alias(k) for k in PROPORTION_KEYS]).alias("para")))
    return j.select("attr_id", body.alias("request"))


def apply_plan_prices(plans: DataFrame, responses: DataFrame, list_rates: DataFrame, as_of, user: str = "PRICE"
                      ) -> DataFrame:
    """Patch ``cr_ppc``, ``rap_rte`` and ``cr_dis`` onto the plans whose saved response has a price per carat.

    ``cr_dis = trunc(ppc * 100 / rap_rte - 100, 2)``, null without a list
    rate.  ``list_rates(shape, color, clarity, lo, hi, rap_rte)`` is a price
    list of closed carat ranges, joined on the grades.
    """
    ppc = F.get_json_object("body", "$.ppc").try_cast("decimal(14,2)")
    priced = responses.select("attr_id", ppc.alias("ppc")).filter(F.col("ppc").isNotNull()) \
        .dropDuplicates(["attr_id"])
    keyed = plans.select("attr_id", "crtwt", bag_value("attr", "sh").alias("_sh"), bag_value("attr", "col").alias("_col"),
                         bag_value("attr", "clr").alias("_clr")).join(priced, "attr_id")
    lr = list_rates.select(F.col("shape").alias("_sh"), F.col("color").alias("_col"),
                            F.col("clarity").alias("_clr"), "lo", "hi", "rap_rte")
    in_range = F.col("crtwt").between(F.col("lo"), F.col("hi"))
    # plans that share an attribute set may differ in grades or carats, so these are part of the key
    own = ["attr_id", "crtwt", "_sh", "_col", "_clr"]
    rated = keyed.distinct().join(lr, ["_sh", "_col", "_clr"], "left").groupBy(*own, "ppc").agg(
        F.min(F.when(in_range, F.col("rap_rte"))).alias("rap_rte"))
    dis = trunc_to(F.try_divide(F.col("ppc") * 100, F.col("rap_rte")) - 100, 2)
    patch = rated.select(*[F.col(c).alias(f"_k_{c}") for c in own], F.create_map(
        F.lit("cr_ppc"), F.col("ppc").cast("string"), F.lit("rap_rte"), F.col("rap_rte").cast("string"),
        F.lit("cr_dis"), dis.cast("decimal(14,2)").cast("string")).alias("_patch"))
    grades = {"attr_id": F.col("attr_id"), "crtwt": F.col("crtwt"), "_sh": bag_value("attr", "sh"),
              "_col": bag_value("attr", "col"), "_clr": bag_value("attr", "clr")}
    j = plans.join(patch, [v.eqNullSafe(F.col(f"_k_{c}")) for c, v in grades.items()], "left")
    hit = F.col("_patch").isNotNull()
    out = j.withColumn("attr", F.when(hit, bag_merge(F.coalesce("attr", F.create_map().cast("map<string,string>")),
                                                     "_patch")).otherwise(F.col("attr")))
    if "modified_ts" in plans.columns:
        out = out.withColumn("modified_ts", F.when(hit, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("modified_ts")))
    if "modified_by" in plans.columns:
        out = out.withColumn("modified_by", F.when(hit, F.lit(user)).otherwise(F.col("modified_by")))
    return out.drop("_patch").select(*plans.columns)
