"""Report mails: job results rendered as HTML tables and placed into template token slots.

A message holds one table per section of a tenant's report; sections are
small (shape rows, salespeople), so their rows are gathered per tenant and
section and rendered in order.  Recipients are exploded to one message each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECTIONS = ("sold", "delivered", "employee", "buyers")


def html_tables(summaries: DataFrame, keys: Sequence[str] = ("co_idn",)) -> DataFrame:
    """One HTML table per tenant and section of ``summaries(co_idn, section, label, qty, crtwt, vlu)``."""
    cell = F.format_string("<tr><td>%s</td><td>%s</td><td>%s</td><td>%s</td></tr>", F.col("label"),
                           F.coalesce(F.col("qty").cast("string"), F.lit("")),
                           F.coalesce(F.col("crtwt").cast("string"), F.lit("")),
                           F.coalesce(F.col("vlu").cast("string"), F.lit("")))
    # Round, Fancy, Parcel and Total; salespeople by falling value
    last = (F.when(F.col("label") == "Total", 3).when(F.col("label") == "Parcel", 2)
            .when(F.col("label") == "Fancy", 1).otherwise(0))
    order = F.struct(last.alias("_t"), F.when(F.col("section") == "employee", -F.col("vlu")).alias("_v"), F.col("label"))
    rows = summaries.select(*keys, "section", F.struct(order.alias("o"), cell.alias("html")).alias("r"))
    return rows.groupBy(*keys, "section").agg(F.concat(
        F.lit("<table><tr><th>Label</th><th>Qty</th><th>Carats</th><th>Value</th></tr>"),
        F.array_join(F.transform(F.sort_array(F.collect_list("r")), lambda x: x["html"]), ""),
        F.lit("</table>")).alias("table"))


def report_outbox(summaries: DataFrame, templates: DataFrame, label: str) -> DataFrame:
    """One message per tenant and recipient: the template's ``~sold``, ``~delivered``, ``~employee``,
    ``~buyers`` and ``~period`` slots filled; an empty section leaves its slot empty.

    ``templates(co_idn, subject, body, recipients)`` holds one row per tenant.
    """
    tables = html_tables(summaries).groupBy("co_idn").agg(
        F.map_from_entries(F.collect_list(F.struct("section", "table"))).alias("_t"))
    j = templates.join(tables, "co_idn", "left")
    body = F.col("body")
    for s in SECTIONS:
        body = F.replace(body, F.lit(f"~{s}"), F.coalesce(F.col("_t")[s], F.lit("")))
    body = F.replace(body, F.lit("~period"), F.lit(label))
    return j.select("co_idn", F.explode("recipients").alias("recipient"),
                    F.replace(F.col("subject"), F.lit("~period"), F.lit(label)).alias("subject"), body.alias("body"))


def sales_mail_tables(summaries: DataFrame, employees: DataFrame) -> DataFrame:
    """Per tenant the HTML tables ``sold``, ``delivered`` and ``employee`` of the sales mail.

    A shape table without a row above its total is left out.  Salespeople come by name, an unknown one with an
    empty name, then by id.  Missing numbers print as 0.
    """
    label = F.col("label")
    emp = F.when(F.col("section") == "employee", label.try_cast("bigint"))
    names = employees.select(F.col("emp_idn").alias("_emp"), F.col("nme").alias("_name"))
    rows = summaries.where(F.col("section") != "buyers").withColumn("emp", emp).join(names, F.col("emp") == F.col("_emp"), "left")
    person = F.col("section") == "employee"
    name = F.when(person, F.coalesce("_name", F.lit(""))).otherwise(label)
    rank = F.when(person, 0).when(label == "Round", 1).when(label == "Fancy", 2).when(label == "Parcel", 3).otherwise(4)

    def number(c: str, scale: int) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(f"decimal(30,{scale})").cast("string")

    carats = F.when(label == "Parcel", number("crtwt", 3)).otherwise(number("crtwt", 2))
    carats = F.when(person, number("crtwt", 2)).otherwise(carats)
    cells = [name, F.coalesce("qty", F.lit(0)).cast("string"), carats, number("vlu", 2)]
    html = F.concat(F.lit("<tr>"), *[F.concat(F.lit("<td>"), c, F.lit("</td>")) for c in cells], F.lit("</tr>"))
    row = F.struct(rank.alias("rank"), F.when(person, name).alias("name"), F.col("emp").isNull().alias("none"), "emp",
                   html.alias("html"))
    heading = F.when(person, F.lit("Employee")).otherwise(F.lit("Shape"))
    tables = rows.groupBy("co_idn", "section", heading.alias("heading")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return (tables.where((F.col("section") == "employee") | (F.size("rows") > 1))
            .select("co_idn", "section", F.concat(
                F.lit("<table><tr><th>"), "heading", F.lit("</th><th>Qty</th><th>Crtwt</th><th>Value</th></tr>"),
                F.array_join(F.transform("rows", lambda r: r["html"]), ""), F.lit("</table>")).alias("table"))
            .groupBy("co_idn").agg(*[F.max(F.when(F.col("section") == s, F.col("table"))).alias(s)
                                     for s in ("sold", "delivered", "employee")]))


def fill_slots(text: F.Column, slots: Sequence[tuple[str, F.Column]]) -> F.Column:
    """``text`` with the first occurrence of each slot replaced in turn; a null value counts as empty."""
    def fill(t: F.Column, slot: F.Column) -> F.Column:
        at = F.position(slot["name"], t)
        return F.when(at > 0, F.overlay(t, slot["value"], at, F.length(slot["name"]))).otherwise(t)

    pairs = [F.struct(F.lit(n).alias("name"), F.coalesce(v, F.lit("")).alias("value")) for n, v in slots]
    return F.aggregate(F.array(*pairs), text, fill)


def sales_mails(formats: DataFrame, tables: DataFrame, buyers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One message per tenant and address: ``co_idn``, ``recipient``, ``subject`` and ``body``.

    The newest active format named ``saleSummary`` is the tenant's template.  ``buyers(co_idn, buyers)`` counts
    the buyers of the period.  An address listed twice, in any case, gets one message.
    """
    named = formats.where("nme = 'saleSummary' AND stt = 1").groupBy("co_idn").agg(
        F.max_by(F.struct("subject", "body", "recipientlist"), "mail_format_idn").alias("f"))
    mails = named.join(tables, "co_idn", "left").join(buyers, "co_idn", "left")
    first, last = f"{start:%d-%m-%Y}", f"{end:%d-%m-%Y}"
    period = F.lit(last if start == end else f"{first} To {last}")
    slots = [("~mailsubj", F.lit("Weekly" if (end - start).days == 5 else "Daily")), ("~dte", period), ("~saledte", period),
             ("~custSoldCnt", F.coalesce("buyers", F.lit(0)).cast("string")), ("~soldDetails", F.col("sold")),
             ("~deliveredDetails", F.col("delivered")),
             # names are free text and might hold a slot, so they come last
             ("~salePersonDetails", F.col("employee"))]
    lists = [F.coalesce(F.col(f"f.recipientlist.{c}"), F.array().cast("array<string>")) for c in ("to", "cc", "bcc")]
    address = F.array_distinct(F.transform(F.concat(*lists), lambda a: F.lower(F.trim(a))))
    return (mails.select("co_idn", F.explode(address).alias("recipient"),
                         *[fill_slots(F.col(f"f.{part}"), slots).alias(part) for part in ("subject", "body")])
            .where("recipient <> ''"))
