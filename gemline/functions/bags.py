"""Attribute bags: open ``map<string,string>`` columns such as ``stock_m.attr``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bag_value(bag: Column | str, key: str) -> Column:
    """Text value of ``key``; null when the bag is null or lacks the key."""
    return _col(bag).getItem(key)


def bag_merge(old: Column | str, patch: Column | str) -> Column:
    """Shallow, right-biased merge: the patch wins, its null values are kept.

    ``map_concat`` alone raises on a duplicate key, so the old bag first
    drops every key the patch carries.  A null old bag stays null.
    """
    o, p = _col(old), _col(patch)
    kept = F.map_filter(o, lambda k, v: ~F.array_contains(F.map_keys(p), k))
    return F.map_concat(kept, p)


def bag_is_set(bag: Column | str, key: str) -> Column:
    """True when the key holds a value other than null, '' or 'N'."""
    v = bag_value(bag, key)
    return v.isNotNull() & (v != "") & (v != "N")
