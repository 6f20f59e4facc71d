"""Column expressions shared by the jobs."""

from gemline.functions.bags import bag_merge, bag_value
from gemline.functions.dates import day_bounds, parse_yyyymmdd
from gemline.functions.decimals import floor_to, trunc_to

__all__ = ["bag_merge", "bag_value", "day_bounds", "floor_to", "parse_yyyymmdd", "trunc_to"]
