"""Rendering of the reference SQL kept beside each job.

Each job module holds DuckDB SQL that states what the job returns, written
independently of the Spark plan (money on scaled integers, since DuckDB
divides decimals as doubles).  Tests run it over the same Parquet tables.
Placeholders use ``string.Template`` syntax (``$co``).
"""

from __future__ import annotations

import datetime as dt
from string import Template

from gemline.functions.dates import as_date

OPEN_START = "0001-01-01 00:00:00"
OPEN_END = "9999-12-31 00:00:00"


def period_params(start=None, end=None) -> dict[str, str]:
    """``start_ts`` inclusive and ``end_ts`` exclusive, as SQL timestamp text."""
    s, e = as_date(start), as_date(end)
    return {
        "start_ts": OPEN_START if s is None else f"{s.isoformat()} 00:00:00",
        "end_ts": OPEN_END if e is None else f"{(e + dt.timedelta(days=1)).isoformat()} 00:00:00",
    }


def tenant_condition(column: str, co) -> str:
    if co is None:
        return "TRUE"
    if isinstance(co, (list, tuple, set, frozenset)):
        return f"{column} IN ({', '.join(str(int(c)) for c in co)})"
    return f"{column} = {int(co)}"


def render(template: str, **params) -> str:
    return Template(template).substitute(**{k: str(v) for k, v in params.items()})
