"""Manufacturing plan jobs over the final-plan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemline.operators import manufacturing as ops
from gemline.sources.tables import Tables


def latest_final_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per rough packet, the plan chosen as final."""
    return ops.latest_final_plan(Tables(spark, root).pkt_fnlpln_t)


LATEST_FINAL_PLAN_SQL = """
WITH s AS (
  SELECT pckt_id, max(trns_srno) AS trns_srno FROM pkt_fnlpln_t
  WHERE pln_typ IN ('MF', 'F') AND trns_srno IS NOT NULL GROUP BY pckt_id
)
SELECT s.pckt_id, s.trns_srno, max(f.pln_id) AS pln_id
FROM s JOIN pkt_fnlpln_t f ON f.pckt_id = s.pckt_id AND f.trns_srno = s.trns_srno
GROUP BY s.pckt_id, s.trns_srno"""
