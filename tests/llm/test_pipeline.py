"""The whole chain from documents to token shards, on a small folder made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
from tests.llm.conftest import prose, table


def test_stages_follow_one_another(spark, scratch):
    """Mild insults stand for toxic words here."""
    rows, toxic, leak = [], set(), prose(900, 40)
    for i in range(300):
        words = prose(i, 60).split(" ")
        if i % 5 == 0:
            toxic.add(i)
            words[10] = words[30] = words[50] = "nitwit"
        rows.append((i, " ".join(words), "ab"[i % 2]))
    rows += [(400 + k, rows[1][1], "b") for k in range(20)] + [(500, f"{rows[2][1]} {leak}", "a"), (501, None, "a"), (502, "", None)]
    tables = {"documents": table(spark, rows),
              "labels": spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int"),
              "benchmark": spark.createDataFrame([(1, leak)], "item_id long, text string")}
    for name, df in tables.items():
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))

    docs, left = tables["documents"], {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == tables["documents"].columns
        left[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert set(left["toxicity"]) == {r[0] for r in rows} - toxic
    assert set(left["near_duplicates"]) == set(left["toxicity"]) - set(range(400, 420)) - {502}
    assert set(left["decontamination"]) == set(left["near_duplicates"]) - {500}
    assert set(left["mixing"]) <= set(left["decontamination"]) and max(left["mixing"].values()) <= 3

    shards = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.slot for r in shards) == list(range(len(shards))) and shards
