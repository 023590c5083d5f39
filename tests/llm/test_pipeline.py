"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random
from pathlib import Path

import corpus_pipeline
from tabloom.session import checkpoint_root
from tabloom.sources.tables import table_path


def test_every_stage_takes_effect_and_leaves_one_table(spark, scratch):
    pick = random.Random(4)
    texts = [" ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(60)) for _ in range(600)]
    toxic = [k % 3 == 0 for k in range(600)]
    texts = [t + " zounds" * bad for t, bad in zip(texts, toxic)]  # a made-up insult
    # Made-up copies of harmless texts: equal but for case, and with one word changed; then odd rows.
    texts += [texts[1].upper(), texts[2] + " more", None, "", None]
    rows = [(k, t, "web", {"a": k}) for k, t in enumerate(texts)] + [(None, "no id", "web", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score map<string,int>")
    docs.write.parquet(table_path(scratch, "documents"))
    labels = spark.createDataFrame([(k, int(bad)) for k, bad in enumerate(toxic)], "doc_id long, toxic int")
    labels.write.parquet(table_path(scratch, "labels"))

    tables = lambda: {p for p in Path(checkpoint_root(spark), "tabloom").glob("*/*")}
    before = tables()
    got = corpus_pipeline.run(spark, scratch)
    assert len(tables() - before) == 1
    assert got.columns == ["doc_id", "source", "score", "token_ids"]

    # A single source keeps its natural rate: one copy a document on average.
    ids = [r["doc_id"] for r in got.collect()]
    kept = {k for k in ids if k is not None}
    assert len(kept & {k for k in range(600) if toxic[k]}) <= 6
    assert 200 < len(kept) and 320 < len(ids) < 480
    # Of equal texts the larger id stays, of near-copies the smaller one.
    assert 1 not in kept and 601 not in kept
