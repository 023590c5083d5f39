"""Streaming jobs resume from their checkpoint without losing or repeating rows."""

from __future__ import annotations

from helpers import bag
from conftest import sf_dir
from tabloom.operators.cleaning import clean
from tabloom.plans import connections
from tabloom.sources.tables import table_path
from tabloom.spec import CONNECTIONS, VIEWING
from tabloom.plans.fitted import fitted_once
from tabloom.streaming import jobs


def _split_source(spark, scratch, table, parts):
    """Write a table as separate arrival files in a landing folder, in ingest order."""
    df = spark.read.parquet(table_path(sf_dir("0.001"), table))
    chunks = df.randomSplit([1.0] * parts, seed=7)
    return df, [(chunk, f"{scratch}/landing") for chunk in chunks]


def _land(chunk, path):
    chunk.coalesce(1).write.mode("append").parquet(path)


def test_clean_stream_restart_is_exactly_once(spark, scratch):
    df, chunks = _split_source(spark, scratch, "viewing_log", 3)
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    _land(*chunks[0])
    first = jobs.run_clean(spark, landing, sink, ckpt, VIEWING).count()
    assert first == chunks[0][0].count()
    # Run again with nothing new: nothing is repeated.
    assert jobs.run_clean(spark, landing, sink, ckpt, VIEWING).count() == first
    _land(*chunks[1])
    _land(*chunks[2])
    out = jobs.run_clean(spark, landing, sink, ckpt, VIEWING)
    assert bag(out.collect()) == bag(clean(df, VIEWING).collect())


def test_category_counts_restart(spark, scratch):
    df, chunks = _split_source(spark, scratch, "viewing_log", 2)
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    _land(*chunks[0])
    jobs.run_category_counts(spark, landing, sink, ckpt, VIEWING)
    _land(*chunks[1])
    got = jobs.run_category_counts(spark, landing, sink, ckpt, VIEWING)
    expected = jobs.category_count_stream(df, VIEWING)
    assert bag(got.collect()) == bag(expected.collect())


def test_scoring_stream_uses_one_saved_model(spark, scratch):
    data = sf_dir("0.001")
    model_path = f"{scratch}/model"
    first = fitted_once(spark, lambda: connections.connections_base(spark, data), CONNECTIONS, model_path)
    again = fitted_once(spark, lambda: 1 / 0, CONNECTIONS, model_path)
    assert first.stages[-1].toDebugString == again.stages[-1].toDebugString
    source = table_path(data, "net_connections")
    out = jobs.run_scoring(spark, source, f"{scratch}/sink", f"{scratch}/ckpt", again, CONNECTIONS)
    rows = out.collect()
    assert len(rows) == spark.read.parquet(source).count()
    labels = again.stages[0].labelsArray[-1]
    for r in rows:
        idx = int(r["prediction"])
        assert r["predicted_label"] == (labels[idx] if idx < len(labels) else None)
    by_id = {}
    for r in rows:
        assert by_id.setdefault(r["conn_id"], r["prediction"]) == r["prediction"]


def _stop_after_first_batch(query):
    import time

    deadline = time.time() + 120
    while time.time() < deadline:
        progress = query.recentProgress
        if any(p.get("numInputRows", 0) > 0 for p in progress):
            break
        time.sleep(0.2)
    query.stop()


def test_stop_mid_stream_then_resume(spark, scratch):
    df, chunks = _split_source(spark, scratch, "viewing_log", 4)
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    for chunk in chunks:
        _land(*chunk)
    # One file per micro-batch; stop the running query after its first batch.
    query = jobs.start_clean(spark, landing, sink, ckpt, VIEWING, max_files_per_trigger=1)
    _stop_after_first_batch(query)
    out = jobs.run_clean(spark, landing, sink, ckpt, VIEWING)
    assert bag(out.collect()) == bag(clean(df, VIEWING).collect())

    counts_sink, counts_ckpt = f"{scratch}/counts", f"{scratch}/counts_ckpt"
    query = jobs.start_category_counts(spark, landing, counts_sink, counts_ckpt, VIEWING,
                                       max_files_per_trigger=1)
    _stop_after_first_batch(query)
    got = jobs.run_category_counts(spark, landing, counts_sink, counts_ckpt, VIEWING)
    assert bag(got.collect()) == bag(jobs.category_count_stream(df, VIEWING).collect())


def test_streams_over_a_source_with_no_rows(spark, scratch):
    df = spark.read.parquet(table_path(sf_dir("0.001"), "viewing_log")).limit(0)
    landing = f"{scratch}/landing"
    df.write.parquet(landing)
    out = jobs.run_clean(spark, landing, f"{scratch}/sink", f"{scratch}/ckpt", VIEWING)
    assert out.count() == 0 and out.columns == list(VIEWING.clean_columns())
    counts = jobs.run_category_counts(spark, landing, f"{scratch}/c", f"{scratch}/cc", VIEWING)
    assert counts.count() == 0


def test_scoring_stops_and_resumes_without_repeats(spark, scratch):
    data = sf_dir("0.001")
    fitted = fitted_once(
        spark, lambda: connections.connections_base(spark, data), CONNECTIONS, f"{scratch}/model"
    )
    df = spark.read.parquet(table_path(data, "net_connections"))
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    for chunk in df.randomSplit([1.0, 1.0, 1.0], seed=3):
        chunk.coalesce(1).write.mode("append").parquet(landing)
    query = jobs.start_scoring(spark, landing, sink, ckpt, fitted, CONNECTIONS,
                               max_files_per_trigger=1)
    _stop_after_first_batch(query)
    out = jobs.run_scoring(spark, landing, sink, ckpt, fitted, CONNECTIONS)
    expected = jobs.score_stream(df, fitted, CONNECTIONS)
    assert bag(out.collect()) == bag(expected.collect())
