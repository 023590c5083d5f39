"""Language-model scores against a plain computation, and all operators on empty tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tabloom.llm import bpe, exact_dedup, hamming, html, language_model, mixing, near_dedup, passages, repetitions, secrets, sharding, toxicity, whitening
from tabloom.llm.queries import word_vocabulary
from tabloom.llm.storage import stored


def spoken(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scores(texts, order):
    """Mean log stupid-backoff score of each text under the n-grams of all others."""
    words = [spoken(t) for t in texts]
    grams = [Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    total = sum(grams, Counter())
    scores = []
    for own, w in zip(grams, words):
        others = max(1, sum(map(len, words)) - len(w))
        logs = []
        for i in range(len(w)):
            score = max(1, total[w[i],] - own[w[i],]) / others
            for n in range(2, min(order, i + 1) + 1):
                gram = tuple(w[i - n + 1 : i + 1])
                seen = total[gram] - own[gram]
                score = seen / (total[gram[:-1]] - own[gram[:-1]]) if seen else language_model.BACKOFF * score
            logs.append(math.log(score))
        scores.append(sum(logs) / len(logs) if logs else None)
    return scores


@pytest.mark.parametrize("order, block, part", [(1, 8 << 20, 2_000_000), (3, 8 << 20, 2_000_000), (3, 400, 50), (4, 400, 50)])
def test_language_scores_equal_a_plain_computation(spark, monkeypatch, order, block, part):
    monkeypatch.setattr(language_model, "BLOCK", block)
    monkeypatch.setattr(language_model, "PART", part)
    pick = random.Random(order)
    texts = [" ".join(pick.choices(["a", "B", "b", "cd", "é", "E", "x1", "-"], k=pick.randrange(30))) for _ in range(60)]
    texts += [None, "", " \t", "once", *texts[:5], "a b " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in language_model.language_scores(docs, order).collect()}
    assert [got[k]["n_words"] for k in range(len(texts))] == [len(spoken(t)) for t in texts]
    for k, want in enumerate(plain_scores(texts, order)):
        assert got[k]["score"] == (want if want is None else pytest.approx(want)), texts[k]


def test_blocks_of_documents_are_read_one_at_a_time(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(language_model, "BLOCK", 400)
    monkeypatch.setattr(language_model, "stored", lambda *a: tables.append(stored(*a)) or tables[-1])
    docs = spark.createDataFrame([(k, f"some words {k} " * 9) for k in range(30)], "doc_id long, text string").coalesce(1)
    scores = language_model.language_scores(docs)
    (file,) = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in tables[0].inputFiles()]
    assert file.num_row_groups == file.num_rows > 5
    assert "collect_list" not in scores._jdf.queryExecution().toString()
    assert scores.count() == 30


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    codes = spark.createDataFrame([], "vec_id long, code long")
    results = [
        bpe.token_digests(docs, word_vocabulary()),
        bpe.decode(bpe.encode(docs, word_vocabulary()), word_vocabulary()),
        passages.repeated_passages(docs),
        near_dedup.without_near_duplicates(docs),
        html.extract(spark.createDataFrame([], "page_id long, url string, html string")),
        language_model.language_scores(docs),
        toxicity.toxicity_scores(docs, labels),
        toxicity.without_toxic(docs, labels),
        mixing.mix(docs, mixing.smoothed_rates(docs)),
        secrets.find_secrets(docs),
        exact_dedup.without_duplicates(docs),
        hamming.nearest(codes, codes),
        repetitions.run_digests(docs),
        sharding.sharded(docs),
        whitening.whitened(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_documents_stay_where_no_labels_are_known(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (7, 1)], "doc_id long, toxic int")
    assert toxicity.without_toxic(docs, labels).count() == 3
