"""Repeated word groups against a search that tries every period at every word."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tabloom.llm import repetitions


def runs_by_brute_force(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start, then period."""
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(pick: random.Random) -> list[str]:
    """Made-up words, some of them periodic, also with periods inside periods."""
    letters = "abcdefghij"[: pick.choice([1, 2, 3, 10])]
    words = pick.choices(letters, k=pick.randrange(60))
    for _ in range(pick.randrange(4)):
        group = pick.choices(letters, k=pick.randrange(1, 40))
        if pick.random() < 0.4:
            group = (group[:2] * len(group))[: len(group)] + ["end"]
        words += (group * 9)[: pick.randrange(1, 300)] + pick.choices(letters, k=pick.randrange(9))
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_brute_force(seed):
    pick = random.Random(seed)
    texts = [repetitive(pick) for _ in range(pick.randrange(1, 9))]
    numbers = {w: k for k, w in enumerate({w for text in texts for w in text})}
    offsets = np.cumsum([0, *map(len, texts)])
    codes = np.array([numbers[w] for text in texts for w in text], np.int64)
    want = [(s + at, s + at + n, p) for at, text in zip(offsets, texts) for s, n, p in runs_by_brute_force(text)]
    assert sorted(map(tuple, repetitions.all_runs(codes, offsets).tolist())) == sorted(want)


def test_runs_of_a_table_with_odd_rows(spark):
    pick = random.Random(7)
    long = " ".join(pick.choices("abcdefghijklmnop", k=20_000) + ["x", "y", "z"] * 7_000)
    texts = [None, "", " \t\r\n ", "one", "a a a a a", "a\na  a a\ta a é\xa0é é\xa0é", "A a A a A a A a", long, long]
    texts += [" ".join(repetitive(pick)) for _ in range(30)]
    rows = [(k, text, 1, "x") for k, text in enumerate(texts)] + [(5, texts[5], 2, None), (None, "b " * 8, 3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    got = repetitions.periodic_runs(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "b " * 8 if r["doc_id"] is None else texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(20_000, 21_000, 3)] if text == long else runs_by_brute_force(words)
        repeated = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in repeated)
    assert repetitions.periodic_runs(docs.limit(0)).count() == 0


def test_longest_run_of_a_text(spark):
    rows = [(1, "a a a a a a - b b b b b b - c c c c c"), (2, "a b " * 4 + "- " + "c " * 8), (3, "none")]
    got = {r["doc_id"]: r for r in repetitions.run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    fields = ("n_runs", "start", "length", "period", "exponent_milli")
    assert [tuple(got[k][f] for f in fields) for k in (1, 2, 3)] == [(2, 0, 6, 1, 6000), (2, 0, 8, 2, 4000), (0, None, None, None, None)]
