"""Repeated passages against a search for every run of words that two texts share."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tabloom.llm import passages, skew


def words(pick: random.Random, n: int) -> list[str]:
    return ["".join(pick.choices("abcdefgh", k=5)) for _ in range(n)]


def table(spark, texts):
    rows = [(k, " ".join(text), "x", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, seed string, run int").repartition(3)


def found(spark, texts) -> dict[int, set[int]]:
    """Words of each text that are in a reported passage."""
    got = defaultdict(set)
    for r in passages.repeated_passages(table(spark, texts)).collect():
        assert r["n_words"] == r["end"] - r["start"] >= 50
        got[r["doc_id"]] |= set(range(r["start"], r["end"]))
    return got


def shared_words(texts: list[list[str]], least: int) -> dict[int, set[int]]:
    """Words of each text that are in a run of ``least`` words that another text has too."""
    homes = defaultdict(set)
    for k, text in enumerate(texts):
        for at in range(len(text) - least + 1):
            homes[tuple(text[at : at + least])].add((k, at))
    out = defaultdict(set)
    for places in homes.values():
        if len({k for k, _ in places}) > 1:
            for k, at in places:
                out[k] |= set(range(at, at + least))
    return out


def test_short_quotes_in_earlier_texts_hide_no_passage(spark):
    pick = random.Random(1)
    passage = words(pick, 60)
    quotes = [words(pick, 30) + passage[at : at + 19] + words(pick, 30) for at in range(42)]
    texts = [*quotes, words(pick, 40) + passage + words(pick, 40), passage + words(pick, 40)]
    assert found(spark, texts) == {42: set(range(40, 100)), 43: set(range(60))}


@pytest.mark.parametrize("seed, often", [(1, skew.OFTEN), (2, 20), (3, 10**9)])
def test_all_exact_passages_are_found(spark, monkeypatch, seed, often):
    monkeypatch.setattr(skew, "OFTEN", often)
    pick = random.Random(seed)
    sources = [words(pick, 150) for _ in range(6)]
    texts = []
    for _ in range(60):
        text = words(pick, pick.randrange(40))
        for _ in range(pick.randrange(4)):
            source = pick.choice(sources)
            size = pick.choice([pick.randrange(5, 20), pick.randrange(50, 150)])
            at = pick.randrange(len(source) - size + 1)
            text += source[at : at + size] + words(pick, pick.randrange(15, 60))
        texts.append(text)
    got = found(spark, texts)
    # Where earlier texts have parts of a passage, its ends may be a few words short.
    ends = range(-passages.WINDOW, passages.WINDOW + 1)
    for k, want in shared_words(texts, 50 + 2 * passages.WINDOW).items():
        assert {w for w in want if all(w + e in want for e in ends)} <= got[k]
    anything = shared_words(texts, 5)
    for k, reported in got.items():  # little else than shared words
        assert len(reported - anything[k]) <= 0.2 * len(reported)


def test_texts_without_passages(spark):
    same = ["only", "twice", "here"] * 5
    assert found(spark, []) == found(spark, [[], ["one"], same, same]) == {}
