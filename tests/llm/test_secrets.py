"""Secrets in made-up texts against Python's regular expressions. No credential here is real."""

from __future__ import annotations

import hashlib
import random
import re
import time

from tabloom.llm import secrets

KINDS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def by_regex(text: str) -> list[str]:
    """All spans that are reported by themselves, by start, then kind."""
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, fits)) in enumerate(KINDS.items()) for m in re.finditer(pattern, text) if fits(m)]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def made_up(pick: random.Random) -> str:
    pieces = ["password", "API_KEY", "apikey", "Token", '"', "'", " ", "  ", ":", "=", "AKIA", "é", "😀", "\n", "word", "x" * 9, "secret="]
    pieces += ["".join(pick.choices("0123456789abcdef", k=pick.randrange(28, 45))), "".join(pick.choices("ABCXYZ0189", k=pick.randrange(8, 20)))]
    return "".join(pick.choices(pieces, k=pick.randrange(60)))


def test_spans_equal_those_of_regular_expressions(spark):
    pick = random.Random(3)
    texts = [made_up(pick) for _ in range(600)] + [None, ""]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, texts[0], "x"), (5, texts[5], "x"), (5, texts[6], "x")]
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(4)).collect()
    assert len(got) == len(rows)
    want = sorted((k or -1, hashlib.sha256(",".join(by_regex(t or "")).encode()).hexdigest()) for k, t, _ in rows)
    assert sorted((r["doc_id"] or -1, r["base_sha256"]) for r in got) == want
    for r in got:
        listed = r["spans"].split(",") if r["spans"] else []
        assert sum(s.split(":")[0] in KINDS for s in listed) == r["n_assign"] + r["n_access"] + r["n_hex"]
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_secrets_in_one_text(spark):
    # Time must grow with the number of secrets, not its square.
    one = "0123456789abcdef" * 2
    for n in (1_000, 60_000):
        docs = spark.createDataFrame([(1, f"{one} " * n)], "doc_id long, text string")
        start = time.perf_counter()
        r = secrets.find_secrets(docs).first()
        assert r["n_hex"] == n and r["spans"].endswith(f"hex:{33 * (n - 1)}:{33 * n - 1}")
        print(n, time.perf_counter() - start)
    assert time.perf_counter() - start < 30
