"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabloom.llm import bpe, exact_dedup, hamming, html, language_model, mixing, near_dedup, passages, secrets, skew, toxicity
from tabloom.llm.queries import word_vocabulary

SCHEMA = "doc_id long, text string, source string, sketch int, component_id string"
ODD = [None, "", " \t ", "One", "a b c", "ÀB àb\u0085x", "naïve Σας 12½ <|endoftext|> it's"]


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=4)) for _ in range(n)]


def table(spark, texts, first=0):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(first + k, t, f"s{k % 3}", 1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(word_vocabulary())
    texts = ODD + [" ".join(words(k, 300)) + " Élan aaaa" for k in range(40)]
    got = by_id(bpe.token_digests(table(spark, texts).coalesce(1), word_vocabulary()))
    ids = by_id(bpe.decode(bpe.encode(table(spark, texts), word_vocabulary()), word_vocabulary()))
    for k, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(want, skip_special_tokens=False)
        assert (ids[k]["token_ids"], ids[k]["decoded"]) == (want, decoded)
        assert got[k]["n_tokens"] == len(want)
        assert got[k]["ids_sha256"] == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert got[k]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


@pytest.mark.parametrize("small, depth", [(near_dedup.SMALL, 0), (4, 0), (4, 3)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, small, depth):
    monkeypatch.setattr(near_dedup, "SMALL", small)
    monkeypatch.setattr(near_dedup, "DEPTH", depth)  # nodes that are still over the limit then are compared in blocks
    texts = list(ODD) + ["a b c", "one"]
    for base in range(6):  # copies with more and more changed words
        text = words(base, 120)
        for k in range(12):
            changed = list(text)
            for at in random.Random(k).sample(range(120), k % 7):
                changed[at] = "changed"
            texts.append(" ".join(changed))
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_dedup.near_duplicates(table(spark, texts), words=4))
    assert [got[k]["component_id"] for k in range(len(texts))] == group
    assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


def test_only_wanted_texts_are_moved(spark, capsys):
    docs = table(spark, ["a", "b", "c", None]).union(table(spark, ["again"], first=2))
    got = near_dedup.texts_of(spark.createDataFrame([(2,), (2,), (3,), (9,), (None,)], "a long"), docs)
    assert sorted(map(tuple, got.collect()), key=str) == [(2, "again"), (2, "c"), (3, None)]
    got.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out  # the ids are known to be few, so no text is shuffled


def test_exact_duplicates(spark):
    texts = ["Ab", "aB", "À", "à", None, "", "ab "]
    same_digest = lambda text: F.unhex(F.lit("00"))
    for digest in (exact_dedup.sha256_digest, same_digest):
        got = by_id(exact_dedup.duplicate_groups(table(spark, texts), digest))
        assert [got[k]["keep_id"] for k in range(7)] == [1, 1, 2, 3, 5, 5, 6]
        assert [got[k]["group_size"] for k in range(7)] == [2, 2, 1, 1, 2, 2, 1]
    assert exact_dedup.without_duplicates(table(spark, texts)).count() == 5


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "A"), (1, "b"), (2, "b"), (None, "c"), (None, "c"), (None, "b"), (None, "d"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = exact_dedup.without_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "").lower()) for r in got) == [(0, ""), (0, "c"), (0, "d"), (1, "a"), (2, "b")]


def test_mixing_meets_the_rates(spark):
    docs = table(spark, [f"text {k}" for k in range(6000)])
    rates = spark.createDataFrame([("s0", 0.5), ("s1", 20.0), ("s2", None)], "source string, rate double")
    counts = {r["source"]: r["count"] for r in mixing.mix(docs, rates).groupBy("source").count().collect()}
    assert counts["s0"] == pytest.approx(1000, rel=0.1) and counts["s1"] == pytest.approx(40_000, rel=0.03)
    assert "s2" not in counts


def test_toxicity_is_learned_for_new_texts(spark):
    texts = [" ".join(words(k, 60) + ["zounds"] * (k % 3 == 0)) for k in range(900)]  # a made-up insult
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(900)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(table(spark, [*texts, *ODD]), labels).collect()
    unseen = [r for r in got if r["held_out"] and r["doc_id"] < 900]
    assert sum(r["predicted"] == (r["doc_id"] % 3 == 0) for r in unseen) >= 0.97 * len(unseen)
    assert len(got) == 900 + len(ODD) and all(0 <= r["score"] <= 1 for r in got)


def test_repeated_passages(spark):
    shared = words(1, 80)
    fuzzy = [w if k % 25 else "changed" for k, w in enumerate(shared)]
    texts = [" ".join(words(10 + k, 100) + (shared if k < 3 else fuzzy if k == 3 else []) + words(90 + k, 30)) for k in range(8)]
    got = by_id(passages.repeated_passages(table(spark, texts + ODD)))
    assert set(got) == {0, 1, 2, 3}
    assert (got[0]["start"], got[0]["end"]) == (100, 180) and got[3]["n_words"] >= 70


def spans(df):
    return sorted((r["doc_id"], r["start"], r["end"]) for r in df.collect())


def test_passages_with_other_text_between_are_each_found(spark):
    header, footer = words(1, 60), words(2, 60)
    texts = [" ".join(header + words(10 + k, 100) + footer) for k in range(3)]
    assert spans(passages.repeated_passages(table(spark, texts))) == [(k, a, a + 60) for k in range(3) for a in (0, 160)]


def test_every_stretch_that_is_the_same_by_itself_is_found():
    # Stretches of 15 words in both texts; the first two are close enough to pass together, none passes alone.
    shared, a, b = words(3, 45), words(4, 46), words(5, 46)
    one, two = (passages.hashes(pa.array(shared[:15] + x[:6] + shared[15:30] + x[6:] + shared[30:])) for x in (a, b))
    assert passages.same_parts([(0, 0, 15), (21, 21, 15), (76, 76, 15)], one, two) == [(0, 36, 0, 36)]


def test_all_copies_in_the_first_document_are_found(spark):
    shared = words(1, 80)
    texts = [" ".join(words(10, 50) + shared + words(11, 50) + shared), " ".join(words(12, 30) + shared), " ".join(shared)]
    assert spans(passages.repeated_passages(table(spark, texts))) == [(0, 50, 130), (0, 180, 260), (1, 30, 110), (2, 0, 80)]


def test_language_scores_prefer_usual_texts(spark):
    usual = " ".join(words(5, 50))
    got = by_id(language_model.language_scores(table(spark, [usual, usual + " x", usual, " ".join(words(6, 50)), None])))
    assert got[0]["score"] > -0.5 > got[3]["score"] and got[4]["score"] is None
    # By hand: "a b" occurs twice elsewhere, "a" twice; six other words.
    small = by_id(language_model.language_scores(table(spark, ["a b", "a b c", "A B c"])))
    assert small[0]["score"] == pytest.approx((math.log(2 / 6) + math.log(1)) / 2)


def test_language_scores_know_three_words_in_a_row(spark):
    # Both texts hold pairs that others have as often; only the first one's three words occur together elsewhere.
    got = by_id(language_model.language_scores(table(spark, ["a b c", "d e f", "a b c", "d e x", "y e f"])))
    assert got[0]["score"] == pytest.approx((math.log(1 / 12) + 0 + 0) / 3)
    assert got[1]["score"] == pytest.approx((math.log(1 / 12) + 0 + math.log(0.4 * 1 / 2)) / 3)


def test_secrets_and_linked_parts(spark):
    # Made-up credentials.
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10
    texts = [f"é {access} then {key} at https://x.example/y", f"only {key}", "token: abc password=hunter2hunter2", None]
    got = by_id(secrets.find_secrets(table(spark, texts)))
    assert got[0]["spans"] == "access:2:22,key:28:68,endpoint:72:91"
    assert [got[k]["spans"] for k in (1, 2, 3)] == ["", "assign:11:34", ""]
    assert got[2]["base_sha256"] == hashlib.sha256(b"assign:11:34").hexdigest()


def test_page_text(spark):
    article = "<h1>Title</h1><p>First,  long &amp; good<br>text, with commas.<p>Second one."
    pages = [
        f"<html><nav><a href=x>Menu</a></nav><div class=ad>Buy</div><article>{article}</article><footer>End</footer>",
        f"<body><div id=top-menu>Menu</div><div><div>{article}</div><div class='comments'><p>Nice, very nice, really.</div></div>",
        None,
        "",
    ]
    rows = spark.createDataFrame([(k, "u", h) for k, h in enumerate(pages)], "page_id long, url string, html string")
    got = by_id(html.extract(rows), "page_id")
    want = "Title First, long & good text, with commas. Second one."
    assert [got[k]["text"] for k in range(4)] == [want, want, "", ""]
    assert got[0]["n_chars"] == len(want)


def test_page_text_inside_wrappers_named_after_a_sidebar():
    article, reply = "<p>First, long text.</p><p>Second one, with commas.</p>", "<p>Nice, very nice, really.</p>"
    pages = [
        f"<body><div class='content-sidebar-wrap'><article>{article}</article><div class=sidebar>More</div></div><p>End of page, and more of it, and more, and more.</p>",
        f"<body><div class='has-sidebar'><div>{article}</div><div class=sidebar>More</div></div>",
        f"<body><div>{article}</div><div class=comments>{reply * 9}</div>",
    ]
    assert [html.main_text(page) for page in pages] == ["First, long text. Second one, with commas."] * 3


def test_page_text_keeps_short_sections():
    long = " ".join(["A long section, with commas."] * 30)
    links = "<div><a href=x>Other page</a> <a href=y>Another</a></div>"
    sections = f"<div><div><p>Short.</p></div></div><div><div><p>{long}</p><p>{long}</p></div></div><div><p>End.</p></div>"
    assert html.main_text(f"<body><div>{sections}{links}</div>") == f"Short. {long} {long} End."


@pytest.mark.parametrize("size", [20, 1 << 18])
def test_nearest_codes_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hamming, "BLOCK", size)
    monkeypatch.setattr(hamming, "ASKED", size)
    pick = random.Random(3)
    codes = [pick.getrandbits(64) for _ in range(300)] + [5] * 40
    signed = [(k, c - (1 << 64) if c >> 63 else c) for k, c in enumerate(codes)] + [(999, None)]
    items = spark.createDataFrame(signed, "vec_id long, code long")
    got = hamming.nearest(items, items.filter("vec_id % 60 = 0"), k=5).orderBy("query_id", "rank").collect()
    for q in range(0, 340, 60):
        want = sorted(((c ^ codes[q]).bit_count(), k) for k, c in enumerate(codes))[:5]
        assert [(r["distance"], r["vec_id"]) for r in got if r["query_id"] == q] == want
    assert hamming.nearest(items.limit(0), items).count() == hamming.nearest(items, items.limit(0)).count() == 0
    few = hamming.nearest(items.filter("vec_id < 3"), items.filter("vec_id = 7"), k=5).collect()
    assert sorted(r["vec_id"] for r in few) == [0, 1, 2]


COLUMN = "<p>Text of a column, long enough, with commas.</p>" * 3


@pytest.mark.parametrize(
    "page, want",
    [
        ("<p>a</p> <![ <p>b</p>", "a b"),
        ("<![if x]><p>a</p><![endif]><![CDATA[ x ]]><p>b</p>", "a b"),
        ("<!--><p>a</p><!-- x --!><p>b</p><!-- never closed <p>c</p>", "a b"),
        ("<p>a</p><p>b</p><b class='never closed", "a b"),
        ("<p>a</p><p>b</p></i", "a b"),
        ("<div>" * 100_000 + "a b", "a b"),
        ("<p>a b</p>" + "<!-- " * 100_000, "a b"),
        ("<p>a b</p>" + "<b" * 100_000, "a b"),
        ("<p>a b</p>" + "</b" * 100_000 + "<!" * 100_000, "a b"),
    ],
)
def test_broken_pages_have_a_text(spark, page, want):
    # Pages are broken on purpose. Time must grow with their size, not its square.
    rows = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    start = time.perf_counter()
    assert html.extract(rows).first()["text"] == want
    assert time.perf_counter() - start < 10


def test_headlines_over_columns_are_kept():
    columns = f"<div class=row><div class=col>{COLUMN}</div><div class=col>{COLUMN}</div></div>"
    text = " ".join(["Text of a column, long enough, with commas."] * 6)
    assert html.main_text(f"<article><header><h1>Title</h1><p>Lead</p></header><div class=body>{columns}</div></article>") == f"Title Lead {text}"
    assert html.main_text(f"<body><h1>Site</h1><div><h1>Title</h1><section>{columns}</section></div>") == f"Title {text}"


@pytest.mark.parametrize("often", [2, 10**9])
def test_exact_duplicates_equal_brute_force(spark, monkeypatch, often):
    monkeypatch.setattr(skew, "OFTEN", often)
    pick = random.Random(9)
    texts = [pick.choice(["copy"] * 9 + ["Copy", "É", "é", "", None, " copy", "b", "B"]) for _ in range(300)]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups: dict = {}
    for k, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(k)
    got = by_id(exact_dedup.duplicate_groups(table(spark, texts)))
    for k, t in enumerate(texts):
        group = groups[lower(t)]
        assert (got[k]["keep_id"], got[k]["group_size"], got[k]["kept"]) == (group[-1], len(group), k == group[-1])
    assert exact_dedup.duplicate_groups(table(spark, [])).count() == 0


def test_names_of_extra_columns_never_clash(spark):
    names = ["doc_id", "text", "source", "_key", "_row", "_n", "_order", "_parts", "_source", "digest", "n"]
    docs = spark.createDataFrame([(k, f"text {k}", "s", *range(8)) for k in range(20)], names)
    rates = spark.createDataFrame([("s", 5.0)], "source string, rate double")
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == [*names, "copy"] and {tuple(r)[3:-1] for r in mixed.collect()} == {tuple(range(8))}
    kept = exact_dedup.without_duplicates(docs.unionByName(docs))
    assert kept.columns == names and sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))


def test_sign_codes(spark):
    rows = [(1, [0.5, -1.0, 0.0, 2.0]), (2, None), (3, []), (4, [1.0] * 64)]
    items = spark.createDataFrame(rows, "vec_id long, v array<double>")
    assert [r[0] for r in items.orderBy("vec_id").select(hamming.sign_code(F.col("v"))).collect()] == [0b1001, None, 0, -1]
    with pytest.raises(Exception, match="more than 64"):
        spark.createDataFrame([(1, [1.0] * 65)], "vec_id long, v array<double>").select(hamming.sign_code(F.col("v"))).collect()
