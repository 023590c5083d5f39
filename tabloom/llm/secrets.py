"""Secrets in texts, with weak findings linked into credentials.

Some strings are secrets by themselves: an assigned password, an access key id
or a long hexadecimal value. Others, such as an account name, a bare key or a
service address, only matter together. An interval join brings the parts that
lie close to each other in a text together, and a weak part is reported only if
the parts that complete it are there.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.storage import stored

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds that are always reported, in the order in which spans with one start are listed.
BASE = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
#: Kinds that are reported only with the roles that complete them nearby.
WEAK = {
    "account": r"""(?<![A-Za-z0-9])(?i:user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""",
    "key": "(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"""(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|s3)://[^\s"'<>]+""",
}
ROLE = {"assign": "secret", "key": "secret", "access": "identifier", "account": "identifier"}
COMPLETED_BY = {"account": ["secret"], "key": ["identifier"], "endpoint": ["identifier", "secret"]}
#: Text without these holds none of that kind.
SIGN = {"access": "AKIA", "endpoint": "://"}
#: Matches that are placed together.
CHUNK = 256
#: Parts belong together if they start at most so many characters apart.
SCOPE = 200


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def shifted(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end")))


def placed(parts: Column) -> Column:
    """Start and end of every match that fits, from the lengths of the matches and the gaps before them.

    Each step of a running sum copies what was gathered so far. Matches are
    therefore placed within chunks, and the chunks are then shifted.
    """

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["fits"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    count = F.ceil(F.size(parts) / CHUNK).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.aggregate(F.slice(parts, i * CHUNK + 1, CHUNK), first, add))

    def put_together(chunks: Column) -> Column:
        begins = F.aggregate(chunks, F.array(F.lit(0)), lambda at, chunk: F.concat(at, F.array(F.element_at(at, -1) + chunk["at"])))
        return F.flatten(F.zip_with(chunks, F.slice(begins, 1, F.size(chunks)), lambda chunk, at: shifted(chunk["spans"], at)))

    return once(chunks, put_together)


def found(text: Column, kind: str, pattern: str) -> Column:
    """Start and end of every match, in characters; matches that are too short are left out."""
    shortest = {
        "assign": lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 8,
        "access": lambda m: F.length(m) >= 16,
        "hex": lambda m: F.length(m) >= 32,
    }.get(kind, lambda m: m.isNotNull())
    if kind == "hex":
        pattern = "[0-9a-f]{32,}"  # finds the same, without listing every short run
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), shortest(match).alias("fits")),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = once(parts, placed)
    return F.when(text.contains(SIGN[kind]), spans).otherwise(none) if kind in SIGN else spans


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then in the order of the kinds."""
    text = lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, [*BASE, *WEAK])), s["rank"]), s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(spans), text), ",")


def ranked(kinds: dict[str, str]) -> Column:
    """All spans of some kinds in one array."""
    order = [*BASE, *WEAK]

    def one(kind: str) -> Column:
        rank = F.lit(order.index(kind) + 1).alias("rank")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), rank, s["end"].alias("end")))

    return F.concat(*map(one, kinds))


def linked(scanned: DataFrame) -> DataFrame:
    """Weak parts with all that completes them within :data:`SCOPE` characters: ``row`` and ``more``, an array of spans."""
    order = [*BASE, *WEAK]
    parts = scanned.select("row", F.explode(ranked(BASE | WEAK)).alias("part")).select("row", "part.*").distinct()
    zone = F.floor(F.col("start") / SCOPE)
    weak = parts.filter(F.col("rank") > len(BASE)).withColumn("zone", F.explode(F.array(zone - 1, zone, zone + 1)))
    role = reduce(lambda rest, k: F.when(F.col("rank") == order.index(k) + 1, ROLE[k]).otherwise(rest), ROLE, F.lit(None))
    near = parts.select("row", F.col("start").alias("other"), zone.alias("zone"), role.alias("role")).filter("role is not null")
    joined = weak.join(near, ["row", "zone"]).filter(F.abs(F.col("start") - F.col("other")) <= SCOPE)
    roles = joined.groupBy("row", "start", "rank", "end").agg(*(F.max(F.col("role") == r).alias(r) for r in ("secret", "identifier")))
    whole = [(F.col("rank") == order.index(k) + 1) & reduce(Column.__and__, map(F.col, needs)) for k, needs in COMPLETED_BY.items()]
    return roles.filter(reduce(Column.__or__, whole)).groupBy("row").agg(F.collect_list(F.struct("start", "rank", "end")).alias("more"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Where secrets stand in every text.

    Returns one row per input row: ``doc_id``, the counts ``n_assign``,
    ``n_access`` and ``n_hex``, ``base_sha256`` (of the list of those spans) and
    ``spans`` (the list with the linked weak parts added). A span is
    ``kind:start:end`` in characters, end exclusive. Null texts count as empty;
    repeated rows give equal results, and extra columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    columns = [found(text, kind, pattern).alias(kind) for kind, pattern in (BASE | WEAK).items()]
    scanned = stored(docs.select("doc_id", F.struct("doc_id", F.xxhash64(text)).alias("row"), *columns), "spans")
    weak = linked(scanned.filter(reduce(Column.__or__, [F.size(k) > 0 for k in WEAK])))
    both = scanned.join(weak, "row", "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return both.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE),
        F.sha2(listed(ranked(BASE)), 256).alias("base_sha256"),
        listed(F.concat(ranked(BASE), F.coalesce("more", none))).alias("spans"),
    )
