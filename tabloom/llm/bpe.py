"""Byte-pair encoding and decoding of whole corpora.

Arrow splits a batch at white space, and each distinct piece is encoded once.
The symbols of all new pieces' words lie in one flat array; each round looks up every neighbouring pair among the sorted merge
pairs, finds each word's lowest rank, and merges that pair wherever it stands
in the word. Words drop out as soon as no pair can merge.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.words import filled, flat_words, text_batches

#: How the vocabulary splits text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
#: Distinct pieces whose tokens a task remembers between batches.
REMEMBERED = 300_000
#: Bytes of text that are encoded at once; a longer text has a batch of its own.
BATCH = 6 << 20


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def ranges(counts: np.ndarray) -> np.ndarray:
    """0 to n-1 for each n in ``counts``, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


class WordBpe:
    """A vocabulary of lower-case words with word ends, read from a tokenizer's JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_id = {i: t for t, i in [*vocab.items(), *self.specials.items()]}
        self.tokens = pa.array([by_id.get(i, "") for i in range(max(by_id) + 1)], pa.string())
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + WORD_END] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        self.forget()

    def forget(self) -> None:
        """Drop the remembered pieces."""
        self.slots: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def words(self, piece: str) -> list[str]:
        """The words of a piece of text; special tokens stand among them as they are written."""
        if self.special and "<" in piece and self.special.search(piece):
            parts = self.special.split(piece)
            return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.words(part))]
        if not piece.isascii():
            # Letters are lowered one by one, so a final capital sigma has no special form.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        return WORD.findall(piece.lower())

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, and how many each piece has."""
        place: dict[str, int] = {}
        sizes, flat = [], []
        for piece in pieces:
            words = self.words(piece)
            sizes.append(len(words))
            flat += [place.setdefault(w, len(place)) for w in words]
        distinct = list(place)
        special = [k for k, w in enumerate(distinct) if w in self.specials]
        named = [self.specials[distinct[k]] for k in special]
        for k in special:
            distinct[k] = "!"  # has one token, whose id is then replaced
        ids, counts = self.merge_words(distinct)
        starts = np.append(0, np.cumsum(counts))
        ids[starts[special]] = named
        order = np.array(flat, np.int64)
        each = counts[order]
        ends = np.append(0, np.cumsum(each))[np.append(0, np.cumsum(sizes, dtype=np.int64))]
        return ids[np.repeat(starts[order], each) + ranges(each)], np.diff(ends)

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and how many each word has."""
        data = [w.encode() for w in words]
        counts = np.fromiter(map(len, data), np.int64, len(data))
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols, owner = self.inner[raw], np.repeat(np.arange(len(words)), counts)
        ends = np.cumsum(counts) - 1
        symbols[ends] = self.last[raw[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self.merged)
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.full(len(symbols), none)
            rank[:-1] = np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], none)
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(first, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            over = best == none
            done.append((owner[over], symbols[over]))
            hit = np.flatnonzero((rank == best) & ~over)
            # Of overlapping pairs, as in "aaa", every other one merges, from the left.
            run = np.concatenate([[True], np.diff(hit) != 1]) if len(hit) else np.zeros(0, bool)
            hit = hit[ranges(np.diff(np.append(np.flatnonzero(run), len(hit)))) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            stays = ~over
            stays[hit + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        owners = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
        ids = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
        return ids[np.argsort(owners, kind="stable")].astype(np.int32), np.bincount(owners, minlength=len(words))

    def piece_slots(self, pieces: pa.Array) -> np.ndarray:
        """Where each piece's ids are remembered; pieces not seen yet are encoded together."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.slots) > REMEMBERED:
            self.forget()
        new = [p for p in distinct if p not in self.slots]
        if new:
            ids, counts = self.encode_pieces(new)
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids])
        slots = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))
        return slots[coded.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Token ids of each text; null encodes as an empty text."""
        texts = filled(texts)
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)  # fewer distinct pieces; special tokens depend on case
        pieces, offsets = flat_words(pc.ascii_split_whitespace(texts))
        slots = self.piece_slots(pieces)
        counts = self.starts[slots + 1] - self.starts[slots]
        ids = self.ids[np.repeat(self.starts[slots], counts) + ranges(counts)]
        ends = np.append(0, np.cumsum(counts))[offsets]
        return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """Each list's tokens joined by one space, which is how this vocabulary decodes."""
        tokens = self.tokens.take(ids.values)
        return pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets, tokens).cast(pa.list_(pa.string())), " ")


@lru_cache(maxsize=1)
def tokenizer(definition: str) -> WordBpe:
    """The vocabulary, built once in each Python worker."""
    return WordBpe(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text, which travels with the tasks (a few MB, whatever the corpus)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text; a column of that name is replaced.

    A null text gives an empty list. The file at ``path`` defines the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(path))
    docs = docs.drop("token_ids")

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer(shared.value)
        for batch in text_batches(arrow, BATCH):
            ids = codec.encode(batch.column("text")).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "token_ids"])

    schema = docs.withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``token_ids``; null ids decode as ''."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(path))
    encoded = encoded.drop("decoded")

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer(shared.value)
        for batch in arrow:
            ids = batch.column("token_ids").cast(pa.large_list(pa.int32()))
            lists = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))), ids.flatten())
            text = codec.decode(lists).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit("")).schema)


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Token count and digests of each text's ids and of the text they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by one space) and ``decoded_sha256``. Encoding and decoding run in one pass,
    so no ids are shuffled or stored. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(path))

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer(shared.value)
        for batch in text_batches(arrow, BATCH):
            ids = codec.encode(batch.column("text"))
            numbers = pa.LargeListArray.from_arrays(ids.offsets, ids.values.cast(pa.string()))
            written = pc.binary_join(numbers.cast(pa.list_(pa.string())), " ")
            digests = [[sha256(t.encode()).hexdigest() for t in column.to_pylist()] for column in (written, codec.decode(ids))]
            counts = pc.list_value_length(ids).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, *map(pa.array, digests)], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
