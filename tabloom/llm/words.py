"""Words and word hashes of whole batches of texts, as flat arrays.

A batch is tokenised column-wise: Arrow splits the texts, equal words are
hashed once, and the result is one flat array of word hashes with the offset
at which each text starts. Nothing loops over single words.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> SHIFT)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def filled(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of texts with '' for null, with offsets wide enough for long texts.

    The texts are copied, since Arrow's string functions misread slices of such arrays.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.large_string()), "").take(pa.array(np.arange(len(texts))))


def text_batches(arrow: Iterator[pa.RecordBatch], size: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so memory doesn't follow the input's batches."""
    for batch in arrow:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, end - at)
            at = end


def flat_words(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of a split column in one array, and the offsets where each text begins.

    Empty pieces are no words. A text without words has an empty range.
    """
    words, offsets = lists.flatten(), lists.offsets.to_numpy()
    offsets = offsets - offsets[0]
    there = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate([[0], np.cumsum(there.to_numpy(zero_copy_only=False))])
    return words.filter(there), kept[offsets]


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs between ASCII white space, with A-Z in lower case, and each text's offset."""
    return flat_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def bare_word_hash(word: str) -> int:
    """A 64-bit hash of a word without the punctuation around it."""
    return xxhash.xxh3_64_intdigest(word.strip(string.punctuation))


def hashes(words: pa.Array, digest: Callable[[str], int] = xxhash.xxh3_64_intdigest) -> np.ndarray:
    """A 64-bit hash of every word; equal words are hashed once."""
    if not len(words):
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    each = np.fromiter((digest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return each[coded.indices.to_numpy()]


def grams(codes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words that stays inside its text, and their offsets.

    A text with fewer words, but at least one, gives its whole sequence as one run.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    starts = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(offsets[:-1] - starts[:-1], counts) + np.arange(starts[-1])
    end = np.repeat(offsets[1:], counts)
    padded = np.concatenate([codes, np.zeros(size, np.uint64)])
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        word = np.where(first + k < end, padded[first + k], np.uint64(k + 1))
        out = mix(out * MIX + word)
    return out, starts
