"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints of similar texts differ in few bits.  Comparing all of them with
each other is out of the question, so a covering code supplies anchors: every
64-bit word lies within the code's covering radius of an anchor.  Two
fingerprints at most ``t`` bits apart have a word between them at most
``ceil(t / 2)`` bits from either.  The anchor that covers this word is within
the covering radius plus that share of the threshold of both, so replicating
each fingerprint to all anchors in that reach makes every close pair meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.components import connected_components
from dealerlake.llm.storage import stored

# Cyclic perfect codes (length, generator polynomial) that together cover 64 bits:
# two binary Golay codes, a Hamming code and a repetition code; 2**36 anchors.
CODES = ((23, 0xC75), (23, 0xC75), (15, 0b10011), (3, 0b111))


def fingerprint(text: str | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles; a text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in joined), np.uint64, len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 14, len(hashes), 1 << 14)):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """(id, text_key, fingerprint) of each row; the fingerprint is a long with the same 64 bits, ``text_key`` a hash of the text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words_per_shingle) for t in batch.column(2)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["id", "text_key", "fingerprint"])

    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text")).mapInArrow(scan, "id long, text_key long, fingerprint long")


def remainder(words: np.ndarray, length: int, generator: int) -> np.ndarray:
    """Remainder of each word, read as a polynomial over two elements, by the generator."""
    degree = generator.bit_length() - 1
    words = words.astype(np.int64)
    for i in range(length - 1, degree - 1, -1):
        words = words ^ ((words >> i & 1) * (generator << (i - degree)))
    return words


@lru_cache
def leaders(length: int, generator: int) -> np.ndarray:
    """The lightest difference to a code word, by remainder."""
    found: dict[int, int] = {}
    for weight in range(length + 1):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(length), weight)])
        for r, e in zip(remainder(errors, length, generator).tolist(), errors.tolist()):
            found.setdefault(r, e)
        if len(found) == 1 << (generator.bit_length() - 1):
            return np.array([found[r] for r in range(len(found))], np.uint64)
    raise ValueError("not a generator of a code of this length")


def nearest_anchor(words: np.ndarray) -> np.ndarray:
    """The anchor that covers each 64-bit word."""
    anchors, shift = np.zeros_like(words), 0
    for length, generator in CODES:
        part = words >> np.uint64(shift) & np.uint64((1 << length) - 1)
        anchors |= (part ^ leaders(length, generator)[remainder(part, length, generator)]) << np.uint64(shift)
        shift += length
    return anchors


def anchors_in_reach(words: np.ndarray, share: int) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within the covering radius plus ``share`` bits: row numbers and anchors, without repeats."""
    flips = np.array([sum(1 << b for b in bits) for w in range(share + 1) for bits in combinations(range(64), w)], np.uint64)
    found = np.sort(nearest_anchor((words[:, None] ^ flips).ravel()).reshape(len(words), -1), axis=1)
    fresh = np.ones(found.shape, bool)
    fresh[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(fresh)[0], found[fresh]


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b) of different fingerprints at most ``max_bits`` apart, from a table of distinct ``fingerprint``."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_numpy().view(np.uint64)
            for part in np.split(words, range(4096, len(words), 4096)):
                row, anchor = anchors_in_reach(part, (max_bits + 1) // 2)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(part[row].view(np.int64))], ["anchor", "fingerprint"])

    at = prints.select("fingerprint").mapInArrow(replicate, "anchor long, fingerprint long")
    a, b = at.toDF("anchor", "a"), at.toDF("anchor", "b")
    return a.join(b, (a.anchor == b.anchor) & (a.a < b.b) & (F.bit_count(a.a.bitwiseXOR(b.b)) <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and component of each row: (id, fingerprint long, component_id).

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that links reach.
    Equal fingerprints are one node from the start, so exact copies cost one
    comparison, however many there are.  Null and empty texts and texts of white space have fingerprint 0
    and are linked like any other; repeated rows stay; a row with a null id
    takes part, but never names a component unless all its members lack one.
    """
    return grouped(docs, id_col, text_col, words_per_shingle, max_bits).select("id", "fingerprint", F.col("first.id").alias("component_id"))


def grouped(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int, max_bits: int) -> DataFrame:
    """Each row's (id, text_key, fingerprint) and the ``first`` (id, text_key) of its component."""
    prints = stored(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    named = F.when(F.col("id").isNotNull(), F.struct("id", "text_key"))
    nodes = prints.groupBy("fingerprint").agg(F.min(named).alias("first"))
    roots = connected_components(close_fingerprints(nodes, max_bits))
    nodes = nodes.join(roots, nodes.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = nodes.groupBy("root").agg(F.min("first").alias("smallest"))
    return prints.join(nodes.join(smallest, "root").select("fingerprint", F.col("smallest").alias("first")), "fingerprint")


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Rows that repeat an id and its text count as one.  Rows with one id and different texts are judged by themselves,
    each in the group of its own text.  A row without an id cannot be told from others without one, so only repeats of its text go.
    """
    found = grouped(docs.where("doc_id is not null"), "doc_id", "text", words_per_shingle, max_bits)
    extra = found.where(F.struct("id", "text_key") != F.col("first")).select(F.col("id").alias("doc_id"), F.col("text_key").alias("_text_key")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    return keyed.join(extra, ["doc_id", "_text_key"], "left_anti").dropDuplicates(["doc_id", "_text_key"]).select(docs.columns)
