"""Benchmark passages in a corpus, found through a positional inverted index.

The index stores, for blocks of documents, every word with all its positions.
A passage is looked up from its rarest words: the positions of the rarest one,
shifted to where the passage would start, are intersected with those of the
next, and so on.  All passages go through a block together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.bytetext import ALPHANUMERIC, ranges, span_hashes, text_blocks, word_spans
from dealerlake.llm.storage import stored

# In a block, ``terms`` are the sorted hashes of its words and ``ends`` where each one's ``positions`` end.
INDEX_SCHEMA = "block long, ids array<long>, n_words array<int>, terms binary, ends binary, positions binary"
_BLOCK_BYTES = 2 << 20
_CANDIDATES = 1 << 20
_PASSAGES = 1 << 19
# Free positions between two documents of a block, so that no passage reaches from one into the next.
_GAP = 256


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of all words, one row for each block of about 2 MB of text.

    Words are runs of letters and digits in any script, with A-Z as a-z, known by a 64-bit hash.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(1), _BLOCK_BYTES):
                starts, ends, n_words = word_spans(data, offsets, ALPHANUMERIC)
                words = span_hashes(data, starts, ends, lower=True)
                order = np.argsort(words, kind="stable")
                words = words[order]
                positions = (np.arange(len(order)) + _GAP * np.repeat(np.arange(hi - lo), n_words)).astype(np.uint32)[order]
                last = np.flatnonzero(np.append(words[1:] != words[:-1], True)) if len(words) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number]), pa.array([batch.column(0)[lo:hi].to_pylist()], pa.list_(pa.int64())), pa.array([n_words.tolist()], pa.list_(pa.int32())),
                        pa.array([words[last].tobytes()], pa.binary()), pa.array([(last + 1).astype(np.uint32).tobytes()], pa.binary()), pa.array([positions.tobytes()], pa.binary()),
                    ],
                    ["block", "ids", "n_words", "terms", "ends", "positions"],
                )
                number += 1

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(build, INDEX_SCHEMA)


def passages(texts: DataFrame, id_col: str, text_col: str, length: int) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray]]:
    """All windows of ``length`` words of the texts, in sets of bounded size: item names, windows, and which item has which window.

    A text of fewer words is one window, filled up with zeros.  The driver holds one set at a time.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(1)):
                starts, ends, n = word_spans(data, offsets, ALPHANUMERIC)
                words, before = span_hashes(data, starts, ends, lower=True), np.append(0, np.cumsum(n))
                for i in range(hi - lo):
                    for at in range(0, max(1, int(n[i]) - length + 1), _PASSAGES) if n[i] else ():
                        part = words[before[i] + at : min(before[i + 1], before[i] + at + _PASSAGES + length - 1)]
                        yield pa.RecordBatch.from_arrays([batch.column(0)[lo + i : lo + i + 1], pa.array([part.tobytes()], pa.binary())], ["item", "words"])

    rows = texts.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).cast("string").alias("text")).mapInArrow(hashed, "item string, words binary")
    names, windows, total = [], [], 0

    def whole():
        distinct, which = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
        return names, distinct, np.repeat(np.arange(len(names)), list(map(len, windows))), which.ravel()

    for item, raw in rows.toLocalIterator():
        words = np.frombuffer(raw, np.uint64)
        words = np.pad(words, (0, max(0, length - len(words))))
        names.append(item)
        windows.append(np.lib.stride_tricks.sliding_window_view(words, length))
        total += len(windows[-1])
        if total >= _PASSAGES:
            yield whole()
            names, windows, total = [], [], 0
    if names:
        yield whole()


def occurrences(windows: np.ndarray, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur in a block: window numbers and positions of their first words.

    With ``slop``, each word may stand up to so many places from where it would
    stand beside the window's rarest word.
    """
    if windows.shape[1] + 2 * slop >= _GAP:
        raise ValueError(f"windows and slop must stay below {_GAP} words")
    at = np.searchsorted(terms, windows)
    known = np.append(terms, np.uint64(0))[at] == windows
    filler = windows == 0
    alive = np.flatnonzero((known | filler).all(axis=1))
    at, filler = at[alive], filler[alive]
    first = np.append(0, ends).astype(np.int64)
    count = np.where(filler, np.iinfo(np.int64).max, np.diff(first, append=first[-1])[at])
    by_rarity = np.argsort(count, axis=1, kind="stable")
    # Postings as single sorted numbers: term, then position.
    keys = (np.repeat(np.arange(len(terms)), np.diff(first)) << 32) | positions
    found_window, found_at = [], []
    rarest = np.take_along_axis(count, by_rarity[:, :1], 1).ravel() if len(alive) else np.zeros(0, np.int64)
    groups = np.cumsum(rarest) // _CANDIDATES
    for part in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(groups)) + 1) if len(alive) else ():
        row = np.repeat(part, rarest[part])
        anchor = by_rarity[row, 0]
        start = positions[ranges(first[at[part, by_rarity[part, 0]]], rarest[part])].astype(np.int64) - anchor
        for step in range(1, windows.shape[1]):
            column = by_rarity[row, step]
            wanted = (at[row, column] << 32) + start + column
            place = np.searchsorted(keys, wanted - slop)
            fits = (np.take(keys, place, mode="clip") <= wanted + slop) & (place < len(keys)) | filler[row, column]
            row, start = row[fits], start[fits]
        found_window.append(alive[row])
        found_at.append(start)
    return np.concatenate([np.zeros(0, np.int64), *found_window]), np.concatenate([np.zeros(0, np.int64), *found_at])


def find_passages(index: DataFrame, texts: DataFrame, id_col: str = "item_id", text_col: str = "text", length: int = 13, slop: int = 0) -> DataFrame:
    """Documents that hold passages: block, place in the block, hit runs of words (from, to) and item names.

    ``index`` is a stored ``positional_index``.  Texts are looked up in sets of bounded size, each against all blocks.
    """
    spark, found = index.sparkSession, None
    for names, windows, item, which in passages(texts, id_col, text_col, length):
        sent = spark.sparkContext.broadcast((names, windows, item, which))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, windows, item, which = sent.value
            by_window = np.argsort(which, kind="stable")
            items_of, n_items = item[by_window], np.bincount(which, minlength=len(windows))
            first_item = np.cumsum(n_items) - n_items
            long = (windows != 0).sum(axis=1)
            for batch in batches:
                for block, n_words, *raw in zip(*(batch.column(i) for i in range(5))):
                    terms, ends, positions = (np.frombuffer(r.as_py(), t) for r, t in zip(raw, (np.uint64, np.uint32, np.uint32)))
                    window, start = occurrences(windows, terms, ends, positions, slop)
                    n = n_words.values.to_numpy().astype(np.int64)
                    begins = np.cumsum(n + _GAP) - n - _GAP
                    doc = np.searchsorted(begins, np.maximum(start, 0), "right") - 1
                    a, b = np.maximum(start - begins[doc], 0), np.minimum(start - begins[doc] + long[window], n[doc])
                    pairs = np.unique(np.stack([np.repeat(doc, n_items[window]), items_of[ranges(first_item[window], n_items[window])]]), axis=1)
                    order = np.lexsort([a, doc])
                    doc, a, b = doc[order], a[order], b[order]
                    for one in np.unique(doc):
                        lo, hi = np.searchsorted(doc, [one, one + 1])
                        runs = merged(a[lo:hi], b[lo:hi])
                        yield pa.RecordBatch.from_pylist(
                            [{"block": block.as_py(), "place": int(one), "runs": runs, "items": [names[i] for i in pairs[1, pairs[0] == one]]}], _FOUND
                        )

        part = index.select("block", "n_words", "terms", "ends", "positions").mapInArrow(search, "block long, place int, runs array<array<int>>, items array<string>")
        found = part if found is None else found.union(part)
    return found if found is not None else spark.createDataFrame([], "block long, place int, runs array<array<int>>, items array<string>")


_FOUND = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("runs", pa.list_(pa.list_(pa.int32()))), ("items", pa.list_(pa.string()))])


def merged(a: np.ndarray, b: np.ndarray) -> list[list[int]]:
    """Joins overlapping runs from ``a``, in ascending order, to ``b``."""
    b = np.maximum.accumulate(b)
    new = np.flatnonzero(np.append(True, a[1:] > b[:-1]))
    return np.stack([a[new], b[np.append(new[1:], len(a)) - 1]], axis=1).tolist()


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", length: int = 13, slop: int = 0, least_share: float = 0.05) -> DataFrame:
    """How much of each document consists of benchmark passages: id, n_words, n_hit, items, contaminated.

    A passage is ``length`` consecutive words of a benchmark text, or all of a
    shorter one.  ``n_hit`` counts a document's words inside any passage that
    occurs in it, ``items`` names the texts these passages come from, in
    ascending order.  A document is contaminated when hit words make up
    ``least_share`` of it.  Null and empty texts have no words and hit nothing;
    each repeated row is judged; items that share a name, or have none (named by
    an empty string), count once.
    """
    index = stored(positional_index(docs, id_col), "positional-index")
    found = find_passages(index, benchmark, length=length, slop=slop).groupBy("block", "place").agg(
        F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    # Runs of several sets of passages may overlap: count only what lies beyond the farthest end so far.
    step = lambda state, run: F.struct(
        (state["hit"] + F.greatest(run[1] - F.greatest(run[0], state["end"]), F.lit(0))).alias("hit"), F.greatest(run[1], state["end"]).alias("end")
    )
    hit = F.aggregate("runs", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")), step)["hit"]
    rows = index.select("block", F.posexplode(F.arrays_zip("ids", "n_words")).alias("place", "doc")).select("block", "place", F.col("doc.ids").alias("id"), F.col("doc.n_words").alias("n_words"))
    n_hit = F.coalesce(hit, F.lit(0)).cast("long")
    return rows.join(found, ["block", "place"], "left").select(
        "id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(least_share))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 13, least_share: float = 0.05) -> DataFrame:
    """``docs`` without the rows that ``contamination`` marks; a hash of id and text tells rows apart, so null ids are fine."""
    row = "_hash_of_row"
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    marked = contamination(keyed, benchmark, row, length, least_share=least_share).where("contaminated").select(F.col("id").alias(row)).distinct()
    return keyed.join(marked, row, "left_anti").select(docs.columns)
