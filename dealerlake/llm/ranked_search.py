"""The best documents for each of a set of queries, by term weights and impacts.

A document's impact for a term grows with the term's share of it; a score adds
weight times impact over a query's terms.  Queries are rows of a matrix with
one column for each term that any of them has, documents are columns of another
one, and their product, tile by tile, holds all scores.  Weights and impacts
are whole numbers; tiles are cut so that no sum reaches 2**53, up to which
float64 is exact, and their products are added up as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.llm.bytetext import ALPHANUMERIC, ranges, span_hashes, text_blocks, word_spans
from dealerlake.llm.storage import stored

# An impact is below this, so a tile may hold weights up to _EXACT for each query.
_IMPACT = 1_000_000
_EXACT = 2**53 // _IMPACT
# Terms of the queries answered in one go; their hashes and weights go to every task.
_SET_TERMS = 1 << 18
_QUERIES, _TERMS, _DOCS = 256, 1024, 1024


def _column(batch: pa.RecordBatch, name: str, row: int, kind) -> np.ndarray:
    return np.frombuffer(batch.column(name)[row].as_py(), kind)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term of a block of texts, in order, and the number of terms in each text."""
    starts, ends, n = word_spans(data, offsets, ALPHANUMERIC)
    return span_hashes(data, starts, ends, lower=True), n


def query_sets(queries: DataFrame, id_col: str, text_col: str, most: int) -> Iterator[list[tuple]]:
    """Queries as (id, term hashes, counts), in sets of about ``most`` terms; texts with one id make one query."""
    joined = queries.groupBy(F.col(id_col).alias("id")).agg(F.array_join(F.array_sort(F.collect_set(F.col(text_col).cast("string"))), " ").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, offsets in text_blocks(batch.column(1)):
                terms, n = _terms(data, offsets)
                found += [np.unique(t, return_counts=True) for t in np.split(terms, np.cumsum(n)[:-1])]
            columns = [pa.array([f[i].tobytes() for f in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "terms", "counts"])

    held, size = [], 0
    schema = joined.select("id").schema.add("terms", "binary").add("counts", "binary")
    for row in joined.mapInArrow(scan, schema).toLocalIterator():
        terms = np.frombuffer(row.terms, np.uint64)
        if len(terms):
            held.append((row.id, terms, np.frombuffer(row.counts, np.int64)))
            size += len(terms)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Blocks of documents (id, text) reduced to the terms in ``vocabulary``: how often each document has which, and its length."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(1)):
                words, n = _terms(data, offsets)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[at] == words
                pair, count = np.unique((np.repeat(np.arange(hi - lo), n) * len(vocabulary) + at)[known], return_counts=True)
                doc, term = np.divmod(pair, len(vocabulary))
                ids = batch.column(0)[lo:hi]
                columns = (
                    ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), n.astype(np.int64),
                    np.bincount(doc, minlength=hi - lo).astype(np.uint32), term.astype(np.uint32), count.astype(np.uint32),
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int((n > 0).sum())]), pa.array([int(n.sum())]), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                    ["n_docs", "n_terms", "ids", "missing", "lengths", "sizes", "terms", "counts"],
                )

    return docs.mapInArrow(scan, "n_docs long, n_terms long, ids binary, missing binary, lengths binary, sizes binary, terms binary, counts binary")


def document_frequencies(blocks: DataFrame, n: int) -> np.ndarray:
    """In how many documents each of ``n`` terms stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                total += np.bincount(_column(batch, "terms", row, np.uint32), minlength=n)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "n"])

    found = blocks.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(n, np.int64)
    total[found["term"].to_numpy()] = found["n"].to_numpy()
    return total


def query_tiles(queries: list[np.ndarray], weights: list[np.ndarray]) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Query matrices over compact vocabularies: the first query, and for each tile its terms and the weights of queries by terms.

    A weight above the exact range is dealt out to several columns of its term.
    """
    for first in range(0, len(queries), _QUERIES):
        some, of = queries[first : first + _QUERIES], weights[first : first + _QUERIES]
        terms, column = np.unique(np.concatenate(some), return_inverse=True)
        row = np.repeat(np.arange(len(some)), [len(q) for q in some])
        weight, heaviest = np.concatenate(of), np.zeros(len(terms), np.int64)
        np.maximum.at(heaviest, column, weight)
        parts = heaviest // _EXACT + 1
        columns, part = np.repeat(np.arange(len(terms)), parts), ranges(np.zeros(len(parts), np.int64), parts)
        order = np.argsort(column, kind="stable")
        begin = np.searchsorted(column[order], np.arange(len(terms) + 1))
        tiles, lo = [], 0
        while lo < len(columns):
            hi, total = lo, np.zeros(len(some), np.int64)
            tile = np.zeros((len(some), min(_TERMS, len(columns) - lo)))
            while hi < len(columns) and hi - lo < _TERMS:
                entries = order[begin[columns[hi]] : begin[columns[hi] + 1]]
                share = (weight[entries] + part[hi]) // parts[columns[hi]]
                if hi > lo and (total[row[entries]] + share).max() > _EXACT:
                    break
                total[row[entries]] += share
                tile[row[entries], hi - lo] = share
                hi += 1
            tiles.append((terms[columns[lo:hi]], tile[:, : hi - lo]))
            lo = hi
        yield first, tiles


def best(query: np.ndarray, score: np.ndarray, missing: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query; of equal ones the smallest documents, those without an id last."""
    order = np.lexsort([doc, missing, -score, query])
    ordered = query[order]
    kept = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]
    return query[kept], score[kept], missing[kept], doc[kept]


def top_documents(blocks: DataFrame, tiles: list, n_queries: int, n_vocabulary: int, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each task for each query."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = tuple(np.zeros(0, t) for t in (np.int64, np.int64, bool, np.int64))
        least = np.ones(n_queries, np.int64)
        column = np.full(n_vocabulary, -1)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, missing, lengths = (_column(batch, c, row, t) for c, t in (("ids", np.int64), ("missing", bool), ("lengths", np.int64)))
                sizes, terms, counts = (_column(batch, c, row, np.uint32).astype(np.int64) for c in ("sizes", "terms", "counts"))
                wide = lengths.astype(object) if 25 * n_docs * int(lengths.max(initial=0)) >> 63 else lengths
                norm = 75 + (25 * wide * n_docs // n_terms).astype(np.int64)
                owner = np.repeat(np.arange(len(ids)), sizes)
                impact = 1_000_000_000 * counts // (1000 * counts + 12 * norm[owner])
                cuts = np.searchsorted(owner, np.arange(0, len(ids) + _DOCS, _DOCS))
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    lo, hi = i * _DOCS, min((i + 1) * _DOCS, len(ids))
                    if a == b:
                        continue
                    for first, parts in tiles:
                        total = np.zeros((len(parts[0][1]), hi - lo), np.int64)
                        for chosen, weights in parts:
                            # A term dealt out to several columns of one tile has its impact in each of them.
                            one, back = np.unique(chosen, return_inverse=True)
                            column[one] = np.arange(len(one))
                            at = column[terms[a:b]]
                            column[one] = -1
                            dense = np.zeros((len(one), hi - lo))
                            dense[at[at >= 0], (owner[a:b] - lo)[at >= 0]] = impact[a:b][at >= 0]
                            total += (weights @ dense[back]).astype(np.int64)
                        query, doc = np.nonzero(total >= least[first : first + len(total), None])
                        found = (query + first, total[query, doc], missing[lo + doc], ids[lo + doc])
                        held = best(*(np.concatenate(c) for c in zip(held, found)), k)
                        full = np.flatnonzero(np.bincount(held[0], minlength=n_queries) == k)
                        least[full] = held[1][np.searchsorted(held[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[3], mask=held[2]), pa.array(held[1])], ["query", "doc_id", "score"])

    return blocks.mapInArrow(score, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", doc_text: str = "text",
           query_id: str = "item_id", query_text: str = "text", set_terms: int = _SET_TERMS) -> DataFrame:
    """The ``k`` best documents for each query: (id, rank, doc_id, score), rank 1 first.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.  Of equal scores the smaller
    document id comes first, a null one last.  Only scores above 0 count, so a query may have fewer rows, and one
    without terms has none.  A null text has no terms.  Each row of ``docs`` is a document of its own; queries with
    the same id are one query that has the terms of all its different texts.  Queries are answered in sets
    of about ``set_terms`` terms, each over all documents.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(doc_text).cast("string").alias("text"))
    spark = docs.sparkSession
    id_type = queries.select(F.col(query_id).alias("id")).schema
    found = [spark.createDataFrame([], id_type.add("rank", "integer").add("doc_id", "long").add("score", "long"))]
    for some in query_sets(queries, query_id, query_text, set_terms):
        ids, terms, counts = zip(*some)
        vocabulary = np.unique(np.concatenate(terms))
        blocks = stored(postings(texts, vocabulary), "postings")
        n_docs, n_terms = blocks.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        if not n_terms:
            break
        frequency = document_frequencies(blocks, len(vocabulary))
        weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency + 1))).astype(np.int64)
        places = [np.searchsorted(vocabulary, t) for t in terms]
        tiles = list(query_tiles(places, [weight[p] * c for p, c in zip(places, counts)]))
        top = top_documents(blocks, tiles, len(ids), len(vocabulary), n_docs, n_terms, k)
        # First among the documents of a few tasks, then among what is left of all.
        top = top.withColumn("group", F.spark_partition_id() % 256)
        for keys in (["query", "group"], ["query"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            top = top.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(ids)), "query long, " + f"id {id_type['id'].dataType.simpleString()}")
        found.append(stored(top.join(names, "query").select("id", "rank", "doc_id", "score"), "ranked"))
    return reduce(DataFrame.unionByName, found)
