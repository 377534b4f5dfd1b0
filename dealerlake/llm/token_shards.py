"""Tokenised corpus in shards: each a wavelet matrix of token ids with its documents' lengths.

Shards stand in ascending document order, so their ids joined are the training
stream.  A shard answers what token stands at a place, how often a token
occurs and where, from its bit planes alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.llm.encoding import Encoder
from dealerlake.llm.wavelet import WaveletMatrix
from dealerlake.session import new_location

SHARD_SCHEMA = "part int, shard int, ids array<long>, lengths array<int>, n_tokens long, matrix binary"
_encoders: dict[int, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """The worker's encoder; it keeps what it knows from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def write_shards(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0, shard_tokens: int = 1 << 17) -> None:
    """Encode all texts and write them as shards of about ``shard_tokens`` ids below ``path``.

    ``end_id`` follows each document; a null text is empty; null ids come first and
    rows with one id stand in the order of their text's hash.  A text is never split, so a very long one
    makes a long shard.  The tokenizer's definition travels with the job; executors need no file.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = _encoder(definition.value), TaskContext.get().partitionId(), 0
        held, lengths, ids, total = [], [], [], 0

        def row() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(held)).to_bytes()
            return pa.RecordBatch.from_pylist(
                [{"part": part, "shard": shard, "ids": ids, "lengths": lengths, "n_tokens": total, "matrix": matrix}],
                pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("n_tokens", pa.int64()), ("matrix", pa.binary())]),
            )

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for lo, hi, tokens, counts in encoder.encode_texts(batch.column(1)):
                ends = np.cumsum(counts)
                tokens = np.insert(tokens, ends, end_id)
                ends = ends + np.arange(1, hi - lo + 1)
                done = 0
                while done < hi - lo:
                    before = int(ends[done - 1]) if done else 0
                    upto = max(done + 1, int(np.searchsorted(ends, before + shard_tokens - total, "right")))
                    held.append(tokens[before : ends[upto - 1]])
                    lengths.extend((counts[done:upto] + 1).tolist())
                    ids.extend(keys[lo + done : lo + upto])
                    total += int(ends[upto - 1]) - before
                    done = upto
                    if total >= shard_tokens or done < hi - lo:
                        yield row()
                        held, lengths, ids, total, shard = [], [], [], 0, shard + 1
        if ids:
            yield row()

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_shards(spark, path: str) -> DataFrame:
    """The shards below ``path`` with ``start``: the number of ids in all shards before."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    places = shards.select("part", "shard", "n_tokens").withColumn("before", F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens"))
    places = places.join(parts, "part").select("part", "shard", (F.col("base") + F.col("before")).alias("start"))
    return shards.join(places, ["part", "shard"])


def documents_in(shards: DataFrame) -> DataFrame:
    """Per document, decoded from its shard: id, start, n_tokens, and the CRC-32 of its ids as little-endian 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, ids, lengths, matrix in zip(*(batch.column(i) for i in range(4))):
                raw = memoryview(WaveletMatrix.from_bytes(matrix.as_py()).decode().astype("<u4")).cast("B")
                n = lengths.values.to_numpy().astype(np.int64)
                ends = np.cumsum(n)
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - n).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(start.as_py() + ends - n), pa.array(n), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"]
                )

    return shards.select("start", "ids", "lengths", "matrix").mapInArrow(decode, "id long, start long, n_tokens long, ids_crc32 long")


def tokenise(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as token shards to the shared folder and describe each document as read back: (id, start, n_tokens, ids_crc32)."""
    path = new_location(docs.sparkSession, "token-shards")
    write_shards(docs, tokenizer_path, path, end_id)
    return documents_in(read_shards(docs.sparkSession, path))
