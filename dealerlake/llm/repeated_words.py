"""Removal of word passages that stand more than once in a corpus.

A passage of ``length`` words is sent off by the stretch of a few words within
it that has the lowest hash.  Equal passages have the same one, so they meet in
one shard; neighbouring passages mostly share it and travel as one segment.
Each shard keeps an FM-index of its segments, and the segments of all documents
then stream through it: backward search tells how far each of them matches two
or more places, and parts of at least ``length`` words are reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.bytetext import NOT_SPACE, mixed, ranges, span_hashes, text_blocks, word_spans
from dealerlake.llm.fm_index import FmIndex, joined
from dealerlake.llm.storage import stored

_STRETCH = 8
# Bytes of segments that one index is made of.
_SHARD_BYTES = 4 << 20
# A stretch is common if so many segments of one text in _SAMPLE have it; this decides only where passages meet.
_SAMPLE, _COMMON = 32, 1024
# Copies of a common passage that one shard gets, about.
_COPIES = 1 << 14


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block, each closed by one space; where each begins (and the last ends), and their number in each text."""
    starts, ends, n = word_spans(data, offsets, NOT_SPACE)
    at = np.append(0, np.cumsum(ends - starts + 1))
    spaced = np.append(data, np.uint8(32))[ranges(starts, ends - starts + 1)]
    spaced[at[1:] - 1] = 32
    return spaced, at, n


class Common(NamedTuple):
    """What very many texts have: stretches, and passages around them, each with the number of shards that share its copies."""

    stretches: np.ndarray = np.zeros(0, np.uint64)
    passages: np.ndarray = np.zeros(0, np.uint64)
    shards: np.ndarray = np.zeros(0, np.int64)


def segments(spaced: np.ndarray, at: np.ndarray, n: np.ndarray, rows: np.ndarray, length: int, common: Common) -> tuple[np.ndarray, ...]:
    """Runs of passages that meet their equals in the same place: that place, the text, the first passage's word and the number of passages.

    The place is the hash of the lowest stretch.  Passages around common stretches stand alone, under their own hashes;
    the copies of a common passage are dealt out by text (``rows``) and position, and as each place gets hundreds, it finds them repeated.
    """
    before = np.cumsum(n) - n
    passages = np.maximum(n - length + 1, 0)
    begin = ranges(before, passages)
    if not len(begin):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    size = min(_STRETCH, length)
    wanted, width = length - size + 1, 1
    lowest = span_hashes(spaced, at[: len(at) - size], at[size:])
    while 2 * width <= wanted:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < wanted:
        lowest = np.minimum(lowest[: len(lowest) - (wanted - width)], lowest[wanted - width :])
    lowest = lowest[begin]
    text = np.repeat(np.arange(len(n)), passages)
    alone = np.isin(lowest, common.stretches)
    if alone.any():
        own = span_hashes(spaced, at[begin[alone]], at[begin[alone] + length])
        if len(common.passages):
            known = np.minimum(np.searchsorted(common.passages, own), len(common.passages) - 1)
            shards = np.where(common.passages[known] == own, common.shards[known], 1).astype(np.uint64)
            copy = rows[text[alone]] + begin[alone] - before[text[alone]]
            own = mixed(own + mixed(copy.view(np.uint64)) % shards)
        lowest[alone] = own
    new = np.append(True, (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1]))
    # A stretch that comes again and again makes a longer run, which is cut so that no segment outgrows an index's depth.
    first = np.flatnonzero(new)
    new |= (np.arange(len(new)) - first[np.cumsum(new) - 1]) % wanted == 0
    first = np.flatnonzero(new | alone)
    return lowest[first], text[first], begin[first], np.diff(np.append(first, len(begin)))


def repeat_inside(spaced: np.ndarray, at: np.ndarray, first: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the segments that hold a passage twice."""
    begin, segment = ranges(first, count), np.repeat(np.arange(len(count)), count)
    own = span_hashes(spaced, at[begin], at[begin + length])
    found = []
    for apart in range(1, int(count.max(initial=1))):
        same = np.flatnonzero(own[apart:] == own[:-apart])
        found.append(segment[same][segment[same] == segment[same + apart]])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def find_common(texts: DataFrame, length: int, sample: int, least: int) -> Common:
    """Stretches, and passages around them, that ``least`` segments or more of one text in ``sample`` have.

    At most one for every ``sample * least`` segments is found, so the result stays small beside the texts.
    Repeats of a row count once, as their copies of a passage can't be dealt out.
    """
    chosen = stored(texts.where(F.pmod(F.xxhash64("row"), F.lit(sample)) == 0).select("row", "text").dropDuplicates(["row"]), "sample")

    def count(common: Common) -> tuple[np.ndarray, np.ndarray]:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo, hi, data, offsets in text_blocks(batch.column(1)):
                    found, n = np.unique(segments(*spaced_words(data, offsets), batch.column(0)[lo:hi].to_numpy(), length, common)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["place", "n"])

        found = chosen.mapInArrow(scan, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow()
        places = found["place"].to_numpy().view(np.uint64)
        order = np.argsort(places)
        return places[order], found["n"].to_numpy()[order]

    stretches, _ = count(Common())
    if not len(stretches):
        return Common()
    passages, n = count(Common(stretches))
    return Common(stretches, passages, np.maximum(n * sample // _COPIES, 1))


def shared_places(texts: DataFrame, length: int, common: Broadcast) -> DataFrame:
    """(row, places): for each text those places of its segments to which another segment goes as well, or one that repeats a passage itself."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(1)):
                rows = batch.column(0)[lo:hi].to_numpy()
                spaced, at, n = spaced_words(data, offsets)
                place, text, first, count = segments(spaced, at, n, rows, length, common.value)
                # A segment that is its own counterpart goes twice.
                twice = np.append(np.arange(len(place)), repeat_inside(spaced, at, first, count, length))
                place, text = place[twice], text[twice]
                yield pa.RecordBatch.from_arrays([pa.array(place.view(np.int64)), pa.array(rows[text])], ["place", "row"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps rows whose neighbour has the same place; the last one waits for the next batch."""
        place, row, told = np.zeros(0, np.int64), np.zeros(0, np.int64), False
        for batch in batches:
            place, row = np.append(place, batch.column(0).to_numpy()), np.append(row, batch.column(1).to_numpy())
            if not len(place):
                continue
            same = place[1:] == place[:-1]
            kept = np.append(told, same) | np.append(same, False)
            yield pa.RecordBatch.from_arrays([pa.array(place[:-1][kept[:-1]]), pa.array(row[:-1][kept[:-1]])], ["place", "row"])
            place, row, told = place[-1:], row[-1:], bool(kept[-1])
        if told:
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(row)], ["place", "row"])

    pairs = texts.select("row", "text").mapInArrow(scan, "place long, row long").repartition("place").sortWithinPartitions("place")
    return pairs.mapInArrow(meet, "place long, row long").groupBy("row").agg(F.collect_list("place").alias("places"))


def repeated_parts(words: pa.Table, length: int) -> pa.RecordBatch:
    """Parts of a shard's segments that stand in it twice or more, as (row, start, end) in words of their text."""
    row, start = words.column("row").to_numpy(), words.column("start").to_numpy()
    _, offsets, data = (found := pa.concat_arrays(words.column("words").chunks)).buffers()
    at = np.frombuffer(offsets, np.int32)[found.offset : found.offset + len(found) + 1].astype(np.int64)
    data, at = np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]
    # Equal segments are searched once; they stand in the index twice, as no search asks for more.
    _, one, which, copies = np.unique(span_hashes(data, at[:-1], at[1:]), return_index=True, return_inverse=True, return_counts=True)
    sizes = np.diff(at)[one]
    data = data[ranges(at[one], sizes)]
    ends = np.flatnonzero(data == 32)
    number = np.unique(span_hashes(data, np.append(0, ends[:-1] + 1), ends), return_inverse=True)[1] + 1
    n = np.diff(np.append(0, np.searchsorted(ends, np.cumsum(sizes))))
    first = np.cumsum(n) - n
    twice = np.flatnonzero(copies > 1)
    index = FmIndex(joined(np.concatenate([number, number[ranges(first[twice], n[twice])]]), np.concatenate([n, n[twice]])), 2 * length)
    segment, begin, end = index.repeats(number, first, first + n, length)
    # Back to every text that has the segment.
    order = np.argsort(segment, kind="stable")
    each = np.bincount(segment, minlength=len(n))
    part = order[ranges((np.cumsum(each) - each)[which], each[which])]
    origin = np.repeat(start - first[which], each[which])
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(row, each[which])), pa.array(origin + begin[part]), pa.array(origin + end[part])], ["row", "start", "end"])


def settled(words: pa.Table, length: int) -> tuple[pa.RecordBatch, pa.Table]:
    """Answers for segments of one place that have copies, and what is left to wait for more: two of each of them, and those without."""
    _, offsets, data = (found := pa.concat_arrays(words.column("words").chunks)).buffers()
    at = np.frombuffer(offsets, np.int32)[found.offset : found.offset + len(found) + 1].astype(np.int64)
    hashes = span_hashes(np.frombuffer(data, np.uint8)[: at[-1]], at[:-1], at[1:])
    order = np.argsort(hashes, kind="stable")
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    rank = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    later[order] = rank > 1
    told = words.filter(pa.array(later))
    n = np.array([w.count(b" ") for w in told.column("words").to_pylist()], np.int64)
    start = told.column("start").to_numpy()
    answers = pa.RecordBatch.from_arrays([pa.array(told.column("row").to_numpy()), pa.array(start), pa.array(start + n)], ["row", "start", "end"])
    return answers, words.filter(pa.array(~later))


def repeated_words(texts: DataFrame, length: int, sample: int = _SAMPLE, least: int = _COMMON, shard_bytes: int = _SHARD_BYTES) -> DataFrame:
    """(row, start, end): parts of each text (row, id, text), in words, made of passages that stand elsewhere too."""
    common = texts.sparkSession.sparkContext.broadcast(find_common(texts, length, sample, least))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(2)):
                spaced, at, n = spaced_words(data, offsets)
                before, row, shared = np.cumsum(n) - n, batch.column(0)[lo:hi].to_numpy(), batch.column(3)[lo:hi]
                place, text, first, count = segments(spaced, at, n, row, length, common.value)
                # Places are told apart by text as well; a clash only means a needless search.
                of_text = lambda places, texts: places ^ mixed(texts.astype(np.uint64) + np.uint64(1))
                wanted = of_text(shared.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(hi - lo), shared.value_lengths().to_numpy()))
                kept = np.isin(of_text(place, text), wanted)
                place, text, first, count = place[kept], text[kept], first[kept], count[kept]
                begin, end = at[first], at[first + count + length - 1]
                total = np.append(0, np.cumsum(end - begin))
                cuts = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1], shard_bytes)), len(first)))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    content = spaced[ranges(begin[a:b], (end - begin)[a:b])]
                    words = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((total[a : b + 1] - total[a]).astype(np.int32)), pa.py_buffer(content)])
                    columns = [pa.array(place[a:b].view(np.int64)), pa.array(row[text[a:b]]), pa.array(first[a:b] - before[text[a:b]]), words]
                    yield pa.RecordBatch.from_arrays(columns, ["place", "row", "start", "words"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("words").nbytes
            if size > shard_bytes:
                table = pa.Table.from_batches(held)
                place = table.column("place").to_numpy()
                last = int(np.searchsorted(place, place[-1]))
                if last:
                    yield repeated_parts(table.slice(0, last), length)
                    table = table.slice(last)
                else:
                    answers, table = settled(table, length)
                    yield answers
                held, size = table.combine_chunks().to_batches(), table.column("words").nbytes
        if held:
            yield repeated_parts(pa.Table.from_batches(held), length)

    # The same columns as where the answers come back, so that Spark deals the texts out once.
    found = texts.join(shared_places(texts, length, common), "row").select("row", "id", "text", "places").mapInArrow(cut, "place long, row long, start long, words binary")
    return found.repartition("place").sortWithinPartitions("place").mapInArrow(search, "row long, start long, end long")


def without_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35,
                           sample: int = _SAMPLE, least: int = _COMMON, shard_bytes: int = _SHARD_BYTES) -> DataFrame:
    """Texts without the words of passages that stand more than once: (id, n_words, n_removed, kept).

    A passage is ``length`` neighbouring words of one document; it is repeated if its words start at any other place of
    the corpus too, in the same document or another one, and all its places go.  Words are what stands between ASCII
    white space; ``kept`` joins the rest by single spaces.  Passages are judged on the input and may overlap.  A null
    text has no words, one of fewer than ``length`` stays whole, and each row is a document of its own, also if ids repeat.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.xxhash64(id_col, text).alias("row"), F.col(id_col).cast("long").alias("id"), text.alias("text"))
    spans = repeated_words(texts, length, sample, least, shard_bytes).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(2)):
                spaced, at, n = spaced_words(data, offsets)
                before = np.append(0, np.cumsum(n))
                spans = batch.column(3)[lo:hi]
                shift = np.repeat(before[:-1], spans.value_lengths().fill_null(0).to_numpy())
                parts = spans.flatten()
                edges = np.zeros(before[-1] + 1, np.int64)
                np.add.at(edges, parts.field("start").to_numpy() + shift, 1)
                np.add.at(edges, parts.field("end").to_numpy() + shift, -1)
                kept = np.cumsum(edges)[:-1] == 0
                n_kept = np.diff(np.append(0, np.cumsum(kept))[before])
                # The space after a text's last word goes as well.
                stays = np.repeat(kept, np.diff(at))
                ordinal = np.cumsum(kept)
                last = np.flatnonzero(kept)[ordinal[before[1:] - 1][n_kept > 0] - 1] if kept.any() else np.zeros(0, np.int64)
                stays[at[last + 1] - 1] = False
                sizes = np.diff(np.append(0, np.cumsum(stays))[at[before]])
                content = pa.LargeStringArray.from_buffers(hi - lo, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(spaced[stays]))
                yield pa.RecordBatch.from_arrays([batch.column(1)[lo:hi], pa.array(n), pa.array(n - n_kept), content.cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    return texts.join(spans, "row", "left").select("row", "id", "text", "spans").mapInArrow(keep, "id long, n_words long, n_removed long, kept string")
