"""Removal of passages that already stand in an earlier document.

A passage of ``length`` bytes goes where its rarest-looking stretch sends it:
of all short stretches within, the one with the lowest hash.  Equal passages
have the same one, so they meet in the same place, and a stretch that occurs
in one document only rules out all passages around it.  What remains is
sorted into a Burrows-Wheeler transform.  Breadth-first backward extension
splits its suffixes by longer and longer common prefixes, and those that are
still together at ``length`` bytes start with equal passages.

A stretch of very many texts would bring them all to one place.  Passages
around it are dealt out one by one instead, by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.bytetext import ranges, span_hashes, text_blocks

_STRETCH = 16
_BLOCK_BYTES = 2 << 20
# Text for each two buckets; a bucket sends at most one row of segments to each of as many places.
_BUCKET_BYTES = 16 << 20
# Places are solved together until they hold so much text.
_HELD_BYTES = 1 << 20
# Text that one transform holds, small enough for a processor's cache; passages around one stretch are never divided.
_SORT_BYTES = 1 << 17

# A stretch is common if so many texts of one in _SAMPLE have it.  Which ones are found so decides only where passages meet, not the result.
_SAMPLE, _COMMON = 32, 256


def _binary(a: np.ndarray) -> pa.Array:
    return pa.array([a.tobytes()], pa.binary())


def passage_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages with the same lowest stretch: its hash, the text, the first passage's start and their number."""
    # A few texts at a time, so that the work stays in a processor's cache.
    edges = np.unique(np.append(np.searchsorted(offsets, np.arange(0, offsets[-1], _SORT_BYTES)), len(offsets) - 1))
    found = [_runs(data[:0], offsets[:1], length)]
    for a, b in zip(edges[:-1], edges[1:]):
        lowest, text, start, count = _runs(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
        found.append((lowest, text + a, start + offsets[a], count))
    return tuple(np.concatenate(c) for c in zip(*found))


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    n = max(0, len(data) - length + 1)
    valid = np.zeros(n + 1, bool)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    valid[ranges(offsets[:-1], counts)] = True
    at = np.flatnonzero(valid[:n])
    if not len(at):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    starts = np.arange(len(data) - _STRETCH + 1)
    lowest, width, wanted = span_hashes(data, starts, starts + _STRETCH), 1, length - _STRETCH + 1
    while 2 * width <= wanted:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < wanted:
        lowest = np.minimum(lowest[: len(lowest) - (wanted - width)], lowest[wanted - width :])
    lowest = lowest[at]
    first = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (np.diff(at) != 1) | np.isin(at[1:], offsets)))
    return lowest[first], np.searchsorted(offsets, at[first], "right") - 1, at[first], np.diff(np.append(first, len(at)))


def common_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their first ``length`` bytes or more, and for each whether it shares ``length`` bytes with the one before."""
    n = len(text)
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    rank = np.zeros(n, np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | padded[i : n + i]
    depth = 8
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        new = np.append(False, ordered[1:] != ordered[:-1])
        if depth >= length or new[1:].all():
            break
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new).astype(np.uint64) + np.uint64(1)
        rank = rank << np.uint64(32) | np.append(rank[depth:], np.zeros(min(depth, n), np.uint64))
        depth *= 2
    before = text[order - 1]  # the transform: what stands before each suffix
    came_from = np.argsort(before, kind="stable")
    # Level 1: suffixes part where their first bytes differ.  A suffix's first byte and the group of the rest decide the next level.
    head = before[came_from]
    split = np.append(True, head[1:] != head[:-1])
    open_ = np.flatnonzero(~split)
    rest, rest_before = came_from[open_], came_from[open_ - 1]
    for _ in range(1, length):
        group = np.cumsum(split, dtype=np.int32)
        together = group[rest] == group[rest_before]
        split[open_] = ~together
        if np.count_nonzero(together) < 0.75 * len(open_):
            open_, rest, rest_before = open_[together], rest[together], rest_before[together]
    return order, ~split


def earliest(segments: np.ndarray, offsets: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For every byte of the joined segments the smallest owner of a segment that holds the ``length`` bytes from there."""
    # A zero byte closes each segment; no passage that is asked for holds one from outside its segment.
    n = np.diff(offsets)
    text = np.zeros(len(segments) + len(n), np.uint8)
    place = ranges(offsets[:-1] + np.arange(len(n)), n)
    text[place] = segments
    owner = np.full(len(text), np.iinfo(np.int64).max)
    inside = ranges(offsets[:-1] + np.arange(len(n)), np.maximum(n - length + 1, 0))
    owner[inside] = np.repeat(owners, np.maximum(n - length + 1, 0))
    order, same = common_prefixes(text, length)
    first = np.flatnonzero(~same)
    smallest = np.minimum.reduceat(owner[order], first)
    found = np.empty(len(text), np.int64)
    found[order] = np.repeat(smallest, np.diff(np.append(first, len(order))))
    return found[place]


def short(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each stretch and 32 more bits of its hash.

    Two stretches of a part rarely share them, and then only cause a needless look at their passages.
    """
    return (hashes % np.uint64(parts)).astype(np.int64), (hashes // np.uint64(parts)).astype(np.uint32)


def shared_stretches(texts: DataFrame, parts: int, length: int) -> DataFrame:
    """(bucket, stretches): for each bucket of texts those of their stretches that another text has as well, as 32 bits of their hash times ``parts`` plus their part."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(3), _BLOCK_BYTES):
                hashes, doc, _, _ = passage_runs(data, offsets, length)
                part, stretch = short(hashes, parts)
                order = np.lexsort([doc, stretch, part])
                part, stretch, doc = part[order], stretch[order], doc[order]
                fresh = np.append(True, (part[1:] != part[:-1]) | (stretch[1:] != stretch[:-1]) | (doc[1:] != doc[:-1]))[: len(part)]
                part, stretch, bucket = part[fresh], stretch[fresh], batch.column(0)[lo:hi].to_numpy()[doc[fresh]]
                # A stretch of several texts of this block is shared already; one entry for each bucket tells it.
                twice = np.append(False, (part[1:] == part[:-1]) & (stretch[1:] == stretch[:-1]))[: len(part)]
                twice[:-1] |= twice[1:]
                fresh = np.append(True, (part[1:] != part[:-1]) | (stretch[1:] != stretch[:-1]) | (bucket[1:] != bucket[:-1]))[: len(part)]
                part, stretch, bucket, twice = part[fresh], stretch[fresh], bucket[fresh], twice[fresh]
                cuts = np.searchsorted(part, np.arange(parts + 1))
                for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if a < b:
                        yield pa.RecordBatch.from_arrays([pa.array([p], pa.int32()), _binary(stretch[a:b]), _binary(bucket[a:b].astype(np.int32)), _binary(twice[a:b])], ["part", "stretches", "buckets", "twice"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps where each stretch came up first; later buckets are reported at once, so a common stretch takes no more room than a rare one."""
        nothing = np.zeros(0, np.uint32), np.zeros(0, np.int32), np.zeros(0, bool)
        part, known, held = None, nothing, []

        def settle():
            """Adds what is held to what is known: stretch, bucket, and whether it is known to be shared."""
            nonlocal known, held
            new = np.repeat([False, True], [len(known[0]), sum(len(h[0]) for h in held)])
            every, bucket, shared = (np.concatenate(c) for c in zip(known, *held))
            held = []
            order = np.argsort(every, kind="stable")
            every, bucket, shared, new = every[order], bucket[order], shared[order], new[order]
            first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
            size = np.diff(np.append(first, len(every)))
            told = shared & ~new
            now = np.logical_or.reduceat(shared, first) | (size > 1)
            report = np.repeat(now, size) & ~told
            known = every[first], bucket[first], now
            bucket, every = bucket[report], every[report].astype(np.uint64) * np.uint64(parts) + np.uint64(part)
            order = np.argsort(bucket, kind="stable")
            bucket, every = bucket[order], every[order]
            first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))[: len(bucket)]
            return pa.RecordBatch.from_arrays([pa.array(bucket[first]), pa.array([x.tobytes() for x in np.split(every, first[1:])][: len(first)], pa.binary())], ["bucket", "stretches"])

        for batch in batches:
            for one, *columns in zip(*(c.to_pylist() for c in batch.columns)):
                if one != part:
                    if held:
                        yield settle()
                    part, known = one, nothing
                held.append([np.frombuffer(c, t) for c, t in zip(columns, (np.uint32, np.int32, bool))])
                if sum(len(h[0]) for h in held) > max(1 << 20, len(known[0])):
                    yield settle()
        if held:
            yield settle()

    found = texts.mapInArrow(scan, "part int, stretches binary, buckets binary, twice binary").repartition("part").sortWithinPartitions("part")
    return found.mapInArrow(meet, "bucket int, stretches binary")


def common_stretches(texts: DataFrame, length: int, sample: int, least: int) -> np.ndarray:
    """Sorted hashes of stretches that ``least`` texts or more of one in ``sample`` have."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0), _BLOCK_BYTES):
                hashes, doc, _, _ = passage_runs(data, offsets, length)
                order = np.lexsort([doc, hashes])
                hashes, doc = hashes[order], doc[order]
                fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))[: len(hashes)]
                found, n = np.unique(hashes[fresh], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["stretch", "n"])

    chosen = texts.where(F.pmod(F.xxhash64("row"), F.lit(sample)) == 0).select("text")
    counts = chosen.mapInArrow(scan, "stretch long, n long").groupBy("stretch").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(np.array([r.stretch for r in counts.select("stretch").toLocalIterator()], np.int64).view(np.uint64))


def lowest_ids(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and the smallest id of each."""
    order = np.lexsort([ids, hashes])
    hashes, ids = hashes[order], ids[order]
    first = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    return hashes[first], ids[first]


def cut_segments(texts: pa.Table, shared: pa.Table, parts: int, length: int, common: np.ndarray) -> pa.Table:
    """Segments of a bucket's texts that hold passages around shared stretches, dealt to places by stretch.

    Passages around ``common`` stretches go to places below 0, by their own hashes: ``rows`` has the hashes and ``ids`` the smallest id of each in this bucket's block.
    """
    wanted = np.unique(np.frombuffer(b"".join(shared.column("stretches").to_pylist()), np.uint64))
    places, rows_out = parts * 2, []
    if len(wanted):
        for batch in texts.combine_chunks().to_batches():
            for lo, hi, data, offsets in text_blocks(batch.column(3), _BLOCK_BYTES):
                hashes, doc, start, count = passage_runs(data, offsets, length)
                part, stretch = short(hashes, parts)
                kept = np.flatnonzero(np.isin(stretch.astype(np.uint64) * np.uint64(parts) + part.astype(np.uint64), wanted))
                rows, ids = batch.column(1)[lo:hi].to_numpy(), batch.column(2)[lo:hi].fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
                frequent = np.isin(hashes[kept], common)
                if frequent.any():
                    one = kept[frequent]
                    begin = ranges(start[one], count[one])
                    passages, lowest = lowest_ids(span_hashes(data, begin, begin + length), np.repeat(ids[doc[one]], count[one]))
                    place = (passages % np.uint64(places)).astype(np.int64)
                    order = np.argsort(place, kind="stable")
                    passages, lowest, cuts = passages[order], lowest[order], np.searchsorted(place[order], np.arange(places + 1))
                    for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        if a < b:
                            rows_out.append((-1 - p, batch.column(0)[0].as_py(), passages[a:b].tobytes(), lowest[a:b].tobytes(), b"", b"", b""))
                    kept = kept[~frequent]
                place = (hashes[kept] // np.uint64(parts) % np.uint64(places)).astype(np.int64)
                kept = kept[order := np.argsort(place, kind="stable")]
                place = place[order]
                first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))[: len(place)]
                for a, b in zip(first, np.append(first[1:], len(place))):
                    one = kept[a:b]
                    size = count[one] + length - 1
                    text = data[ranges(start[one], size)].tobytes()
                    columns = rows[doc[one]], ids[doc[one]], (start[one] - offsets[doc[one]]).astype(np.uint32), size.astype(np.uint32)
                    rows_out.append((int(place[a]), batch.column(0)[0].as_py(), *(c.tobytes() for c in columns), pa.compress(text, "zstd", asbytes=True)))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows_out) if rows_out else [()] * 7, _SEGMENTS)], schema=_SEGMENTS)


_SEGMENTS = pa.schema([("place", pa.int32()), ("bucket", pa.int32()), *((c, pa.binary()) for c in ("rows", "ids", "starts", "sizes", "bytes"))])


def repeated_spans(texts: DataFrame, parts: int, length: int, sample: int = _SAMPLE, least: int = _COMMON) -> DataFrame:
    """(bucket, spans, owners): bytes of each text covered by passages that start in a text of a smaller id.

    ``owners`` has hashes of passages around common stretches, each with the smallest id of a text that holds it.

    ``texts`` has ``bucket``, ``row`` (told apart by it), ``id`` (their order, nulls last) and ``text``.
    """
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, total = None, [], 0

        def settle():
            """Solves what is held in portions of bounded size, between which no stretch is shared."""
            buckets, rows, ids, starts, sizes, content, stretch, data = (np.concatenate(c) for c in zip(*held))
            begins, out = np.cumsum(sizes) - sizes, []
            portion = (stretch >> np.uint64(8)) % np.uint64(len(data) // _SORT_BYTES + 1)
            order = np.argsort(portion, kind="stable")
            for of in np.split(order, np.flatnonzero(np.diff(portion[order])) + 1):
                _, one, which = np.unique(content[of], return_index=True, return_inverse=True)
                owners = np.full(len(one), np.iinfo(np.int64).max)
                np.minimum.at(owners, which, ids[of])
                size = sizes[of[one]]
                at = np.append(0, np.cumsum(size))
                first = earliest(data[ranges(begins[of[one]], size)], at, owners, length)
                # Back to every text that holds a segment: which of its passages has an earlier owner?
                n = sizes[of] - length + 1
                later = first[ranges(at[which], n)] < np.repeat(ids[of], n)
                out.append((np.repeat(buckets[of], n)[later], np.repeat(rows[of], n)[later], ranges(starts[of], n)[later]))
            bucket, row, start = (np.concatenate(c) for c in zip(*out))
            order = np.lexsort([start, row, bucket])
            bucket, row, start = bucket[order], row[order], start[order]
            new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] > start[:-1] + length)))[: len(row)]
            last = np.append(new[1:], len(row))[: len(new)] - 1
            spans = np.stack([row[new], start[new], start[last] + length], axis=1)
            bucket = bucket[new]
            first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))[: len(bucket)]
            return pa.RecordBatch.from_arrays(
                [pa.array(bucket[first].astype(np.int32)), pa.array([x.tobytes() for x in np.split(spans, first[1:])][: len(first)], pa.binary()), pa.array([b""] * len(first), pa.binary())], ["bucket", "spans", "owners"]
            )

        def owners():
            """Tells each bucket who holds its passages first."""
            known, lowest = lowest_ids(*(np.concatenate(c) for c in list(zip(*passages))[1:]))
            for bucket, hashes, _ in passages:
                found = np.stack([hashes.view(np.int64), lowest[np.searchsorted(known, hashes)]], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([b""], pa.binary()), _binary(found)], ["bucket", "spans", "owners"])

        passages = []
        for batch in batches:
            for one, bucket, rows, ids, starts, sizes, data in zip(*(c.to_pylist() for c in batch.columns)):
                if one != place and passages:
                    yield from owners()
                    passages = []
                if one < 0:
                    place = one
                    passages.append((bucket, np.frombuffer(rows, np.uint64), np.frombuffer(ids, np.int64)))
                    continue
                if one != place and total > _HELD_BYTES:
                    yield settle()
                    held, total = [], 0
                place = one
                rows, ids, starts, sizes = (np.frombuffer(c, t).astype(np.int64) for c, t in ((rows, np.int64), (ids, np.int64), (starts, np.uint32), (sizes, np.uint32)))
                data = np.frombuffer(pa.decompress(data, int(sizes.sum()), "zstd", asbytes=True), np.uint8)
                ends = np.append(0, np.cumsum(sizes))
                stretch = passage_runs(data, ends, length)[0]  # all passages of a segment have one
                held.append((np.full(len(rows), bucket, np.int32), rows, ids, starts, sizes, span_hashes(data, ends[:-1], ends[1:]), stretch, data))
                total += len(held[-1][-1])
        if passages:
            yield from owners()
        if held:
            yield settle()

    common = texts.sparkSession.sparkContext.broadcast(common_stretches(texts, length, sample, least))
    shared = shared_stretches(texts, parts, length)
    segments = texts.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(
        lambda t, s: cut_segments(t, s, parts, length, common.value), "place int, bucket int, rows binary, ids binary, starts binary, sizes binary, bytes binary"
    )
    return segments.repartition("place").sortWithinPartitions("place").mapInArrow(resolve, "bucket int, spans binary, owners binary")


def kept_text(texts: pa.Table, found: pa.Table, length: int) -> pa.Table:
    """The texts of a bucket without their spans."""
    spans = np.frombuffer(b"".join(found.column("spans").to_pylist()), np.int64).reshape(-1, 3)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    owners = np.frombuffer(b"".join(found.column("owners").to_pylist()), np.int64).reshape(-1, 2)
    passages, lowest = lowest_ids(owners[:, 0].view(np.uint64) if len(owners) else np.zeros(0, np.uint64), owners[:, 1])
    out = []
    for batch in texts.combine_chunks().to_batches():
        for lo, hi, data, offsets in text_blocks(batch.column(3)):
            for i, (row, key) in enumerate(zip(batch.column(1)[lo:hi].to_pylist(), batch.column(2)[lo:hi].to_pylist())):
                own = data[offsets[i] : offsets[i + 1]]
                a, b = np.searchsorted(spans[:, 0], [row, row + 1])
                edges = np.bincount(spans[a:b, 1], minlength=len(own) + 1) - np.bincount(spans[a:b, 2], minlength=len(own) + 1)
                if len(passages) and len(own) >= length:
                    starts = np.arange(len(own) - length + 1)
                    hashes = span_hashes(own, starts, starts + length)
                    at = np.minimum(np.searchsorted(passages, hashes), len(passages) - 1)
                    later = (passages[at] == hashes) & (lowest[at] < (np.iinfo(np.int64).max if key is None else key))
                    edges[: len(starts)] += later
                    edges[length : length + len(starts)] -= later
                gone = np.cumsum(edges)[:-1] > 0
                kept = own[~gone].tobytes() if gone.any() else own.tobytes()
                out.append((key, len(own), len(own) - len(kept), int(gone[:1].sum() + (gone[1:] > gone[:-1]).sum()), kept))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.large_binary() if sum(len(o[-1]) for o in out) >> 31 else pa.binary())
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, kinds)], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def bucket_pairs(texts: DataFrame) -> int:
    """Half the number of buckets for ``text``: by its bytes alone, however many partitions a shuffle has."""
    return int(texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // _BUCKET_BYTES + 1


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, sample: int = _SAMPLE, least: int = _COMMON) -> DataFrame:
    """Texts without the bytes of passages that start in a document with a smaller id: (id, n_bytes, n_removed, n_spans, kept).

    ``kept`` joins the remaining bytes.  Passages are judged on the input and may overlap; none crosses
    documents.  A null text is empty, texts shorter than ``length`` stay whole, a null id comes after all others, and
    rows with equal ids never count against each other.  ``kept`` is binary, as a span may end within a character.
    Passages around stretches that ``least`` texts of one in ``sample`` have are told apart by 64 bits of a hash.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Every step reads these columns, bucket by bucket, so Spark deals the texts out once and uses that exchange again.
    parts = bucket_pairs(docs.select(text.alias("text")))
    row = F.xxhash64(id_col, text)
    texts = docs.select(F.pmod(row, F.lit(parts * 2)).cast("int").alias("bucket"), row.alias("row"), F.col(id_col).cast("long").alias("id"), text.alias("text")).repartition("bucket")
    spans = repeated_spans(texts, parts, length, sample, least)
    return texts.groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInArrow(lambda t, s: kept_text(t, s, length), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
