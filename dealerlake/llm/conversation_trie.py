"""A prefix tree over conversations: which openings they share and what storing them once would save.

It is a burst trie.  A container holds the rest of all conversations below a
head, the turns they start with.  While a container is too large it bursts:
the turns that all of it shares become nodes, and what follows is dealt to new
containers by the next turn.  Equal conversations are merged beforehand, so a
conversation that occurs very often weighs no more than a rare one.  The
containers that remain are sorted, and one sweep over neighbours finds their
nodes; sums then go back up the heads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.storage import stored

# A container of more turns bursts.
_TURNS = 1 << 16
# A sweep takes whole containers until they hold so many turns.
_SWEEP = 1 << 18
_NODES = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, sequence long, parent long"


def conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Rows of turns as (conv_id, turns): one row per conversation, its turns in order as (key, words).

    Turns without a number come first; those with the same number are ordered by their key, a hash of role and text.
    Null roles and texts are empty.  Rows without a conversation's id belong to none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.struct(
            F.col(turn_col).alias("turn"), F.xxhash64(F.coalesce("role", F.lit("")), F.lit("\0"), text).alias("key"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        ).alias("turn"),
    )
    ordered = keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["words"].alias("words"))).alias("turns"))


def shared_length(a: str, b: str):
    """How many leading elements two arrays have in common."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differ == 0, F.size(a)).otherwise(differ - 1).cast("int")


def burst(sequences: DataFrame, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """Containers of at most ``most`` turns or one sequence, and the heads above them, level by level.

    ``depth`` is the number of turns that lead to a container's top node, ``parent`` the head from which it came.
    """
    none = F.lit(None).cast("long")
    rest = stored(sequences.select("*", F.lit(0).cast("long").alias("head"), none.alias("parent"), none.alias("parent_conv_id"), F.lit(0).alias("depth")), "containers")
    done, levels = [], []
    while True:
        heads = rest.groupBy("head").agg(
            F.sum(F.size("keys") - F.col("depth") + 1).alias("size"), F.min("keys").alias("low"), F.max("keys").alias("high"), F.min_by("words", "keys").alias("path"),
            F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.max("parent_conv_id").alias("parent_conv_id"), F.max("depth").alias("depth"),
        ).where((F.col("size") > most) & (F.col("low") != F.col("high")))
        heads = heads.withColumn("shared", shared_length("low", "high"))
        # A sequence that ends where the others part is the lowest of all.
        ends = F.when(F.size("low") == F.col("shared"), F.xxhash64("low"))
        heads = stored(heads.select("head", "parent", "parent_conv_id", "conv_id", "n_convs", "depth", "shared", "path", ends.alias("sequence")), "heads")
        if heads.isEmpty():
            return reduce(DataFrame.unionByName, done, rest), levels
        levels.append(heads)
        told = rest.join(heads.select("head", "shared", F.col("conv_id").alias("_conv")), "head", "left")
        told = stored(told, "containers")
        done.append(told.where("shared is null").drop("shared", "_conv"))
        rest = told.where(F.size("keys") > F.col("shared")).select(
            *sequences.columns, F.xxhash64("head", F.element_at("keys", F.col("shared") + 1)).alias("head"),
            F.col("head").alias("parent"), F.col("_conv").alias("parent_conv_id"), (F.col("shared") + 1).alias("depth"),
        )


def container_nodes(heads: np.ndarray, lengths: np.ndarray, keys: np.ndarray, words: np.ndarray, n_convs: np.ndarray, conv_ids: np.ndarray) -> dict[str, np.ndarray]:
    """Nodes of sorted containers.

    Row i is a sequence of ``lengths[i]`` entries in ``keys`` and ``words``, the first of which stands for its container's top.
    """
    starts = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(lengths)), lengths)
    depth = np.arange(len(keys)) - starts[row]
    # An entry is a new node from where its row parts from the row before.
    above = np.where((row > 0) & (depth < lengths[row - 1]), starts[row - 1] + depth, -1)
    parts = (above < 0) | (keys != keys[above])
    new = depth >= np.minimum.reduceat(np.where(parts, depth, len(keys)), starts)[row]
    # By depth, the rows below a node are neighbours.
    order = np.argsort(depth, kind="stable")
    node = np.empty(len(keys), np.int64)
    node[order] = np.cumsum(new[order]) - 1
    first = np.flatnonzero(new[order])
    entry = order[first]
    last_row = row[order[np.append(first[1:], len(order)) - 1]]
    n = np.add.reduceat(n_convs[row[order]], first)
    conv = np.minimum.reduceat(conv_ids[row[order]], first)
    below = depth[entry] > 0
    parent = np.where(below, node[entry - 1], -1)
    children = np.bincount(parent[below], minlength=len(entry))
    # All nodes below one are new entries between its own and the end of its last row.
    end = starts[last_row] + lengths[last_row]

    def below_each(values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(keys) + 1, np.int64)
        total[entry + 1] = values
        total = np.cumsum(total)
        return total[end] - total[entry]

    ends = np.full(len(entry), -1)
    ends[node[starts + lengths - 1]] = np.arange(len(lengths))
    return {
        "row": row[entry], "depth": depth[entry], "parent": parent, "conv_id": conv, "n_convs": n, "n_children": children,
        "n_leaves": below_each(children == 0), "saved_tokens": below_each((n - 1) * words[entry]), "ends": ends,
    }


def sweep(containers: DataFrame) -> DataFrame:
    """Nodes of all containers; ``parent`` is set for their top nodes only."""
    path = F.slice("keys", F.col("depth") + 1, F.size("keys"))
    # The root has no text; any other top node has the words of the turn that leads to it.
    top = F.when(F.col("depth") > 0, F.get("words", F.col("depth") - 1)).otherwise(0)
    rows = containers.select(
        "head", F.concat(F.array("head"), path).alias("keys"), F.concat(F.array(top), F.slice("words", F.col("depth") + 1, F.size("keys"))).alias("words"),
        "n_convs", "conv_id", F.xxhash64("keys").alias("sequence"), "depth", "parent_conv_id", "parent",
    ).repartition("head").sortWithinPartitions("head", "keys")

    def nodes(table: pa.Table) -> pa.RecordBatch:
        batch = table.combine_chunks().to_batches()[0]
        column = {name: c.fill_null(0).to_numpy() for name, c in zip(batch.schema.names, batch.columns) if name not in ("keys", "words")}
        orphan = batch.column("parent").is_null().to_numpy(zero_copy_only=False)
        lengths = batch.column("keys").value_lengths().to_numpy().astype(np.int64)
        found = container_nodes(column["head"], lengths, batch.column("keys").flatten().to_numpy(), batch.column("words").flatten().to_numpy(), column["n_convs"], column["conv_id"])
        row, top = found["row"], found["depth"] == 0
        parent_conv = np.where(top, column["parent_conv_id"][row], found["conv_id"][found["parent"]])
        columns = [
            pa.array(found["conv_id"]), pa.array((column["depth"][row] + found["depth"]).astype(np.int32)), pa.array(parent_conv, mask=top & orphan[row]),
            *(pa.array(found[c]) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            pa.array(column["sequence"][found["ends"]], mask=found["ends"] < 0), pa.array(column["parent"][row], mask=~top | orphan[row]),
        ]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sequence", "parent"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += len(batch.column("keys").flatten())
            if size > _SWEEP:
                table = pa.Table.from_batches(held)
                heads = table.column("head").to_numpy()
                cut = int(np.flatnonzero(heads == heads[-1])[0])
                if cut:
                    yield nodes(table.slice(0, cut))
                    held, size = table.slice(cut).combine_chunks().to_batches(), 0
        if held:
            yield nodes(pa.Table.from_batches(held))

    return rows.mapInArrow(run, _NODES)


def head_nodes(heads: DataFrame, children: DataFrame) -> DataFrame:
    """Nodes of burst containers: the turns that all of a container shares, above the tops of those that came out of it."""
    below = children.groupBy(F.col("parent").alias("head")).agg(F.count(F.lit(1)).alias("_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("_saved"))
    at = F.explode(F.sequence("depth", "shared")).alias("at")
    own = lambda words: F.aggregate(words, F.lit(0).cast("long"), lambda total, n: total + n) * (F.col("n_convs") - 1)
    # The words of the nodes from this one down to where the conversations part; the root has none.
    path = F.when(F.col("at") > 0, F.slice("path", F.greatest("at", F.lit(1)), F.col("shared") - F.col("at") + 1)).otherwise(F.slice("path", F.lit(1), F.col("shared")))
    parting = F.col("at") == F.col("shared")
    return heads.join(below, "head").select("*", at).select(
        "conv_id", F.col("at").alias("depth"), F.when(F.col("at") > F.col("depth"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(parting, F.col("_children")).otherwise(1).cast("long").alias("n_children"), "n_leaves", (F.col("_saved") + own(path)).alias("saved_tokens"),
        F.when(parting, F.col("sequence")).alias("sequence"), F.when(F.col("at") == F.col("depth"), F.col("parent")).alias("parent"),
    )


def prefix_tree(talks: DataFrame, most: int = _TURNS) -> DataFrame:
    """Nodes of the prefix tree of ``talks`` (conv_id, turns as (key, words)); a node is a distinct sequence of first turns.

    A node's members are the conversations that start with it: ``conv_id`` is the smallest, ``n_convs`` their number.
    ``parent_conv_id`` is its parent's smallest member (null for the root, which has no turns), ``n_children`` the
    number of its children, ``n_leaves`` of nodes without any in its subtree.  ``saved_tokens`` adds up, over the
    subtree, the words of a node's last turn times its members but one.  ``sequence`` identifies the conversations
    that end at the node (see :func:`members`), null if none does.  No conversations give no nodes.  A conversation fits into a task's memory.
    """
    keys, words = F.col("turns.key").alias("keys"), F.col("turns.words").alias("words")
    distinct = talks.select("conv_id", keys, words).groupBy("keys", "words").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    containers, levels = burst(distinct, most)
    found = [stored(sweep(containers), "nodes")]
    tops = found[0].where("parent is not null")
    for heads in reversed(levels):
        found.append(stored(head_nodes(heads, tops), "nodes"))
        tops = tops.unionByName(found[-1].where("parent is not null"))
    return reduce(DataFrame.unionByName, found).drop("parent")


def members(talks: DataFrame) -> DataFrame:
    """(sequence, conv_id): for each conversation the ``sequence`` of the node at which it ends."""
    return talks.select(F.xxhash64("turns.key").alias("sequence"), "conv_id")


def member_digests(ends: DataFrame) -> DataFrame:
    """(sequence, digest): SHA-256 of the ids of conversations that end together, ascending and joined by commas.

    Ids pass by in order and none is kept, so any number of equal conversations fits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            sequence = batch.column(0).to_numpy()
            if not len(sequence):
                continue
            ids = batch.column(1).cast(pa.string()).to_pylist()
            cuts = np.append(np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1])), len(sequence)).tolist()
            done = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                text = ",".join(ids[a:b])
                if digest is not None and sequence[a] == current:
                    digest.update(b"," + text.encode())
                    continue
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = int(sequence[a]), hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["sequence", "digest"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["sequence", "digest"])

    return ends.repartition("sequence").sortWithinPartitions("sequence", "conv_id").mapInArrow(run, "sequence long, digest string")
