"""A trie of conversations by their turns, showing which openings many share.

Conversations are sorted by their turns and dealt out in ranges.  Each range, a
shard, is encoded as balanced parentheses: where a node closes delimits its
subtree, leaves are pairs that open and close at once, and running sums over the
sorted nodes give the totals of every subtree.  Only the first and last
conversation of a shard can share nodes with another shard, so these two spines
are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import stored
from panelkit.llm.parentheses import Parentheses, range_minima

NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]
_LONGS, _TEXTS = pa.list_(pa.int64()), pa.list_(pa.string())
NODES = pa.schema(
    [(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in NODE_COLUMNS]
    + [("shard", pa.int64()), ("side", pa.int64()), ("parent_depth", pa.int64())]
)
#: What a shard knows of the nodes along its first (side 0) or last (side 1) conversation.
SPINE = pa.schema(
    [(name, _LONGS) for name in ("path", "sizes", "n_convs", "lowest", "n_children", "n_leaves", "saved")]
    + [("ends", _TEXTS), ("known_from", pa.int64())]
)
SHARD_SCHEMA = pa.schema([*NODES, ("spine", pa.struct(list(SPINE)))])
MERGED_SCHEMA = pa.schema([*NODES, ("lowest", _LONGS)])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes``: two hashes and the text's code points for each turn, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn",
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit(1), role, text).alias("other"),
        F.length(text).cast("long").alias("size"),
    )
    paths = (
        turns.where("conv_id IS NOT NULL")
        .select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", lambda t: F.array(t["one"], t["other"]))).alias("path"),
            F.col("turns.size").alias("sizes"),
        )
    )
    if conversations is None:
        return paths
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
    none = F.array().cast("array<bigint>")
    return ids.join(paths, "conv_id", "full").select(
        "conv_id", F.coalesce("path", none).alias("path"), F.coalesce("sizes", none).alias("sizes")
    )


class SortedPaths:
    """The trie of conversations that arrive sorted by their turns."""

    def __init__(self, paths: list[np.ndarray], sizes: list[np.ndarray]):
        self.lengths = np.array([len(s) for s in sizes])
        starts = np.cumsum(self.lengths) - self.lengths
        turns = np.concatenate(paths).reshape(-1, 2)
        self.shared = np.zeros(len(paths), np.int64)  # turns in common with the conversation before
        least = np.minimum(self.lengths[1:], self.lengths[:-1])
        same = np.flatnonzero(least > 0) + 1
        while len(same):
            at = self.shared[same]
            same = same[(turns[starts[same] + at] == turns[starts[same - 1] + at]).all(1)]
            self.shared[same] += 1
            same = same[self.shared[same] < least[same - 1]]
        new = self.lengths - self.shared
        #: The node where each conversation ends; nodes are numbered in preorder, the root is 0.
        self.ends = np.cumsum(new)
        step = np.arange(self.ends[-1]) - np.repeat(self.ends - new, new)
        self.depths = np.append(0, step + np.repeat(self.shared, new) + 1)
        self.sizes = np.append(0, np.concatenate(sizes)[np.repeat(starts + self.shared, new) + step])
        self.tree = Parentheses(self.depths)
        self.parents = self.tree.parents()


def _shard_rows(shard: int, ids: np.ndarray, paths: list[np.ndarray], sizes: list[np.ndarray]) -> list[pa.RecordBatch]:
    """The finished nodes of a shard, and its two spines."""
    trie = SortedPaths(paths, sizes)
    nodes = np.arange(len(trie.depths))
    first, beyond = np.searchsorted(trie.ends, nodes), np.searchsorted(trie.ends, nodes + trie.tree.sizes)
    ended = np.searchsorted(trie.ends, nodes, "right")
    n_convs, lowest = beyond - first, range_minima(ids, first, beyond)

    last_at = np.zeros(trie.depths.max() + 1, np.int64)
    last_at[trie.depths] = nodes
    spines = [nodes[: trie.lengths[0] + 1], last_at[: trie.lengths[-1] + 1]]
    own = np.ones(len(nodes), bool)
    own[np.concatenate(spines)] = False
    children = np.bincount(trie.parents[own], minlength=len(nodes))
    leaves = trie.tree.subtree_sums(own & (trie.tree.sizes == 1))
    saved = trie.tree.subtree_sums(np.where(own, (n_convs - 1) * trie.sizes, 0))

    def ids_text(node: int) -> str:
        return ",".join(map(str, ids[first[node] : ended[node]].tolist()))

    done = nodes[own]
    parent = trie.parents[done]
    inside = own[parent]
    finished = [
        lowest[done],
        trie.depths[done],
        pa.array(lowest[parent], mask=~inside),
        n_convs[done],
        children[done],
        leaves[done],
        saved[done],
        [sha256(ids_text(node).encode()).hexdigest() for node in done.tolist()],
        np.full(len(done), shard),
        np.where(parent <= trie.lengths[0], 0, 1),
        trie.depths[parent],
        pa.nulls(len(done), SHARD_SCHEMA.field("spine").type),
    ]
    known = int((spines[0][: len(spines[1])] == spines[1][: len(spines[0])]).sum())
    rows = []
    for side, (spine, start) in enumerate(zip(spines, (0, known))):
        part = spine[start:]
        values = [paths[-side], sizes[-side], *(v[part] for v in (n_convs, lowest, children, leaves, saved))]
        row = dict(zip(SPINE.names, [*(v.tolist() for v in values), list(map(ids_text, part.tolist())), start]))
        rows.append({"shard": shard, "side": side, "spine": row})
    return [
        pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(finished, SHARD_SCHEMA)], schema=SHARD_SCHEMA),
        pa.RecordBatch.from_pylist(rows, schema=SHARD_SCHEMA),
    ]


def _encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, paths, sizes = [], [], []
    for batch in batches:
        ids.append(batch.column("conv_id").to_numpy())
        for column, found in (("path", paths), ("sizes", sizes)):
            values = batch.column(column)
            bounds = np.cumsum(values.value_lengths().to_numpy())[:-1]
            found.extend(np.split(values.flatten().to_numpy(), bounds) if len(values) else [])
    if paths:
        yield from _shard_rows(TaskContext.get().partitionId(), np.concatenate(ids), paths, sizes)


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spines, which arrive in the order of their shards, to finished nodes.

    A shard's own totals are added up.  What a spine node itself contributes is
    known only now: whether it has children, and how many conversations pass it.
    """
    rows = [row for batch in batches for row in _with_digests(batch)]
    if not rows:
        return
    paths = [np.array(row["spine"]["path"], np.int64) for row in rows]
    trie = SortedPaths(paths, [np.array(row["spine"]["sizes"], np.int64) for row in rows])
    total = {name: np.zeros(len(trie.depths), np.int64) for name in ("n_convs", "n_children", "n_leaves", "saved")}
    lowest = np.full(len(trie.depths), np.iinfo(np.int64).max)
    digests: dict[int, sha256] = {}
    along, way = [], np.zeros(1, np.int64)
    for row, shared, end in zip(rows, trie.shared, trie.ends):
        fresh = len(row["spine"]["sizes"]) - shared
        way = np.append(way[: shared + 1], np.arange(end - fresh, end) + 1)
        along.append(way)
        nodes = way[row["spine"]["known_from"] :]
        for name, values in total.items():
            values[nodes] += np.array(row["spine"][name], np.int64)
        lowest[nodes] = np.minimum(lowest[nodes], np.array(row["spine"]["lowest"], np.int64))
        for node, text in zip(nodes.tolist(), row["spine"]["ends"]):
            if text:
                digest = digests.setdefault(node, sha256())
                digest.update(text if digest.digest() == NOTHING else b"," + text)
    total["n_children"] += np.bincount(trie.parents[1:], minlength=len(trie.depths))
    own = (total["n_convs"] - 1) * trie.sizes
    finished = [
        lowest,
        trie.depths,
        pa.array(lowest[trie.parents], mask=trie.parents < 0),
        total["n_convs"],
        total["n_children"],
        total["n_leaves"] + trie.tree.subtree_sums(total["n_children"] == 0),
        total["saved"] + trie.tree.subtree_sums(own),
        [digests.get(node, sha256()).hexdigest() for node in range(len(trie.depths))],
        *[pa.nulls(len(trie.depths), f.type) for f in list(MERGED_SCHEMA)[len(NODE_COLUMNS) :]],
    ]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(finished, MERGED_SCHEMA)], schema=MERGED_SCHEMA)
    names = [{"shard": r["shard"], "side": r["side"], "lowest": lowest[a].tolist()} for r, a in zip(rows, along)]
    yield pa.RecordBatch.from_pylist(names, schema=MERGED_SCHEMA)


NOTHING = sha256().digest()


def _with_digests(batch: pa.RecordBatch) -> Iterator[dict]:
    for row in batch.to_pylist():
        row["spine"]["ends"] = [text.encode() for text in row["spine"]["ends"]]
        yield row


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of a conversation, from the empty one on.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ``conv_id``, so that those without turns
    count too.  A conversation's turns are taken in the order of ``turn``, a
    missing one first; turns with equal numbers, repeated rows among them, stand
    in an order that depends on their contents only.  A missing role or text is
    an empty one.  Rows without ``conv_id`` are left out, other columns are not
    read, and without any conversation there is no row.

    A node stands for the conversations that start with the same turns (role
    and text).  Columns, all of type long but the last: ``conv_id`` (the
    smallest of these), ``depth`` (turns), ``parent_conv_id`` (the parent's
    ``conv_id``; null at the root), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children in the subtree), ``saved_tokens`` (code points that
    need no second reading when every node's last text is read once, summed over
    the subtree) and ``ends_sha256`` (over the ids of the conversations that end
    at the node, ascending and joined by commas).

    Texts are read once and turned into 24 bytes a turn, so a conversation must
    fit into a task at that size.  There are as many shards as keep both a shard
    and the merged spines small.  A group of equal conversations is dealt out
    over shards as any others are.
    """
    paths = stored(conversation_paths(turns, conversations))
    n_turns = paths.agg(F.sum(F.size("sizes"))).first()[0] or 0
    shards = isqrt(n_turns) // 8 + 1
    ordered = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    encoded = stored(ordered.mapInArrow(_encode_shards, _spark_schema(SHARD_SCHEMA)))
    spines = encoded.where("spine IS NOT NULL").repartition(1).sortWithinPartitions("shard", "side")
    merged = stored(spines.select("shard", "side", "spine").mapInArrow(_merge_spines, _spark_schema(MERGED_SCHEMA)))

    names = merged.where("lowest IS NOT NULL").select("shard", "side", "lowest")
    above = F.coalesce("parent_conv_id", F.get("lowest", F.col("parent_depth").cast("int")))
    inner = encoded.where("spine IS NULL").join(names, ["shard", "side"]).withColumn("parent_conv_id", above)
    return inner.select(NODE_COLUMNS).union(merged.where("lowest IS NULL").select(NODE_COLUMNS))


def _spark_schema(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.string(): "string", _LONGS: "array<bigint>", _TEXTS: "array<string>"}

    def name(kind: pa.DataType) -> str:
        return names.get(kind) or "struct<" + ",".join(f"{f.name}:{name(f.type)}" for f in kind) + ">"

    return ", ".join(f"{f.name} {name(f.type)}" for f in schema)
