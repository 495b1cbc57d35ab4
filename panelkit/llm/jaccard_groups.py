"""Exact set-similarity join of documents through a token-group matrix.

Two documents link when their sets of word shingles have a Jaccard similarity of
at least 3/4.  Similar documents are first gathered into groups.  For each group
the matrix keeps the union of its members' leading tokens.  How many of a
document's own leading tokens lie in that union bounds its overlap with every
member, so only groups that can hold a partner are opened and compared in full.

Leading tokens are the first quarter of a set in an order that all documents
share, plus one: two linked documents cannot differ in all of them.  Common tokens
come last in that order, the most common at the end, so passages that many
documents quote do not bring those documents together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import id_and_text, text_slices
from panelkit.llm.components import connected_components, discard, stored
from panelkit.llm.shingles import mixed, shingle_sets

#: Least share of the union that two linked sets have in common, as a fraction.
PART, WHOLE = 3, 4
#: The order puts at most so many common tokens last; which ones does not change the links.
COMMON_TOKENS = 1 << 18
#: Keys to gather similar sets by: the first few bring together most, the others join what they left apart.
FIRST_KEYS, FRESH_KEYS = 3, 6
#: Sets that speak for a group under one key, at most, when groups are joined.
SPOKESMEN = 8
#: Sets from this size on are compared by 64-bit hashes, smaller ones by 32 bits.
LONG_SET = 4096
#: Members of an opened group that are compared together, about.
BLOCK_SETS = 256
#: Bytes of text whose shingles are made at a time.
SLICE = 1 << 18
TOP = np.uint64(1 << 63)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have at least ``PART / WHOLE`` of their union in common."""
    if a.dtype != b.dtype:
        a, b = (short(tokens) if tokens.dtype == np.uint64 else tokens for tokens in (a, b))
    small, large = sorted((len(a), len(b)))
    if small * WHOLE < large * PART:
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return WHOLE * shared >= PART * (len(both) - shared)


def short(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(32)).astype(np.uint32)


def packed(tokens: np.ndarray) -> bytes:
    return (tokens if len(tokens) >= LONG_SET else short(tokens)).tobytes()


def unpacked(tokens: bytes) -> np.ndarray:
    return np.frombuffer(tokens, np.uint64 if len(tokens) >= 8 * LONG_SET else np.uint32)


def leading(n: int) -> int:
    """How many tokens of a set of ``n`` lead: all but what a partner may share without them."""
    return n - -(-n * PART // WHOLE) + 1


def set_hash(tokens: np.ndarray) -> int:
    """A signed 64-bit hash that stands for a set: documents with equal sets are one node."""
    return int.from_bytes(blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document: node, set size, keys to gather similar sets by, and every 16th token or so."""
    factors = mixed(np.arange(1, FIRST_KEYS + FRESH_KEYS + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE):
            nodes, sizes, keys, some = [], [], [], []
            for tokens in shingle_sets(batch.column("text").to_pylist()):
                sizes.append(len(tokens))
                node = set_hash(tokens) if len(tokens) else None
                nodes.append(node)
                keys.append([int((tokens * f).min().view(np.int64)) for f in factors] if len(tokens) else [])
                if node is None:
                    some.append([])
                else:
                    chosen = mixed(tokens ^ np.uint64(node % (1 << 64))) < np.uint64(1 << 60)
                    some.append(tokens[chosen].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(nodes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(some, pa.list_(pa.int64())),
                ],
                names=["doc_id", "node", "n", "keys", "some"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc_id {id_type}, node long, n long, keys array<long>, some array<long>")


def _leading_tokens(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``token, node`` for the leading tokens of every set, once per task and set.

    ``common`` holds the most common tokens, the rarest of them first.
    """
    by_hash = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[by_hash], by_hash.astype(np.uint64)))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (common, rank), seen = shared.value, set()
        for batch in text_slices(batches, SLICE):
            tokens, nodes, counts = [], [], []
            for own in shingle_sets(batch.column("text").to_pylist()):
                node = set_hash(own)
                if not len(own) or node in seen:
                    continue
                seen.add(node)
                order = own >> np.uint64(1)
                if len(common):
                    at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                    known = common[at] == own
                    order[known] = TOP | rank[at[known]]
                k = leading(len(own))
                tokens.append(np.partition(order, k - 1)[:k])
                nodes.append(node)
                counts.append(k)
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(tokens).view(np.int64)),
                        pa.array(np.repeat(np.array(nodes, np.int64), counts)),
                    ],
                    names=["token", "node"],
                )

    return docs.select("text").mapInArrow(lead, "token long, node long")


def _shared_only(rows: DataFrame) -> DataFrame:
    """The distinct rows whose token another node has too; most tokens have one node only."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((2, 0), np.int64)  # the row before this batch
        sent = False
        for batch in batches:
            new = np.stack([batch.column("token").to_numpy(), batch.column("node").to_numpy()])
            rows = np.concatenate([last, new], 1)
            fresh = np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))
            rows = rows[:, fresh]
            same = rows[0, 1:] == rows[0, :-1]
            out = np.append(same, False) | np.append(False, same)
            waits = not out[-1]
            if last.shape[1] and sent:
                out[0] = False
                waits = waits and rows.shape[1] > 1
            if out.any():
                token, node = rows[:, out]
                yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(node)], names=["token", "node"])
            last, sent = rows[:, -1:], not waits

    return rows.repartition("token").sortWithinPartitions("token", "node").mapInArrow(keep, "token long, node long")


def _sets(docs: DataFrame) -> DataFrame:
    """``node, n, tokens``: each set in full, as sorted hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE):
            sets = shingle_sets(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_hash(s) for s in sets]), pa.array([len(s) for s in sets]), pa.array(list(map(packed, sets)), pa.binary())],
                names=["node", "n", "tokens"],
            )

    return docs.select("text").mapInArrow(collect, "node long, n long, tokens binary")


def _gather(members: DataFrame) -> DataFrame:
    """Links ``src, dst`` between sets under one key and the key's first sets.

    Rows arrive sorted by key.  Each set is compared with the leaders of its key
    so far and becomes one itself if it links to none of them, up to sixteen: what
    is not linked here is found through the matrix.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, leaders = None, []
        for batch in batches:
            src, dst = [], []
            columns = (batch.column(c).to_pylist() for c in ("key", "node", "tokens"))
            for key, node, tokens in zip(*columns):
                if key != current:
                    current, leaders = key, []
                own = unpacked(tokens)
                for leader, other in leaders:
                    if linked(own, other):
                        src.append(node)
                        dst.append(leader)
                        break
                else:
                    if len(leaders) < 16:
                        leaders.append((node, own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"]
            )

    ordered = members.repartition("key", "salt").sortWithinPartitions("key", "salt", "node")
    return ordered.select("key", "node", "tokens").mapInArrow(compare, "src long, dst long")


def _joined_groups(groups: DataFrame, partners: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, component`` once groups that still hold linked sets were compared under fresh keys.

    Of a large group only a few sets are compared under each key, chosen by hash.
    """
    keys = F.slice("keys", FIRST_KEYS + 1, FRESH_KEYS)
    named = partners.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    speakers = (
        named.select("node", "component", F.explode(keys).alias("key"))
        .groupBy("key", "component", F.pmod(F.xxhash64("node"), F.lit(SPOKESMEN)).alias("seat"))
        .agg(F.min("node").alias("node"))
    )
    several = speakers.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    members = _dealt(speakers.join(several.where("low < high").select("key", "size"), "key"))
    links = _gather(members.join(sets, "node").select("key", "salt", "node", "tokens"))
    ends = [named.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")) for end in ("src", "dst")]
    between = links.join(ends[0], "src").join(ends[1], "dst")
    joined = connected_components(between.select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")))
    renamed = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return stored(named.join(renamed, "component", "left").select("node", F.coalesce("joined", "component").alias("component")))


def _dealt(members: DataFrame) -> DataFrame:
    """A key with very many sets (``size``) is dealt out; its parts meet through other keys and the matrix."""
    return members.withColumn("salt", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / 2000)))


class _Block:
    """Some members of a group, indexed by token."""

    def __init__(self, members: list[np.ndarray]):
        self._members = members
        self._sizes = np.array(list(map(len, members)))
        tokens = np.concatenate([short(m) if m.dtype == np.uint64 else m for m in members])
        order = np.argsort(tokens)
        self._tokens, self._owner = tokens[order], np.repeat(np.arange(len(members)), self._sizes)[order]

    def links(self, query: np.ndarray) -> bool:
        """Whether the set is linked to any member."""
        own = short(query) if query.dtype == np.uint64 else query
        first, beyond = np.searchsorted(self._tokens, own), np.searchsorted(self._tokens, own, "right")
        found = beyond - first
        at = np.arange(found.sum()) + np.repeat(first - np.cumsum(found) + found, found)
        shared = np.bincount(self._owner[at], minlength=len(self._members))
        near = np.flatnonzero(WHOLE * shared >= PART * (len(query) + self._sizes - shared))
        return any(linked(query, self._members[k]) for k in near)


def _opened(queries: DataFrame, homes: DataFrame, sets: DataFrame) -> DataFrame:
    """``src, dst``: groups that a link joins, out of ``queries`` (``node, group, other_group``).

    The members of a group are dealt out in blocks.  A set that queries the group
    is sent to each block once and compared with all its members together.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members, block = None, [], None
        for batch in batches:
            src, dst = [], []
            columns = (batch.column(c).to_pylist() for c in ("other_group", "block", "group", "tokens"))
            for target, number, group, tokens in zip(*columns):
                if (target, number) != current:
                    current, members, block = (target, number), [], None
                own = unpacked(tokens)
                if group is None:  # members come before queries
                    members.append(own)
                    continue
                if not members:
                    continue
                block = block or _Block(members)
                if block.links(own):
                    src.append(group)
                    dst.append(target)
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    asked = queries.groupBy(F.col("other_group")).agg(F.count("*").alias("asked")).select("other_group")
    homes = homes.select("node", F.col("component").alias("other_group")).join(asked, "other_group")
    blocks = homes.groupBy("other_group").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    members = homes.join(blocks, "other_group").select(
        "other_group", F.pmod(F.xxhash64("node"), "blocks").alias("block"), F.lit(None).cast("long").alias("group"), "node"
    )
    sent = queries.join(blocks, "other_group").select(
        "other_group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "group", "node"
    )
    rows = members.union(sent).join(sets.select("node", "tokens"), "node")
    dealt = rows.repartition("other_group", "block").sortWithinPartitions("other_group", "block", F.col("group").asc_nulls_first())
    return dealt.select("other_group", "block", "group", "tokens").mapInArrow(compare, "src long, dst long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest id reachable over links.  A missing or
    empty text, or one without words, has no shingles and is its own component.
    Repeated rows and equal texts share a component.  No pair of linked
    documents is missed, whatever the size of its group; copies are compared
    once, as one node.  Sets are compared by hashes of their tokens.
    """
    docs = id_and_text(docs, id_col, text_col)
    sketches = stored(_sketches(docs))
    common = (
        sketches.select(F.explode("some").alias("token"))
        .groupBy("token")
        .count()
        .where("count >= 3")
        .orderBy(F.desc("count"), "token")
        .limit(COMMON_TOKENS)
        .select("token")
        .toPandas()["token"]
    )
    matrix_rows = stored(_shared_only(_leading_tokens(docs, common.to_numpy(np.int64).view(np.uint64)[::-1])))

    nodes = matrix_rows.select("node").distinct()
    one_each = sketches.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    partners = stored(one_each.join(nodes, "node"))
    texts = docs.join(partners.select("doc_id"), "doc_id", "left_semi")
    sets = stored(_sets(texts).dropDuplicates(["node"]))

    keyed = partners.select("node", F.explode(F.slice("keys", 1, FIRST_KEYS)).alias("key"))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = _dealt(keyed.join(crowded, "key"))
    links = stored(_gather(members.join(sets, "node").select("key", "salt", "node", "tokens")))
    groups = _joined_groups(connected_components(links), partners, sets)

    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    labelled = stored(
        matrix_rows.join(groups.join(sizes, "component"), "node")
        .join(sets.select("node", "n"), "node")
        .select("token", "node", "n", F.col("component").alias("group"), "members")
    )
    matrix = labelled.groupBy("token", "group", "members").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    several = matrix.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1").select("token")
    matrix = matrix.join(several, "token").select(
        "token", F.col("group").alias("other_group"), F.col("members").alias("other_members"), "least", "most"
    )
    n, least = F.col("n"), F.greatest("least", F.ceil(F.col("n") * PART / WHOLE))
    needed = F.ceil((n + least) * PART / (PART + WHOLE))
    unseen = F.ceil(n * PART / WHOLE) - 1  # tokens of the document that do not lead
    # a link is found from either end, so only the sets of the smaller group look for partners
    fitting = (n * PART <= F.col("most") * WHOLE) & (F.col("least") * PART <= n * WHOLE)
    smaller = F.struct("members", "group") < F.struct("other_members", "other_group")
    qualifying = (
        labelled.join(matrix, "token")
        .where(smaller & fitting)
        .groupBy("node", "n", "group", "other_group")
        .agg(F.count("*").alias("shared"), F.min("least").alias("least"), F.max("most").alias("most"))
        .where((F.col("shared") + unseen >= needed) & fitting)
        .select("node", "group", "other_group")
    )
    links = stored(_opened(stored(qualifying), groups, sets))
    discard(matrix_rows, labelled, sets)
    # groups are connected already; only links between them are left to follow
    merged = connected_components(links).select(F.col("node").alias("group"), F.col("component").alias("class"))

    named = (
        sketches.select("doc_id", "n", "node")
        .join(groups, "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
        .join(merged, "group", "left")
        .withColumn("class", F.coalesce("class", "group"))
    )
    smallest = named.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )
