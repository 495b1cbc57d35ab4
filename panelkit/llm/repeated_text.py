"""Removing strings of 200 bytes or more that occur elsewhere in the corpus.

A suffix array of every position would be many times the size of the corpus.  It
is enough to sort the suffixes at anchors: positions chosen by their content such
that every 200-byte string has one, at the same place wherever it occurs.
Anchors that occur once are dropped at once.  So are those whose surroundings,
by their hash, are the same in several places: these match as far as a string can
reach.  What is left, one place for each different surroundings, is gathered by
anchor and sorted with what precedes and follows; neighbours in that order show
how far each match reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import id_and_text, text_slices
from panelkit.llm.components import stored
from panelkit.llm.deep_shallow import common_start, deep_shallow_order
from panelkit.llm.shingles import mixed

LENGTH = 200
GRAM = 32
BEFORE = LENGTH - GRAM
#: Bytes searched for anchors at a time.
SEGMENT = 1 << 20


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text, and hashes of their surroundings.

    An anchor is a run of ``GRAM`` bytes with the lowest hash within some string
    of ``LENGTH`` bytes, so it depends on that string alone.  A long text is
    searched a segment at a time, each with all strings that touch it.
    """
    found = []
    for start in range(0, len(data), SEGMENT):
        first = max(0, start - BEFORE)
        at, hashes, marks = _segment_anchors(data[first : start + SEGMENT + LENGTH])
        at += first
        own = (at >= start) & (at < start + SEGMENT)
        found.append((at[own], hashes[own], marks[own]))
    if not found:
        found = [_segment_anchors(data)]
    at, hashes, marks = (np.concatenate(column) for column in zip(*found))
    return at, hashes, marks


def _doubled(grams: np.ndarray, width: int) -> np.ndarray:
    """Hashes of runs twice as long as the ``width`` that ``grams`` stand for."""
    spread = (grams ^ grams >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    return spread[:-width] * np.uint64(0xC2B2AE3D27D4EB4F) + spread[width:]


def _segment_anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    # zeros stand for what lies beyond the text, so its bytes count from 1
    runs = np.zeros(BEFORE + len(data) + LENGTH, np.uint64)
    runs[BEFORE:-LENGTH] = np.frombuffer(data, np.uint8)
    runs[BEFORE:-LENGTH] += np.uint64(1)
    width = 1
    while width < GRAM:
        runs = _doubled(runs, width)
        width *= 2
    grams = mixed(runs[BEFORE : BEFORE + len(data) - GRAM + 1])
    lowest = _sliding(grams, BEFORE + 1, np.minimum)
    edge = np.zeros(BEFORE, np.uint64)
    highest = _sliding(np.concatenate([edge, lowest, edge]), BEFORE + 1, np.maximum)
    at = np.flatnonzero(highest == grams)
    while 2 * width <= BEFORE + LENGTH:
        runs = _doubled(runs, width)
        width *= 2
    marks = mixed(runs[at]) * np.uint64(3) + runs[at + BEFORE + LENGTH - width]
    return at, grams[at], marks


def matches(before: list[bytes], after: list[bytes]) -> list[tuple[int, int, int]]:
    """How far the surroundings of one anchor match: ``member, bytes before, bytes after``.

    ``before`` is read backwards from the anchor, ``after`` forwards; the pairs
    are distinct.  Only matches of ``LENGTH`` bytes or more are given.  Members
    are sorted by what follows.  All that share a start of some length form a
    node; within it, order by what precedes puts the best partner next to each.
    """
    order = deep_shallow_order(after)
    shared = [common_start(after[a], after[b]) for a, b in zip(order, order[1:])]
    rank = {m: i for i, m in enumerate(deep_shallow_order(before))}
    found = []
    nodes = [(0, len(order))]
    while nodes:
        low, high = nodes.pop()
        reach = min(shared[low : high - 1])
        members = sorted(order[low:high], key=rank.__getitem__)
        back = [0, *[common_start(before[a], before[b]) for a, b in zip(members, members[1:])], 0]
        for i, member in enumerate(members):
            most = max(back[i], back[i + 1])
            if most + reach >= LENGTH:
                found.append((member, most, reach))
        start = low
        for i in range(low, high):
            if i == high - 1 or shared[i] == reach:
                if i > start:
                    nodes.append((start, i + 1))
                start = i + 1
    return found


def _anchor_rows(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            found = [anchors(text.encode("utf-8", "replace")) for text in batch.column("text").to_pylist()]
            at, hashes, marks = (np.concatenate(column) for column in zip(*found))
            rows = np.repeat(batch.column("row").to_numpy(), [len(places) for places, _, _ in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(marks.view(np.int64)), pa.array(rows), pa.array(at.astype(np.int32))],
                names=["anchor", "mark", "row", "at"],
            )

    return docs.mapInArrow(find, "anchor long, mark long, row long, at int")


def _recurring(rows: DataFrame) -> DataFrame:
    """``anchor, row, at, whole`` of anchors that recur.

    ``whole`` places share their surroundings with another place.  Of the
    others, and of each surroundings that several places share, one row with
    ``whole`` false stays to be compared with the anchor's other surroundings,
    if it has any.
    """
    by_mark = Window.partitionBy("anchor").orderBy("mark")
    everywhere = Window.partitionBy("anchor")
    mark, before, after = F.col("mark"), F.lag("mark").over(by_mark), F.lead("mark").over(by_mark)
    found = rows.select(
        "anchor",
        "row",
        "at",
        (before.eqNullSafe(mark) | after.eqNullSafe(mark)).alias("whole"),
        (~before.eqNullSafe(mark) & (F.min(mark).over(everywhere) != F.max(mark).over(everywhere))).alias("differs"),
    )
    kinds = F.array_compact(F.array(F.when(F.col("whole"), F.lit(True)), F.when(F.col("differs"), F.lit(False))))
    return found.where("whole OR differs").select("anchor", "row", "at", F.explode(kinds).alias("whole"))


def _surroundings(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2 << 20):
            out = [[], [], [], [], []]
            for row, text, places in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "places"))):
                data = text.encode("utf-8", "replace")
                for place in places:
                    at = place["at"]
                    values = place["anchor"], row, at, data[max(0, at - BEFORE) : at][::-1], data[at : at + LENGTH]
                    for column, value in zip(out, values):
                        column.append(value)
            types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            names = ["anchor", "row", "at", "before", "after"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=names)

    return docs.mapInArrow(cut, "anchor long, row long, at int, before binary, after binary")


def _covered(surroundings: DataFrame) -> DataFrame:
    """``row, start, end``: stretches that occur elsewhere too."""

    def solve(group: dict[tuple[bytes, bytes], tuple[int, int]], out: list) -> None:
        if len(group) < 2:
            return
        places = list(group.values())
        far: dict[int, tuple[int, int]] = {}
        # all matches of a place hold its anchor, so together they are one stretch
        for i, back, reach in matches([b for b, _ in group], [a for _, a in group]):
            most = far.get(i, (0, 0))
            far[i] = max(most[0], back), max(most[1], reach)
        for i, (back, reach) in far.items():
            row, at = places[i]
            out.append((row, at - back, at + reach))

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group = None, {}

        def table(out: list) -> pa.RecordBatch:
            columns = zip(*out) if out else ([], [], [])
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))]
            return pa.RecordBatch.from_arrays(arrays, names=["row", "start", "end"])

        for batch in batches:
            out: list[tuple[int, int, int]] = []
            names = ("anchor", "row", "at", "before", "after")
            for anchor, row, at, before, after in zip(*(batch.column(c).to_pylist() for c in names)):
                if anchor != current:
                    solve(group, out)
                    current, group = anchor, {}
                group[before, after] = row, at
            yield table(out)
        out = []
        solve(group, out)
        yield table(out)

    ordered = surroundings.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(cover, "row long, start int, end int")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row.

    A byte is removed if it lies in a 200-byte string that starts anywhere else
    too, in the same text or another; all strings are judged on the texts as
    given.  ``kept`` holds the remaining UTF-8 bytes, ``n_spans`` counts the
    stretches removed.  Missing and empty texts, and those under 200 bytes, stay
    as they are.  Of repeated rows every copy is removed.
    """
    docs = id_and_text(docs, id_col, text_col).withColumn("row", F.xxhash64("doc_id", "text"))
    recurring = stored(_recurring(_anchor_rows(docs.select("row", "text"))))
    places = recurring.where("NOT whole").groupBy("row").agg(F.collect_list(F.struct("anchor", "at")).alias("places"))
    surroundings = _surroundings(docs.select("row", "text").join(places, "row"))
    at = F.col("at")
    whole = recurring.where("whole").select("row", F.greatest(at - BEFORE, F.lit(0)).alias("start"), (at + LENGTH).alias("end"))
    covered = whole.union(_covered(surroundings))
    stretches = covered.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("stretches"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("stretches").to_pylist()):
                data = text.encode("utf-8", "replace")
                left, at, n = [], 0, 0
                end = -1
                for stretch in found or ():
                    if stretch["start"] > end:
                        n += 1
                        left.append(data[max(end, 0) : stretch["start"]])
                    end = max(end, stretch["end"])
                left.append(data[max(end, 0) :])
                kept.append(b"".join(left))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append(n)
            numbers = [pa.array(c, pa.int64()) for c in (sizes, removed, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *numbers, pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.join(stretches, "row", "left")
        .select("doc_id", "text", "stretches")
        .mapInArrow(remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
