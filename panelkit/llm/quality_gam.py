"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few measures of its characters, words and lines.  The
model holds one lookup table per measure and one per chosen pair of measures.
The tables are learned by cyclic boosting: in turn, each measure gets a shallow
tree fitted to the current errors, which is added to its table.  Scoring a text
is adding up its bins' entries, so every prediction can be read off the tables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import id_and_text, text_slices
from panelkit.llm.code_points import code_points

MEASURES = [
    "log_chars",
    "letters",
    "digits",
    "upper_case",
    "white_space",
    "sentence_marks",
    "other_marks",
    "mean_word",
    "long_words",
    "distinct_words",
    "top_word",
    "distinct_pairs",
    "distinct_lines",
    "mean_line",
    "closed_lines",
    "marked_words",
]
SENTENCE_MARKS = ".,;:'!?-"
#: Labelled texts of each class that a model is fitted on, about.
TEXTS_PER_CLASS = 10_000


def measure_text(text: str) -> list[float]:
    """The values of ``MEASURES``; all 0 for an empty text."""
    n = len(text)
    if not n:
        return [0.0] * len(MEASURES)
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    codes = np.minimum(code_points(text), 0x250)
    kinds = np.bincount(_kinds()[codes], minlength=7) / n
    count = max(len(words), 1)
    common = Counter(words).most_common(1)
    return [
        float(np.log1p(n)),
        kinds[1] + kinds[2],
        kinds[3],
        kinds[2] / max(kinds[1] + kinds[2], 1e-9),
        kinds[4],
        kinds[5],
        kinds[6],
        sum(map(len, words)) / count,
        sum(len(w) > 12 for w in words) / count,
        len(set(words)) / count,
        common[0][1] / count if common else 0.0,
        len(set(zip(words, words[1:]))) / max(len(words) - 1, 1),
        len(set(lines)) / max(len(lines), 1),
        float(np.log1p(n / max(len(lines), 1))),
        sum(line.rstrip()[-1] in ".!?" for line in lines) / max(len(lines), 1),
        sum(not w[-1].isalnum() and not w[-1] in ".,;:'?)\"" for w in words) / count,
    ]


def _kinds(table: list = []) -> np.ndarray:
    """Kind of each code point up to 0x250, which stands for all beyond it."""
    if not table:
        for code in range(0x251):
            c = chr(code)
            kind = 2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit() else 4 if c.isspace() else 6
            table.append(5 if c in SENTENCE_MARKS else kind)
        table[-1] = 1
        table[:] = [np.array(table, np.int8)]
    return table[0]


@dataclass
class AdditiveModel:
    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        columns = [np.searchsorted(c, v, "right") for c, v in zip(self.cuts, values.T)]
        return np.stack(columns, 1) if columns else np.zeros((len(values), 0), np.int64)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of the higher class, by adding up table entries."""
        bins = self.bins(values)
        total = np.full(len(values), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, splits: int, least: float) -> np.ndarray:
    """Leaf value per bin of a tree with a few splits over ordered bins.

    Each split takes the cut that lowers the squared error most; a leaf keeps at
    least ``least`` of the weight.
    """
    edges = [0, len(gradient)]
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    for _ in range(splits):
        best = (1e-9, None)
        for a, b in zip(edges, edges[1:]):
            k = np.arange(a + 1, b)
            left, right = h[k] - h[a], h[b] - h[k]
            fit = (left >= least) & (right >= least)
            if fit.any():
                k, left, right = k[fit], left[fit], right[fit]
                gain = (g[k] - g[a]) ** 2 / left + (g[b] - g[k]) ** 2 / right - (g[b] - g[a]) ** 2 / (h[b] - h[a])
                top = gain.argmax()
                best = max(best, (float(gain[top]), int(k[top])), key=lambda x: x[0])
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    out = np.zeros(len(gradient))
    for a, b in zip(edges, edges[1:]):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, least: float) -> np.ndarray:
    """Leaf value per cell of a tree that cuts one measure, then each half by the other.

    The first cut is the one whose halves are best cut in turn: an interaction
    may not show in either measure alone.
    """

    def best_second_cut(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        left_g, left_h = g.cumsum(1), h.cumsum(1)
        right_g, right_h = left_g[:, -1:] - left_g, left_h[:, -1:] - left_h
        return (left_g**2 / (left_h + 1.0) + right_g**2 / (right_h + 1.0)).max(1)

    leaf = np.zeros(gradient.shape)
    cut = 0
    if len(gradient) > 1:
        above_g, above_h = gradient.cumsum(0)[:-1], weight.cumsum(0)[:-1]
        below_g, below_h = gradient.sum(0) - above_g, weight.sum(0) - above_h
        cut = int((best_second_cut(above_g, above_h) + best_second_cut(below_g, below_h)).argmax()) + 1
    for rows in (slice(0, cut), slice(cut, None)):
        leaf[rows] = _shallow_tree(gradient[rows].sum(0), weight[rows].sum(0), 1, least)
    return leaf


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    rounds: int = 150,
    rate: float = 0.15,
    max_bins: int = 32,
    n_pairs: int = 6,
) -> AdditiveModel:
    """Fit the tables; classes weigh the same, whatever their numbers.

    Without rows of both classes the model gives every text the share of label
    1 (one half without any row).
    """
    n = len(labels)
    if not n or labels.min() == labels.max():
        share = np.clip(labels.mean() if n else 0.5, 0.01, 0.99)
        empty = [np.zeros(0)] * values.shape[1]
        return AdditiveModel(float(np.log(share / (1 - share))), empty, [np.zeros(1)] * len(empty))
    share = labels.mean()
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    quantiles = np.linspace(0, 1, max_bins + 1)[1:-1]
    cuts = [np.unique(np.quantile(v, quantiles)) for v in values.T]
    model = AdditiveModel(0.0, cuts, [np.zeros(len(c) + 1) for c in cuts])
    bins = model.bins(values)
    total = np.zeros(n)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return weights * (labels - p), weights * np.maximum(p * (1 - p), 1e-6)

    least = max(1.0, n / 500)
    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = errors()
            size = len(table)
            leaf = _shallow_tree(
                np.bincount(bins[:, i], g, size), np.bincount(bins[:, i], h, size), splits=3, least=least / 10
            )
            table += rate * leaf
            total += rate * leaf[bins[:, i]]
    g, h = errors()
    gains = {}
    for i in range(values.shape[1]):
        for j in range(i + 1, values.shape[1]):
            cell = bins[:, i] // 4 * max_bins + bins[:, j] // 4
            gains[i, j] = np.sum(np.bincount(cell, g) ** 2 / (np.bincount(cell, h) + 5.0))
    for i, j in sorted(gains, key=gains.get, reverse=True)[:n_pairs]:
        model.pairs[i, j] = np.zeros((len(cuts[i]) + 1, len(cuts[j]) + 1))
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            g, h = errors()
            cell = bins[:, i] * table.shape[1] + bins[:, j]
            grid_g = np.bincount(cell, g, table.size).reshape(table.shape)
            grid_h = np.bincount(cell, h, table.size).reshape(table.shape)
            leaf = _pair_tree(grid_g, grid_h, least / 10)
            table += rate * leaf
            total += rate * leaf[bins[:, i], bins[:, j]]
    return model


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, measures`` of ``doc_id, text``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = [list(map(float, measure_text(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values, pa.list_(pa.float64()))], names=["doc_id", "measures"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(measure, f"doc_id {id_type}, measures array<double>")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    per_class: int = TEXTS_PER_CLASS,
) -> AdditiveModel:
    """Fit on the documents that ``labels`` marks 0 or 1.

    Of each class about ``per_class`` documents are used, chosen by a hash of
    their id, so the sample and the tables have a fixed size.  Rows with a
    missing id or label are left out; of several labels for one id the lowest
    counts.
    """
    marked = (
        labels.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{label_col}`").cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sizes = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    keep = F.when(F.col("label") == 1, min(1.0, per_class / sizes.get(1, 1))).otherwise(
        min(1.0, per_class / sizes.get(0, 1))
    )
    sample = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < keep * (1 << 20))
    texts = id_and_text(docs, id_col, text_col).join(F.broadcast(sample), "doc_id", "left_semi")
    rows = measure_documents(texts).join(F.broadcast(sample), "doc_id").select("measures", "label").collect()
    values = np.array([r["measures"] for r in rows]).reshape(-1, len(MEASURES))
    return fit_additive_model(values, np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the likelihood of label 1.

    Missing and empty texts are scored by their measures, which are all 0.
    """
    docs = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    measured = measure_documents(docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("measures").flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.score(values))], names=["doc_id", "score"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return measured.mapInArrow(score, f"doc_id {id_type}, score double")
