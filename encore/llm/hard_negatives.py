"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Some rows are anchors, and each anchor is scored against all rows by the inner product of whole numbers. Anchors and
rows are dealt into tiles, and each pair of tiles is one task: a matrix product by Strassen's recursion, which trades
an eighth of the multiplications of each level for additions. All numbers are 64-bit integers, so the scores are exact
and ties are real ties. A task keeps only heaps of the best few rows, which merge into those of the whole table: first
the positives of each anchor, then, for each positive, the negatives in the window of scores below it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.store import landed

#: Anchors and rows of a pair of tiles, on average; a tile's scores are worked out in slices of rows.
ANCHORS, ROWS, SLICE = 1024, 16384, 1024
#: Matrices with a side below twice this are multiplied directly.
LEAF = 16


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices; odd sides are padded with zeros on the way down."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) < 2 * LEAF:
        return a @ b
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    h, w, v = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :w], a[:h, w:], a[h:, :w], a[h:, w:]
    b11, b12, b21, b22 = b[:w, :v], b[:w, v:], b[w:, :v], b[w:, v:]
    both = strassen(a11 + a22, b11 + b22)
    lower, upper = strassen(a21 + a22, b11), strassen(a11 + a12, b22)
    right, left = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    product = np.empty((2 * h, 2 * v), dtype=np.int64)
    product[:h, :v] = both + left - upper + strassen(a12 - a22, b21 + b22)
    product[:h, v:] = right + upper
    product[h:, :v] = lower + left
    product[h:, v:] = both + right - lower + strassen(a21 - a11, b11 + b12)
    return product[:n, :m]


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; of equal ones the first columns."""
    left = np.where(allowed, scores, np.iinfo(np.int64).min)
    rows, columns = [], []
    for _ in range(k):
        best = left.argmax(axis=1)
        found = np.flatnonzero(left[np.arange(len(left)), best] > np.iinfo(np.int64).min)
        if not len(found):
            break
        rows.append(found)
        columns.append(best[found])
        left[found, best[found]] = np.iinfo(np.int64).min
    nothing = [np.zeros(0, dtype=np.int64)]
    return np.concatenate(rows or nothing), np.concatenate(columns or nothing)


@dataclass
class _Tile:
    """Vectors ordered by id, one per id: of rows that share an id the least by label and vector."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, scale: int) -> _Tile:
        vectors = table.column("vector").combine_chunks()
        sizes = np.asarray(pc.list_value_length(vectors))
        flat = np.floor(scale * np.asarray(vectors.flatten(), dtype=np.float64)).astype(np.int64)
        values = np.zeros((len(sizes), sizes.max(initial=0)), dtype=np.int64)
        values[np.arange(values.shape[1]) < sizes[:, None]] = flat
        ids, labels = np.asarray(table.column("vec_id")), np.asarray(table.column("label"))
        order = np.lexsort((*values.T[::-1], labels, ids))
        order = order[np.diff(ids[order], prepend=ids[order][:1] - 1) != 0]
        return cls(ids[order], labels[order], values[order], order)

    def widened(self, width: int) -> np.ndarray:
        return np.pad(self.values, ((0, 0), (0, width - self.values.shape[1])))


def _pairs_of(anchors: pa.Table, rows: pa.Table, scale: int):
    """The tile of anchors, and slices of the rows with all their scores."""
    queries, found = _Tile.of(anchors, scale), _Tile.of(rows, scale)
    width = max(queries.values.shape[1], found.values.shape[1])
    left, right = queries.widened(width), found.widened(width)
    slices = ((slice(at, at + SLICE), right[at : at + SLICE]) for at in range(0, len(right), SLICE))
    return queries, found, left, slices


def _find_positives(k: int, scale: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        heap = []
        if len(anchors) and len(rows):
            queries, found, left, slices = _pairs_of(anchors, rows, scale)
            for at, right in slices:
                for label in np.intersect1d(queries.labels, found.labels[at]):
                    mine, theirs = np.flatnonzero(queries.labels == label), np.flatnonzero(found.labels[at] == label)
                    scores = strassen(left[mine], right[theirs].T)
                    other = queries.ids[mine][:, None] != found.ids[at][theirs]
                    i, j = _best(scores, other, k)
                    heap.append((queries.ids[mine[i]], found.ids[at][theirs[j]], scores[i, j]))
        columns = [np.concatenate(c) for c in zip(*heap, strict=True)] or [np.zeros(0, np.int64)] * 3
        return _kept(columns, 1, k, ["anchor_id", "positive_id", "positive_score"])

    return find


def _find_negatives(k: int, scale: int, low: int, high: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        heap = []
        if len(anchors) and len(rows):
            queries, found, left, slices = _pairs_of(anchors, rows, scale)
            positives = anchors.column("positives").combine_chunks().take(pa.array(queries.rows))
            owner = np.repeat(np.arange(len(positives)), np.asarray(pc.list_value_length(positives)))
            ids, tops = (np.asarray(positives.flatten().field(c)) for c in ("positive_id", "positive_score"))
            for at, right in slices:
                scores = strassen(left, right.T)
                differs = queries.labels[:, None] != found.labels[at]
                for first in range(0, len(owner), ANCHORS):
                    part = slice(first, first + ANCHORS)
                    held, top = scores[owner[part]], tops[part, None]
                    i, j = _best(held, differs[owner[part]] & (low * top <= 100 * held) & (100 * held <= high * top), k)
                    heap.append((queries.ids[owner[part][i]], ids[part][i], found.ids[at][j], tops[part][i], held[i, j]))
        columns = [np.concatenate(c) for c in zip(*heap, strict=True)] or [np.zeros(0, np.int64)] * 5
        return _kept(columns, 2, k, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return find


def _kept(columns: list[np.ndarray], keys: int, k: int, names: list[str]) -> pa.Table:
    """Merge the heaps of all slices: the first ``k`` rows of each key, by score and then by id."""
    order = np.lexsort((columns[keys], -columns[-1], *columns[:keys][::-1]))
    columns = [column[order] for column in columns]
    begins = np.ones(len(order), dtype=bool)
    if len(order):
        begins[1:] = np.any([c[1:] != c[:-1] for c in columns[:keys]], axis=0)
    place = np.arange(len(order)) - np.flatnonzero(begins)[np.cumsum(begins) - 1] if len(order) else order
    return pa.table([pa.array(column[place < k]) for column in columns], names=names)


def _merged(heaps: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
    """Merge the heaps of all tasks, with the ``rank`` of each row."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
    scale: int = 256,
) -> DataFrame:
    """The hardest negatives of each anchor and positive in ``vectors`` (vec_id, label, embedding).

    A component x counts as ``floor(scale * x)``. The positives of an anchor are the ``positives`` rows of its label
    with the highest scores; their negatives the ``negatives`` highest rows of other labels that reach ``low`` to
    ``high`` percent of the positive's score. Ties go to the smaller id. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; positives without negatives have no row.

    Rows with a null id or label, or a vector that is null or has a component that is null or not finite, take no
    part. Rows that share an id count once, with the least label and vector. A shorter vector is filled up with zeros.
    Scores must fit 57 bits. Other columns are not read.
    """
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(~unusable & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("label").cast("bigint").alias("label"),
        F.col("embedding").alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    n = usable.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    anchor_tiles, row_tiles = -(-n.anchors // ANCHORS) or 1, -(-n.rows // ROWS) or 1
    of_anchor = F.pmod(F.xxhash64("vec_id"), F.lit(anchor_tiles)).alias("a")
    of_row = F.pmod(F.xxhash64("vec_id"), F.lit(row_tiles)).alias("b")

    def tile_numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))

    rows = usable.select("vec_id", "label", "vector", of_row, tile_numbers(anchor_tiles).alias("a")).groupBy("a", "b")
    anchors = usable.where("is_anchor").select("vec_id", "label", "vector", of_anchor)

    def by_tiles(held: DataFrame):
        return held.select("*", tile_numbers(row_tiles).alias("b")).groupBy("a", "b")

    heaps = by_tiles(anchors).cogroup(rows).applyInArrow(
        _find_positives(positives, scale), "anchor_id bigint, positive_id bigint, positive_score bigint"
    )
    best = _merged(heaps, ["anchor_id"], "positive_score", "positive_id", positives)
    best = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = landed(anchors.join(best, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    heaps = by_tiles(paired).cogroup(rows).applyInArrow(
        _find_negatives(negatives, scale, low, high),
        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint",
    )
    return _merged(heaps, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
