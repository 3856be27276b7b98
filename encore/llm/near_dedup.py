"""Near-duplicate groups by a multi-index Hamming join over MinHash signatures.

A text is the set of its five-word shingles. Its signature holds 72 MinHash values of 16 bits; two
texts of similarity s differ in about (1 - s) of them. Signatures are cut into 12 chunks. By the
pigeonhole principle, two signatures that differ in fewer than 24 values have a chunk with at most one
difference, and such chunks meet under one of six keys, each of which leaves one value out. The join is
then complete for that distance. Pairs of similarity 0.75 that lie further apart still meet with a
chance of 9,999 in 10,000, as any one of the 12 chunks suffices.

Texts that meet, directly or through others, form a cluster. All pairs of a cluster that can be similar
are confirmed on the full sets, in blocks, and only links that join parts of the cluster are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.store import landed
from encore.llm.words import lower_cased, mix, slices, window_hashes, words_of
from encore.operators.graph import connected

SHINGLE = 5
CHUNKS, CHUNK = 12, 6
#: Texts of a cluster that are compared in one go; larger clusters are cut into blocks of this size.
BLOCK = 2000

_random = np.random.default_rng(72)
_FACTORS = (_random.integers(0, 2**31, CHUNKS * CHUNK, dtype=np.uint32) * 2 + 1).astype(np.uint32)[:, None]
_SHIFTS = _random.integers(0, 2**32, CHUNKS * CHUNK, dtype=np.uint32)[:, None]
_PLACES = _random.integers(0, 2**63, (CHUNKS, CHUNK), dtype=np.uint64)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; of a shorter text, one for all its words."""
    w = lower_cased(words_of(texts))
    hashes = w.hashes()
    shingles = window_hashes(hashes, SHINGLE)
    for begin, end in zip(w.first[:-1].tolist(), w.first[1:].tolist(), strict=True):
        if end - begin >= SHINGLE:
            yield np.unique(shingles[begin : end - SHINGLE + 1])
        elif end > begin:
            yield window_hashes(hashes[begin:end], end - begin)
        else:
            yield np.zeros(0, dtype=np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    """One number for a whole set; texts with equal sets form one class."""
    return int(mix(shingles * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else 0


def _signature(shingles: np.ndarray) -> np.ndarray:
    lowest = ((shingles >> np.uint64(32)).astype(np.uint32) * _FACTORS + _SHIFTS).min(axis=1)
    return (mix(lowest.astype(np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sizes, classes, signatures = [], [], []
            for shingles in _shingle_sets(part.column("text")):
                sizes.append(len(shingles))
                classes.append(_set_id(shingles))
                signatures.append(_signature(shingles).tobytes() if len(shingles) else None)
            yield pa.record_batch(
                [
                    part.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(classes, pa.int64()),
                    pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "class", "signature"],
            )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of a signature and each value left out of it, a key and the class."""
    for batch in batches:
        if not len(batch):
            continue
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16)
        values = signatures.reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
        mixed = mix(values * np.uint64(0x9E3779B97F4A7C15) + _PLACES)
        keys = mix(mixed.sum(axis=2, keepdims=True) - mixed + _PLACES)
        classes = np.repeat(np.asarray(batch.column("class")), CHUNKS * CHUNK)
        yield pa.record_batch([pa.array(keys.reshape(-1).view(np.int64)), pa.array(classes)], names=["key", "class"])


class _Parts:
    """Union-find over the positions of one block."""

    def __init__(self, n: int) -> None:
        self.above = list(range(n))

    def root(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = self.above[self.above[i]]
            i = self.above[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Whether i and j were in different parts."""
        i, j = self.root(i), self.root(j)
        self.above[max(i, j)] = min(i, j)
        return i != j


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets as all pairs with ``100 * common >= percent * union`` would.

    Sets come in any order; at most one link fewer than there are sets comes back.
    """
    parts, links = _Parts(len(sets)), []
    sizes = np.array([len(s) for s in sets])
    if len(sets) <= 12:
        for i in range(len(sets)):
            for j in range(i):
                low, high = sorted((sizes[i], sizes[j]))
                if 100 * low < percent * high or parts.root(i) == parts.root(j):
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (low + high - common) and parts.join(i, j):
                    links.append((i, j))
        return links
    # Shingles of two sets or more become columns of a 0/1 matrix, whose product counts common ones.
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[held_by[column] > 1], column[held_by[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        present, row = np.unique(owner[a:b], return_inverse=True)
        flags = np.zeros((len(present), width), dtype=np.float32)
        flags[row, column[a:b] - low] = 1
        common[np.ix_(present, present)] += flags @ flags.T
    for i in range(1, len(sets)):
        shared = common[i, :i].astype(np.int64)
        for j in np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[:i] - shared)).tolist():
            if parts.join(i, j):
                links.append((i, j))
    return links


def _confirm(percent: int):
    def confirm(rows: pa.Table) -> pa.Table:
        classes, sets = {}, []
        wanted = rows.column("class").to_pylist()
        at = 0
        for batch in rows.select(["text"]).combine_chunks().to_batches():
            for part in slices(batch):
                for shingles in _shingle_sets(part.column(0)):
                    if _set_id(shingles) == wanted[at] and wanted[at] not in classes:
                        classes[wanted[at]] = len(sets)
                        sets.append(shingles)
                    at += 1
        names = list(classes)
        links = similar_links(sets, percent)
        return pa.table(
            {
                "src": pa.array([names[i] for i, _ in links], pa.int64()),
                "dst": pa.array([names[j] for _, j in links], pa.int64()),
            }
        )

    return confirm


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets are similar, directly or through others.

    Returns doc_id, n_shingles, class (a number for the set), component_id (the smallest doc_id of the
    group) and kept (the row has that id), one row per row of ``docs``. Two texts are linked if
    ``100 * common >= percent * union``; ``percent`` should be 75 or more. A text of fewer than five
    words is one shingle. A text without words is linked with nothing and is its own group. A null id
    counts after all others; rows that share id and text are kept alike.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = landed(
        docs.mapInArrow(_sign, f"doc_id {id_type}, n_shingles bigint, class bigint, signature binary"), "signatures"
    )
    classes = landed(
        signed.where("n_shingles > 0")
        .groupBy("class")
        .agg(F.min("doc_id").alias("first_id"), F.min("signature").alias("signature")),
        "classes",
    )
    met = (
        classes.mapInArrow(_keys, "key bigint, class bigint")
        .groupBy("key")
        .agg(F.min("class").alias("dst"), F.max("class").alias("last"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    # Most keys have two classes at most, so their least and greatest are all there is to link.
    pairs = met.where("n = 2").select(F.col("last").alias("src"), "dst")
    crowded = met.where("n > 2").select(F.col("key").alias("k"), "dst")
    more = (
        classes.mapInArrow(_keys, "key bigint, class bigint")
        .join(crowded, F.col("key") == F.col("k"))
        .select(F.col("class").alias("src"), "dst")
    )
    clusters = connected(pairs.unionByName(more))
    clusters = clusters.unionByName(clusters.select(F.col("dst").alias("src"), "dst").distinct())
    members = landed(clusters.select(F.col("src").alias("class"), F.col("dst").alias("cluster")), "clusters")
    sizes = members.groupBy(F.col("cluster").alias("of")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("class"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    placed = (
        members.join(sizes, F.col("of") == F.col("cluster"))
        .join(classes.drop("signature"), "class")
        .withColumn("block", block)
        .select("class", "cluster", "first_id", "blocks", "block", F.explode(others).alias("other"))
        .where("blocks = 1 or block != other")
    )
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    links = (
        placed.join(texts, F.col("id").eqNullSafe(F.col("first_id")))
        .groupBy("cluster", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
        .applyInArrow(_confirm(percent), "src bigint, dst bigint")
    )
    groups = connected(links)
    groups = groups.unionByName(groups.select(F.col("dst").alias("src"), "dst").distinct())
    labelled = groups.join(classes.select("class", "first_id"), F.col("class") == F.col("src"))
    smallest = labelled.groupBy("dst").agg(F.min("first_id").alias("component_id"))
    labels = labelled.join(smallest, "dst").select(F.col("class").alias("c"), "component_id")
    alone = classes.select(F.col("class").alias("of_class"), "first_id")
    return (
        signed.join(alone, F.col("class") == F.col("of_class"), "left")
        .join(labels, F.col("class") == F.col("c"), "left")
        .withColumn("component_id", F.coalesce("component_id", "first_id", "doc_id"))
        .select(
            "doc_id", "n_shingles", "class", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        )
    )
