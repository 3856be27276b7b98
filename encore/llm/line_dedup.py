"""Removal of lines that many documents share, by sorted runs of line hashes.

Only lines that enough documents hold can go, and a count finds those first. Documents then come in batches,
those with the largest ids first. The lines that batches have brought so far lie in runs, sorted by line. Each new
batch is merged against the runs: a line found in none of them has its keeper in this batch, and joins a
run of its own. Two runs of one level are compacted into one of the next, so a batch meets few runs, and a line is
rewritten once a level.

The same lines in a third of all documents are no burden: a batch sends one row per line and task to the merge, and
the few very common lines are sent to the documents instead of the documents to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.store import landed
from encore.llm.words import slices

BATCHES = 4
#: A line with more than one in this many of all rows is very common. There can be no more such lines than this.
COMMON = 10_000


def _lines(texts: pa.Array, min_chars: int) -> tuple[pa.ListArray, list[bytes | None]]:
    """The lines of each text and a 128-bit hash of each line's key; none for keys that are too short."""
    lines = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), characters=" \t\n\v\f\r"))
    keys = pc.if_else(pc.greater_equal(pc.utf8_length(keys), min_chars), keys, None).cast(pa.binary())
    return lines, [key and hashlib.blake2b(key, digest_size=16).digest() for key in keys.to_pylist()]


def _list_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lines, keys = _lines(part.column("text"), min_chars)
                ends = np.cumsum(np.asarray(pc.list_value_length(lines))).tolist()
                held = [set(keys[a:b]) - {None} for a, b in zip([0, *ends], ends, strict=False)]
                owner = np.repeat(np.arange(len(held)), [len(found) for found in held])
                yield pa.record_batch(
                    [
                        pa.array([key for found in held for key in found], pa.binary()),
                        part.column("doc_id").take(pa.array(owner)),
                    ],
                    names=["line", "doc_id"],
                )

    return run


def _drop_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lines, keys = _lines(part.column("text"), min_chars)
                texts, counts, dropped, at = [], [], [], 0
                for text, gone in zip(lines.to_pylist(), part.column("gone").to_pylist(), strict=True):
                    gone = set(gone or ())
                    kept = [line for line, key in zip(text, keys[at : at + len(text)], strict=True) if key not in gone]
                    texts.append("\n".join(kept))
                    counts.append(len(text))
                    dropped.append(len(text) - len(kept))
                    at += len(text)
                rest = [name for name in part.schema.names if name not in ("text", "gone")]
                added = [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())]
                yield pa.record_batch(
                    [*map(part.column, rest), *added], names=[*rest, "text", "n_lines", "n_dropped"]
                )

    return run


def shared_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``(line, doc_id)`` of all lines that at least ``min_docs`` rows of ``docs`` hold."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = landed(docs.mapInArrow(_list_lines(min_chars), f"line binary, doc_id {id_type}"), "lines")
    counts = landed(lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs), "counts")
    is_common = F.col("n") * COMMON > lines.count()
    common = F.broadcast(counts.where(is_common).select("line"))
    others = lines.join(common, "line", "left_anti")
    return lines.join(common, "line", "left_semi").unionByName(
        others.join(counts.where(~is_common).select("line"), "line", "left_semi")
    )


def _sorted_run(rows: DataFrame) -> DataFrame:
    return landed(rows.sortWithinPartitions("line"), "run")


def keepers(batches: Iterable[DataFrame]) -> DataFrame:
    """One ``(line, doc_id)`` for each line: the largest id in the first batch that has the line.

    Every batch has columns line and doc_id, and meets the runs of the batches before it."""
    runs: list[tuple[int, DataFrame]] = []
    for batch in batches:
        fresh = batch.groupBy("line").agg(F.max("doc_id").alias("doc_id"))
        for _, run in runs:
            fresh = fresh.join(run.select("line").hint("merge"), "line", "left_anti")
        runs.append((0, _sorted_run(fresh)))
        while len(runs) > 1 and runs[-1][0] == runs[-2][0]:
            (level, last), (_, before) = runs.pop(), runs.pop()
            runs.append((level + 1, _sorted_run(before.unionByName(last).repartition("line"))))
    return reduce(DataFrame.unionByName, [run for _, run in runs])


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = BATCHES) -> DataFrame:
    """``docs`` without lines that ``min_docs`` documents or more share, but for the one with the largest doc_id.

    Lines are equal if they are once white space at both ends is gone and A-Z is lower-cased; lines of fewer than
    ``min_chars`` code points then always stay. ``text`` becomes the lines that are left, joined by line feeds;
    ``n_lines`` and ``n_dropped`` count the lines before, and those that went. A null text is one empty line. Each row
    counts as a document; rows with the same doc_id keep or lose a line alike. ``doc_id`` is a whole number; a null
    one is below all others. Other columns stay as they are; any named n_lines or n_dropped are replaced.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_dropped")]
    # Other columns travel under numbers, so that their names clash with none used here.
    docs = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    shared = landed(shared_lines(docs.select("doc_id", "text"), min_chars, min_docs), "shared")
    cuts = shared.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts), reverse=True), None]
    ranges = [
        (F.lit(True) if above is None else F.coalesce(F.col("doc_id") <= above, F.lit(True)))
        & (F.lit(True) if below is None else F.col("doc_id") > below)
        for above, below in zip(edges, edges[1:], strict=False)
    ]
    kept = keepers(shared.where(within) for within in ranges).select(F.col("line").alias("l"), F.col("doc_id").alias("d"))
    gone = (
        shared.join(kept, (F.col("line") == F.col("l")) & F.col("doc_id").eqNullSafe(F.col("d")), "left_anti")
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_set("line").alias("gone"))
    )
    joined = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of")
    plain = docs.drop("text").schema.fields + T.StructType.fromDDL("text string, n_lines bigint, n_dropped bigint").fields
    done = joined.mapInArrow(_drop_lines(min_chars), T.StructType(plain))
    names = {f"c{i}": c for i, c in enumerate(others)}
    return done.select("doc_id", *[F.col(c).alias(name) for c, name in names.items()], "text", "n_lines", "n_dropped")
