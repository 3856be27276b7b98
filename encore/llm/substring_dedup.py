"""Removal of long repeated passages by compacting a de Bruijn graph.

The edges of the graph are windows of 35 words, each leading to the window that starts one word later.
Within a text, neighbouring windows that share their smallest eight-word hash form a path, as that
hash (the anchor) depends on the words alone. Paths are compacted to one record each, so the shuffle
carries a record for every dozen words instead of one for every word:

* a path whose words occur at two places is repeated as a whole;
* where paths with one anchor differ, the graph branches: they are opened, and their windows compared;
* an anchor that occurs once proves its windows unique.

The places of repeated windows then return to their texts, where the words found at those places are compared with
the repeated ones before they are removed. Words are compared by a cryptographic hash with a key drawn for each run,
so no text can be made up to pass for another.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.store import landed
from encore.llm.words import Words, digest_of, slices, window_hashes, words_of

WINDOW = 35
ANCHOR = 8
COMMON, SPREAD = 10_000, 64


def _text_keys(w: Words, key: bytes) -> np.ndarray:
    """A hash of each whole text; rows with one text have the same windows, hence the same result."""
    text, bounds = memoryview(w.data), w.offsets.tolist()
    found = [digest_of(text[a:b], key) for a, b in zip(bounds, bounds[1:], strict=False)]
    return np.frombuffer(b"".join(found), dtype=np.int64)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach, low = 1, values
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[: len(values) - width + 1], low[width - reach :])


def _paths(w: Words, key: bytes) -> tuple[np.ndarray, ...]:
    """Paths of a slice: text, first word, windows, anchor, hash of its words, whether the anchor recurs in it."""
    hashes = w.hashes()
    n = len(hashes)
    if n < WINDOW:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.int64, bool))
    grams = window_hashes(hashes, ANCHOR)
    anchor = _lowest(grams, WINDOW - ANCHOR + 1)
    row = w.rows
    whole = row[: n - WINDOW + 1] == row[WINDOW - 1 :]
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1]) | (row[1 : n - WINDOW + 1] != row[: n - WINDOW])
    first = np.flatnonzero(begins)
    ends = whole.copy()
    ends[:-1] &= ~whole[1:] | begins[1:]
    last = np.flatnonzero(ends)
    body = w.digests(first, last + WINDOW, key)
    # Does the anchor occur again further on in the path? Then windows of the path may equal each other.
    longest = last + WINDOW - ANCHOR - first + 1
    owner = np.repeat(np.arange(len(first)), longest)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(longest) - longest, longest)
    hits = np.bincount(owner, weights=grams[first[owner] + offset] == anchor[first[owner]], minlength=len(first))
    return row[first], first - w.first[row[first]], last - first + 1, anchor[first], body, hits > 1


def _list_paths(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                w = words_of(part.column("text"))
                text, first, windows, anchor, body, loops = _paths(w, key)
                yield pa.record_batch(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(body),
                        pa.array(_text_keys(w, key)[text]),
                        pa.array(first.astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                        pa.array(loops),
                    ],
                    names=["anchor", "body", "text_key", "first", "windows", "loops"],
                )

    return run


def _open_paths(key: bytes):
    """The single windows of the listed paths of each text, with their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                w = words_of(part.column("text"))
                paths = part.column("paths")
                held = paths.flatten()
                first, windows = np.asarray(held.field("first")), np.asarray(held.field("windows"))
                path = np.repeat(np.arange(len(first)), windows)
                start = first[path] + np.arange(len(path)) - np.repeat(np.cumsum(windows) - windows, windows)
                text = np.repeat(np.arange(len(part)), np.asarray(pc.list_value_length(paths)))[path]
                word = w.first[text] + start
                yield pa.record_batch(
                    [
                        pc.take(held.field("anchor"), pa.array(path)),
                        pa.array(w.digests(word, word + WINDOW, key)),
                        pa.array(np.asarray(part.column("text_key"))[text]),
                        pa.array(start.astype(np.int32)),
                        pc.take(held.field("whole"), pa.array(path)),
                    ],
                    names=["anchor", "window", "text_key", "first", "whole"],
                )

    return run


def _key_of(key: bytes):
    def run(texts: pa.Array) -> pa.Array:
        parts = slices(pa.record_batch([texts], names=["text"]))
        keys = [_text_keys(words_of(part.column(0)), key) for part in parts]
        return pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))

    return run


def _remove(key: bytes):
    """Drop the covered words; what is left is joined by single blanks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            rest = [c for c in whole.schema.names if c not in ("text", "spans")]
            for batch in slices(whole):
                texts, counts, removed = [], [], []
                for value, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                    words = value.as_py().encode().split()
                    kept = words
                    if spans.is_valid:
                        keep = np.ones(len(words), dtype=bool)
                        for span in spans.as_py():
                            a, b = span["first"], span["first"] + span["windows"] + WINDOW - 1
                            said = b" ".join(words[a:b]) + b" "
                            if digest_of(said, key) == span["words"].to_bytes(8, "little", signed=True):
                                keep[a:b] = False
                        kept = list(compress(words, keep))
                    texts.append(b" ".join(kept).decode())
                    counts.append(len(words))
                    removed.append(len(words) - len(kept))
                added = [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
                yield pa.record_batch(
                    [*(batch.column(c) for c in rest), *added], names=[*rest, "text", "n_words", "n_removed"]
                )

    return run


def _with_keys(paths: DataFrame, keys: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join ``paths`` with ``keys``, which has each key once and the number of its ``places``.

    The paths of a very common key are spread over ``SPREAD`` tasks. A key is very common if it has more than one in
    ``COMMON`` of all places, so there are no more such keys than that."""
    total = keys.agg(F.sum("places")).first()[0] or 0
    common = F.col("places") * COMMON > total
    part = F.when(F.col("common"), F.pmod(F.xxhash64("text_key", "first"), F.lit(SPREAD))).otherwise(0)
    spread = paths.join(F.broadcast(keys.where(common).select(*on, F.lit(True).alias("common"))), on, "left")
    copies = keys.withColumn("part", F.explode(F.sequence(F.lit(0), F.when(common, SPREAD - 1).otherwise(0)).cast("array<bigint>")))
    return spread.withColumn("part", part).join(copies.drop("places"), [*on, "part"], how).drop("common", "part")


def repeated_spans(keyed: DataFrame, key: bytes) -> DataFrame:
    """Runs of windows that also start elsewhere, for ``keyed`` (text, text_key).

    One row per text that has any: text_key and ``spans``, a list of (first word, windows, hash of their words).
    """
    paths = keyed.select("text").mapInArrow(
        _list_paths(key), "anchor bigint, body bigint, text_key bigint, first int, windows int, loops boolean"
    )
    # Counts are combined before each shuffle, so a passage in a third of all texts is a few rows per task.
    anchors = landed(
        paths.groupBy("anchor")
        .agg(
            F.count(F.lit(1)).alias("places"),
            (F.min("body") != F.max("body")).alias("branches"),
            F.max("loops").alias("loops"),
        )
        .where("places > 1 or loops")
        .select("anchor", "places", (F.col("branches") | F.col("loops")).alias("branches")),
        "anchors",
    )
    shared = landed(_with_keys(paths.drop("loops"), anchors, ["anchor"], "inner"), "paths")
    twice = landed(
        shared.groupBy("anchor", "body").agg(F.count(F.lit(1)).alias("places")).where("places > 1").withColumn("whole", F.lit(True)),
        "repeated",
    )
    marked = _with_keys(shared, twice, ["anchor", "body"], "left").fillna(False, ["whole"])
    # Of paths with the same words one is opened, to be compared with those that differ.
    opened = (
        marked.where("branches")
        .dropDuplicates(["anchor", "body"])
        .groupBy(F.col("text_key").alias("k"))
        .agg(F.collect_list(F.struct("first", "windows", "whole", "anchor")).alias("paths"))
    )
    windows = landed(
        keyed.join(opened, F.col("text_key") == F.col("k"))
        .select("text", "text_key", "paths")
        .mapInArrow(_open_paths(key), "anchor bigint, window bigint, text_key bigint, first int, whole boolean"),
        "windows",
    )
    again = windows.groupBy(F.col("anchor").alias("a"), F.col("window").alias("w")).count().where("count > 1").drop("count")
    single = (
        windows.where("not whole")
        .join(again, (F.col("anchor") == F.col("a")) & (F.col("window") == F.col("w")))
        .select("text_key", "first", F.lit(1).alias("windows"), F.col("window").alias("words"))
    )
    return (
        marked.where("whole")
        .select("text_key", "first", "windows", F.col("body").alias("words"))
        .unionByName(single)
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("first", "windows", "words")).alias("spans"))
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the words of repeated passages, with n_words and n_removed.

    A word goes if a window of 35 words that covers it also starts anywhere else, in the same text or in
    another row. ``text`` becomes the words that are left, joined by single blanks; empty for null.
    Repeated rows repeat each other, so both lose all their windows. Texts of fewer than 35 words stay
    whole. Columns of ``docs`` named n_words, n_removed, text_key, spans_of or spans are dropped.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_words", "n_removed", "text_key", "spans_of", "spans")]
    docs = docs.select(*[F.col(f"`{c}`") for c in rest], F.coalesce("text", F.lit("")).alias("text"))
    key = secrets.token_bytes(16)
    keyed = docs.withColumn("text_key", F.arrow_udf(_key_of(key), "bigint")("text"))
    spans = repeated_spans(keyed.select("text", "text_key"), key)
    joined = keyed.join(spans.withColumnRenamed("text_key", "spans_of"), F.col("text_key") == F.col("spans_of"), "left")
    out = T.StructType(
        [*docs.select(*[F.col(f"`{c}`") for c in rest]).schema.fields]
        + T.StructType.fromDDL("text string, n_words bigint, n_removed bigint").fields
    )
    return joined.select(*[F.col(f"`{c}`") for c in rest], "text", "spans").mapInArrow(_remove(key), out)
