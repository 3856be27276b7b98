"""Exact de-duplication with radix tries.

Texts count as equal when they are the same without white space. Rows meet by the length and hash of
that text, ordered so that the row to keep comes first. Each task inserts the full byte strings into a
compressed radix trie, whose terminal nodes belong to the first row that reached them. A trie covers
one subtree of the (length, hash) space and is dropped at its end; Spark's sort spills what does not fit.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Rows reach the tasks with these columns after their own.
_ADDED = [("length", "bigint"), ("key", "binary"), ("chars", "bigint"), ("copies", "bigint")]
_SUBTREE_BYTES = 2


class RadixTrie:
    """Compressed trie over byte strings; each terminal node holds the owner given at its first insert."""

    def __init__(self) -> None:
        self._root: list = [{}, None]

    def owner(self, text: bytes, candidate: int) -> int:
        """Insert ``text``; the owner of its terminal node, ``candidate`` if the node is new."""
        node, at = self._root, 0
        while at < len(text):
            edge = node[0].get(text[at])
            if edge is None:
                leaf = [{}, candidate]
                node[0][text[at]] = (text[at:], leaf)
                return candidate
            label, below = edge
            if text.startswith(label, at):
                node, at = below, at + len(label)
                continue
            shared = len(os.path.commonprefix([label, text[at : at + len(label)]]))
            middle = [{label[shared]: (label[shared:], below)}, None]
            node[0][text[at]] = (label[:shared], middle)
            node, at = middle, at + shared
        if node[1] is None:
            node[1] = candidate
        return node[1]


def squeezed(text: str | None) -> bytes:
    """The text's bytes without white space; none for a null text."""
    return (text or "").encode().translate(None, WHITE_SPACE)


def _with_keys(batches: Iterator[pa.RecordBatch], text: str, doc_id: str) -> Iterator[pa.RecordBatch]:
    """Add length, key and characters; of equal texts within a batch only the best row goes on."""
    for batch in batches:
        texts = batch.column(text).to_pylist()
        ids = batch.column(doc_id).to_pylist()
        best: dict[bytes, int] = {}
        copies: dict[bytes, int] = {}
        length, chars = [], []
        for i, value in enumerate(texts):
            body = squeezed(value)
            key = hashlib.sha256(body).digest()
            length.append(len(body))
            chars.append(len(value or ""))
            copies[key] = copies.get(key, 0) + 1
            j = best.setdefault(key, i)
            if (-chars[i], ids[i] is None, ids[i]) < (-chars[j], ids[j] is None, ids[j]):
                best[key] = i
        rows = pa.array(list(best.values()), pa.int64())
        kept = batch.take(rows)
        added = [
            pc.take(pa.array(length, pa.int64()), rows),
            pa.array(list(best), pa.binary()),
            pc.take(pa.array(chars, pa.int64()), rows),
            pa.array([copies[key] for key in best], pa.int64()),
        ]
        yield pa.record_batch([*kept.columns, *added], names=[*kept.schema.names, *(f"dedup_{n}" for n, _ in _ADDED)])


def _owners(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The first row of each distinct text with the copies of all; rows come sorted by length and key."""
    trie, subtree = RadixTrie(), None
    waiting: pa.Table | None = None  # owners whose copies may go on in the next batch
    for batch in batches:
        held = pa.Table.from_batches([batch])
        if waiting is not None:
            held = pa.concat_tables([waiting, held])
        texts = held.column(text).to_pylist()
        length, key = held.column("dedup_length").to_pylist(), held.column("dedup_key").to_pylist()
        copies = np.array(held.column("dedup_copies"))
        total: dict[int, int] = {}
        for i, value in enumerate(texts):
            if i == 0 or (length[i], key[i][:_SUBTREE_BYTES]) != subtree:
                trie, subtree = RadixTrie(), (length[i], key[i][:_SUBTREE_BYTES])
            first = trie.owner(squeezed(value), i)
            total[first] = total.get(first, 0) + int(copies[i])
        owners = held.take(pa.array(list(total), pa.int64()))
        place = owners.schema.get_field_index("dedup_copies")
        owners = owners.set_column(place, "dedup_copies", pa.array(list(total.values()), pa.int64()))
        last = sum(1 for i in total if (length[i], key[i]) == (length[-1], key[-1])) if total else 0
        waiting = owners.slice(owners.num_rows - last)
        yield from owners.slice(0, owners.num_rows - last).combine_chunks().to_batches()
    if waiting is not None:
        yield from waiting.combine_chunks().to_batches()


def owners(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each distinct text, with ``dedup_key`` and ``dedup_copies`` (rows that had it).

    The row with the most characters stays, of those the one with the smallest id, an id before none.
    White space does not tell texts apart; null counts as empty. Of rows repeated in full one stays.
    ``dedup_key`` is the SHA-256 of the text without white space. Columns of ``docs`` whose names begin
    with ``dedup_`` are dropped.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if not c.startswith("dedup_")])
    added = T.StructType.fromDDL(", ".join(f"dedup_{n} {kind}" for n, kind in _ADDED))
    schema = T.StructType([*docs.schema.fields, *added.fields])
    return (
        docs.mapInArrow(lambda batches: _with_keys(batches, text, doc_id), schema)
        .repartition("dedup_length", "dedup_key")
        .sortWithinPartitions("dedup_length", "dedup_key", F.desc("dedup_chars"), F.asc_nulls_last(doc_id))
        .mapInArrow(lambda batches: _owners(batches, text), schema)
        .drop("dedup_length", "dedup_chars")
    )


def membership(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, the id that stays, the group's size, and its text's hash.

    Columns doc_id, keep_id, group_size, kept, text_sha256. Rows that share id and text with the row
    that stays are kept alike.
    """
    groups = owners(docs.select(doc_id, text), text, doc_id).select(
        F.col(doc_id).alias("keep_id"), F.col("dedup_copies").alias("group_size"), F.col("dedup_key").alias("k")
    )
    space = WHITE_SPACE.decode()
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), space, "").cast("binary"), 256).alias("text_sha256"),
    )
    return rows.join(groups.withColumn("text_sha256", F.lower(F.hex("k"))), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
