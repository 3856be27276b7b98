"""Least-cost repair of broken conversations by a parallel Viterbi pass over chunks of turns.

A sound conversation is empty, or has an optional system turn and then user and assistant turns in alternation.
Rows are kept, given another role, deleted, or joined by new empty turns, at the least total cost. Which edits are
cheapest depends on the turns that follow, so costs run backwards through a conversation: for each role that may have
come before, a vector holds what the rest will cost.

Long conversations are cut into chunks, and all chunks run at once. A chunk that does not know the vector after it yet
starts from a guess. A fix-up pass then hands each chunk the vector of its successor, and reruns it only until its
vectors differ from the earlier ones by constants, as all before stays the same then. That happens after a few turns, so
one pass is usually enough. The edits are then traced forwards along the stitched costs, chunk by chunk in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.store import landed
from encore.llm.words import slices

WHITE = " \t\n\x0b\f\r"
#: Turns per chunk, as a power of two.
CHUNK_BITS = 12
#: What has been written so far ends with: nothing yet, a system, a user, an assistant turn.
STATES = ".sua"
#: The state that a new turn, or one with a new role, leads to from each state.
NEXT = (2, 2, 3, 2)
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What is left to pay from each state after the last row.
END = bytes([0, 2 * INSERT, INSERT, 0])
ROLES = {"u": "user", "a": "assistant"}
STEP = T.StructType([T.StructField("edits", T.StringType()), T.StructField("roles", T.StringType())])
REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired_sha256 string"
)


@lru_cache(maxsize=None)
def _step(kind: str, after: bytes) -> tuple[bytes, tuple[tuple[str, str, int], ...]]:
    """Costs before a row, less their minimum, and the edits to take from each state: (edits, new roles, next state).

    ``kind`` is the initial of the row's role, in upper case for a truncated text. Of edits with equal cost the
    first by letter is taken. There are few kinds and vectors, so nearly every call is a look-up."""
    extra = TRUNCATED if kind.isupper() else 0
    ways = []
    for state in range(4):
        options = [(DELETE + after[state], "D", "-", state), (RENAME + extra + after[NEXT[state]], "R", STATES[NEXT[state]], NEXT[state])]
        kept = STATES.find(kind.lower())
        if kept == NEXT[state] or (state == 0 and kept == 1):
            options.append((extra + after[kept], "K", "-", kept))
        ways.append(min(options))
    for _ in range(3):  # new turns before the row, one after the other
        for state in range(4):
            cost, edits, roles, to = ways[NEXT[state]]
            ways[state] = min(ways[state], (INSERT + cost, "I" + edits, STATES[NEXT[state]] + roles, to))
    least = min(ways)[0]
    return bytes(way[0] - least for way in ways), tuple(way[1:] for way in ways)


def _mended(kinds: str, guess: bytes | None, after: bytes, before: bytes | None) -> bytes:
    """Costs before a chunk, given those after it. ``before`` is what an earlier ``guess`` led to."""
    for kind in reversed(kinds):
        if after == guess:
            return before
        after = _step(kind, after)[0]
        guess = guess and _step(kind, guess)[0]
    return after


def _traced(kinds: str, after: bytes, state: int) -> tuple[list[tuple[str, str]], int]:
    """Edits and new roles for each row of a chunk entered in ``state``, and the state that it ends in."""
    moves = []
    for kind in reversed(kinds):
        after, ways = _step(kind, after)
        moves.append(ways)
    steps = []
    for ways in reversed(moves):
        edits, roles, state = ways[state]
        steps.append((edits, roles))
    return steps, state


@F.arrow_udf(T.BinaryType())
def _costs_before(kinds: pa.Array, guess: pa.Array, after: pa.Array, before: pa.Array) -> pa.Array:
    columns = (column.to_pylist() for column in (kinds, guess, after, before))
    return pa.array([_mended(*row) for row in zip(*columns, strict=True)], pa.binary())


@F.arrow_udf(T.IntegerType())
def _state_after(kinds: pa.Array, after: pa.Array, state: pa.Array) -> pa.Array:
    columns = (column.to_pylist() for column in (kinds, after, state))
    return pa.array([_traced(*row)[1] for row in zip(*columns, strict=True)], pa.int32())


@F.arrow_udf(T.ArrayType(STEP))
def _edits(kinds: pa.Array, after: pa.Array, state: pa.Array, last: pa.Array) -> pa.Array:
    """The edits for each row, and, for the last chunk, the turns to add at the end."""
    found = []
    for *chunk, is_last in zip(*(column.to_pylist() for column in (kinds, after, state, last)), strict=True):
        steps, at = _traced(*chunk)
        added = ""
        while is_last and END[at]:
            at = NEXT[at]
            added += STATES[at]
        found.append([{"edits": e, "roles": r} for e, r in [*steps, ("I" * len(added), added)]])
    return pa.array(found, pa.list_(pa.struct([("edits", pa.string()), ("roles", pa.string())])))


def _settled(chunks: DataFrame, given: str, wanted: Column, rerun: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Rerun chunks until each was ``given`` what its neighbour now says (``wanted``)."""
    while True:
        asked = chunks.withColumn("wanted", wanted)
        if asked.where(F.col("wanted") != F.col(given)).isEmpty():
            return chunks
        chunks = landed(asked.withColumns(rerun(F.col("wanted")) | {given: F.col("wanted")}).drop("wanted"), "chunks")


def in_order(rows: DataFrame) -> DataFrame:
    """``rows`` (conv_id, turn, role, text) by conversation and turn, numbered by ``place``.

    Equal rows become one with their number, ``copies``. Only the first row of a conversation with a role and text
    still has its text; ``blank`` tells whether the text has nothing but white space. Rows of one turn are ordered
    by role. No step needs a whole conversation in one task."""
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    key = ["conv_id", "turn", "role", "digest"]
    counted = rows.groupBy(*key, (F.trim("text", F.lit(WHITE)) == "").alias("blank")).agg(F.count(F.lit(1)).alias("n"))
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("at"), F.first("text").alias("text"))
    both = counted.select(*key, "blank", "n", F.lit(None).cast("string").alias("text")).unionByName(
        first.select("conv_id", "at.turn", "role", "digest", F.lit(False).alias("blank"), F.lit(0).alias("n"), "text")
    )
    merged = both.groupBy(*key).agg(F.max("blank").alias("blank"), F.sum("n").alias("copies"), F.max("text").alias("text"))
    ordered = merged.repartitionByRange(*key).sortWithinPartitions(*key)
    return landed(ordered.withColumn("place", F.monotonically_increasing_id()).drop("digest"), "turns")


def edits(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """The cheapest edits for the rows of :func:`in_order`, as ``turns`` with ``edits`` and ``roles``.

    ``edits`` holds I for each new turn before the row and then K (keep), R (new role) or D (delete); ``roles`` has the
    initials of new roles at the same places. It is null for rows that must go: blank ones, and those that repeat a
    role and text. New turns at the end of a conversation have a row of their own, with no copies.
    """
    end = F.rtrim("text", F.lit(WHITE))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    is_cut = F.coalesce(~F.right(end, F.lit(1)).isin(".", "!", "?"), F.lit(False))
    turns = turns.withColumn("truncated", is_cut & ~F.col("blank"))
    row = F.struct("place", F.when(F.col("truncated"), F.upper(initial)).otherwise(initial).alias("kind"))
    alone = (
        turns.where("text is not null and not blank")
        .groupBy("conv_id", F.shiftright("place", chunk_bits).alias("chunk"))
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
    )
    order = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = alone.select(
        "conv_id",
        "chunk",
        "rows.place",
        F.array_join("rows.kind", "").alias("kinds"),
        F.lead("chunk").over(order).isNull().alias("last"),
        F.lag("chunk").over(order).isNull().alias("first"),
        F.lit(END).alias("after"),
    )
    nothing = F.lit(None).cast("binary")
    chunks = landed(chunks.withColumn("before", _costs_before("kinds", nothing, "after", nothing)), "chunks")
    following = F.when(F.col("last"), F.lit(END)).otherwise(F.lead("before").over(order))
    chunks = _settled(chunks, "after", following, lambda new: {"before": _costs_before("kinds", "after", new, "before")})

    # Chunks but the first are first traced as if an assistant turn went before.
    chunks = chunks.withColumn("state", F.when(F.col("first"), 0).otherwise(3))
    chunks = landed(chunks.withColumn("leaves", _state_after("kinds", "after", "state")), "chunks")
    before = F.when(F.col("first"), 0).otherwise(F.lag("leaves").over(order))
    chunks = _settled(chunks, "state", before, lambda new: {"leaves": _state_after("kinds", "after", new)})

    steps = chunks.select(
        "conv_id", F.explode(F.arrays_zip("place", _edits("kinds", "after", "state", "last").alias("step"))).alias("row")
    ).select("conv_id", F.col("row.place").alias("at"), "row.step.edits", "row.step.roles")
    at_end = steps.where("at is null and edits != ''").select(
        "conv_id", F.lit(2**63 - 1).alias("place"), F.lit(0).cast("bigint").alias("copies"), "edits", "roles"
    )
    placed = turns.join(steps.where("at is not null").drop("conv_id"), F.col("place") == F.col("at"), "left").drop("at")
    return placed.unionByName(at_end, allowMissingColumns=True)


def repaired(edited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, from :func:`edits`: conv_id, place, part, role, text.

    ``place`` and ``part`` give their order. New turns have an empty text."""
    edit, role = F.substring("edits", F.col("part") + 1, F.lit(1)), F.substring("roles", F.col("part") + 1, F.lit(1))
    named = F.when(role == "u", ROLES["u"]).when(role == "a", ROLES["a"]).otherwise(F.col("role"))
    return (
        edited.where("edits is not null")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.length("edits") - 1)))
        .where(edit != "D")
        .select("conv_id", "place", "part", named.alias("role"), F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))
    )


class _Report:
    """Faults and repair of one conversation, from its rows in order."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.initial = None
        self.audit: list[str] = []
        self.hash, self.gap = hashlib.sha256(), ""

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{self.gap}{role}:{text}".encode())
        self.gap = "\n"

    def add(self, turn, role, text, blank, copies, truncated, edits, roles) -> None:
        if copies:
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.illegal += copies - 1
            self.initial = role[:1]
            if blank:
                self.blank += copies
            else:
                self.duplicate += copies - (text is not None)
                self.truncated += truncated
        for edit, new in zip(edits or "", roles or "", strict=True):
            self.cost += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit]
            if edit != "D":
                self._write(ROLES.get(new, role), "" if edit == "I" else text)
            if edit in "KR" and truncated:
                self.cost += TRUNCATED
        gone = copies - bool(edits) if copies else 0
        self.cost += DELETE * gone
        self.audit.append((edits or "") + "D" * gone)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        faults = gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost
        return *faults, "".join(self.audit), self.hash.hexdigest()


def _list_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; its rows follow each other, maybe over several batches."""
    names = [field.split()[0] for field in REPORT.split(", ")]
    types = [*[pa.int64()] * 6, pa.string(), pa.string()]
    current, report, id_type = None, None, None
    for whole in batches:
        id_type = whole.schema.field(0).type
        done = []
        for part in slices(whole):
            for conv_id, *row in zip(*(column.to_pylist() for column in part.columns), strict=True):
                if report is None or conv_id != current:
                    if report is not None:
                        done.append((current, *report.row()))
                    current, report = conv_id, _Report()
                report.add(*row)
        if done:
            columns = zip(zip(*done, strict=True), [id_type, *types], strict=True)
            yield pa.record_batch([pa.array(c, t) for c, t in columns], names=["conv_id", *names])
    if report is not None:
        columns = zip((current, *report.row()), [id_type, *types], strict=True)
        yield pa.record_batch([pa.array([value], t) for value, t in columns], names=["conv_id", *names])


def reports(edited: DataFrame) -> DataFrame:
    """Faults of each conversation and its repair, from :func:`edits`.

    Counts blank, duplicate and truncated rows (the first that holds for a row), missing turn numbers (gaps) and
    neighbours whose roles can't follow each other (illegal); then the cost of the repair, its edits in order (audit)
    and the SHA-256 of the repaired turns as ``role:text`` lines. Such a hash needs its text in order, so a task
    reads a conversation row by row, and holds none of it.
    """
    fields = [edited.schema["conv_id"], *T.StructType.fromDDL(REPORT).fields]
    columns = ["conv_id", "turn", "role", "text", "blank", "copies", "truncated", "edits", "roles"]
    ordered = edited.repartition("conv_id").sortWithinPartitions("conv_id", "place").select(*columns)
    return ordered.mapInArrow(_list_reports, T.StructType(fields))


def repair(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``rows`` (conv_id, turn, role, text), as :func:`reports`.

    A null role or text is empty. A null turn comes first and leaves no gap; a null conv_id is a conversation. Rows of
    one turn go by role. Other columns are not read."""
    return reports(edits(in_order(rows)))
