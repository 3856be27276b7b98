"""Conversations from reply trees.

Every message names the one it answers. Iterative self-joins follow these links up to the root, doubling
the distance each time, and give each leaf the score of its whole branch. The best branches of a tree are
then unfolded through the same links, from the longest to the shortest, and each is written as one
conversation with a mask over the assistant's texts.

Turns are marked ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``. Control strings inside
texts are escaped: a backslash goes between ``<`` and ``|``, and one more where there are some already.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.store import landed

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
TURNS_TYPE = "struct<turns: array<struct<role: string, text: string>>, learned: array<string>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and where in it the texts to learn begin and end, in code points."""
    out, at, mask = [], 0, []
    for role, text in turns:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            mask.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), mask


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` was given."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, text = turn.removesuffix(END).split("\n", 1)
        turns.append((_unescape_role(role), unescape(text)))
    return turns


def _write(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per branch; messages come sorted by branch and depth."""
    branch, turns = None, []

    def row() -> pa.RecordBatch:
        text, mask = format_turns(turns)
        spans = [{"start": a, "stop": b} for a, b in mask]
        return pa.RecordBatch.from_pylist([{"branch": branch, "formatted": text, "loss": spans}], schema=schema)

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("branch", "role", "text"))
        for at, role, text in zip(*columns, strict=True):
            if turns and at != branch:
                yield row()
                turns = []
            branch = at
            turns.append((role or "", text or ""))
    if turns:
        yield row()


def conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each tree, each formatted as one conversation.

    ``messages`` has tree, node (unique in its tree), parent (null for a root), role, text and score.
    Returns tree, leaf, score (the sum along the path), place (from 1), formatted, and loss (start and
    stop of each assistant text in ``formatted``, in code points). Ties go to the smaller leaf. A message
    whose parent is missing is a root; one whose parents form a circle is on no path and is left out.
    Null roles and texts count as empty, scores that are null or not finite as 0, and a null tree is a tree like others.
    """
    nodes = landed(
        messages.select(
            F.struct("tree", "node").alias("at"),
            F.when(F.col("parent").isNotNull(), F.struct("tree", F.col("parent").alias("node"))).alias("parent"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
            F.when(F.abs("score") < float("inf"), F.col("score").cast("double")).otherwise(0.0).alias("score"),
        ),
        "messages",
    )
    known = nodes.select(F.col("at").alias("up"))
    step = landed(
        nodes.select("at", "parent", "score").join(known, F.col("parent") == F.col("up"), "left").drop("parent"),
        "branches",
    )
    # Messages that have reached their root rest in ``ended``, so a long branch costs later steps its own length.
    ended, steps = step.where("up is null"), [step.where("up is not null")]
    most = nodes.groupBy("at.tree").count().agg(F.max("count")).first()[0] or 0
    while 2 ** (len(steps) - 1) < most and not steps[-1].isEmpty():
        above = steps[-1].unionByName(ended).select(
            F.col("at").alias("a"), F.col("up").alias("next"), F.col("score").alias("more")
        )
        step = landed(
            steps[-1]
            .join(above, F.col("up") == F.col("a"))
            .select("at", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score")),
            "branches",
        )
        ended = ended.unionByName(step.where("up is null"))
        steps.append(step.where("up is not null"))
    parents = steps[0].select(F.col("up").alias("p")).distinct()
    best = Window.partitionBy("at.tree").orderBy(F.desc("score"), "at.node")
    chosen = (
        ended.join(parents, F.col("at") == F.col("p"), "left_anti")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= branches)
        .select(F.struct(F.col("at.tree").alias("tree"), F.col("at.node").alias("leaf"), "score", "place").alias("branch"), "at")
    )
    path = chosen.withColumn("below", F.lit(0).cast("bigint"))
    for k in range(len(steps) - 1, -1, -1):
        jumps = steps[k].select(F.col("at").alias("a"), "up")
        higher = path.join(jumps, F.col("at") == F.col("a")).select(
            "branch", F.col("up").alias("at"), (F.col("below") + 2**k).alias("below")
        )
        path = landed(path.unionByName(higher), "branches")
    texts = nodes.select(F.col("at").alias("a"), "role", "text")
    out = T.StructType(
        [path.schema["branch"], *T.StructType.fromDDL("formatted string, loss array<struct<start: bigint, stop: bigint>>")]
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(out)
    return (
        path.join(texts, F.col("at") == F.col("a"))
        .select("branch", "below", "role", "text")
        .repartition("branch")
        .sortWithinPartitions("branch", F.desc("below"))
        .mapInArrow(lambda batches: _write(batches, arrow), out)
        .select("branch.tree", "branch.leaf", "branch.score", "branch.place", "formatted", "loss")
    )


def read_back(formatted: str | Column = "formatted", loss: str | Column = "loss") -> Column:
    """A struct of the ``turns`` of a formatted conversation and the texts under its mask, ``learned``."""

    def run(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for text, mask in zip(texts.to_pylist(), masks.to_pylist(), strict=True):
            turns = [{"role": role, "text": said} for role, said in parse_turns(text)]
            rows.append({"turns": turns, "learned": [unescape(text[m["start"] : m["stop"]]) for m in mask]})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(rows, pa.struct([("turns", pa.list_(turn)), ("learned", pa.list_(pa.string()))]))

    return F.arrow_udf(run, TURNS_TYPE)(formatted, loss)
