"""Repair of conversations against a search over all edits, one row after the other."""

import hashlib
import random

import pytest

from encore.llm import conversation_repair as repair

WHITE = " \t\n\x0b\f\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _with_new_turns(best):
    """The cheapest way to each last role, when empty turns may be added: {role: (cost, audit, turns)}."""
    queue = list(best)
    for last in queue:
        cost, audit, turns = best[last]
        for role in FOLLOWS[last].replace("s", ""):
            way = (cost + 5, audit + "I", [*turns, (NAMES[role], "")])
            if role not in best or way[:2] < best[role][:2]:
                best[role] = way
                queue.append(role)
    return best


def _expected(rows):
    """``rows``: (turn, role, text) in order."""
    seen, faults, best = set(), [], _with_new_turns({"": (0, "", [])})
    for _, role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        ways = [(last, (cost + 2, audit + "D", turns)) for last, (cost, audit, turns) in best.items()]
        if fault in ("", "truncated"):
            extra = 5 if fault else 0
            for last, (cost, audit, turns) in best.items():
                for to in FOLLOWS[last]:
                    if role[:1] == to:
                        ways.append((to, (cost + extra, audit + "K", [*turns, (role, text)])))
                    if to in NAMES:
                        ways.append((to, (cost + extra + 1, audit + "R", [*turns, (NAMES[to], text)])))
        best = {}
        for last, way in ways:
            best[last] = min(way, best.get(last, way))
        best = _with_new_turns(best)
    cost, audit, turns = min(best[last] for last in ("", "a") if last in best)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    said = "\n".join(f"{role}:{text}" for role, text in turns)
    counts = (faults.count(f) for f in ("blank", "duplicate", "truncated"))
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256(said.encode()).hexdigest()), turns


@pytest.fixture(scope="module")
def broken():
    """Made-up conversations with all kinds of faults: {conv_id: rows in order}."""
    rng = random.Random(5)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "", "User"]
    found = {}
    for conv_id in range(250):
        rows = []
        for i in range(rng.choice([1, 2, 3, 5, 9, 60])):
            text = rng.choice(["a.", "b", "c!", " ", "", "d?\n", "é" * i, f"{i}.", f"{i}?", f"{i}! "])
            rows.append((rng.choice([i, i, 2 * i, None]), rng.choice(roles), text))
        found[conv_id] = rows + rows[:1] * rng.choice([0, 0, 3])
    found[None] = [(1, "user", "yes."), (1, "user", "yes."), (2, "assistant", "no.")]
    found[-1] = [(i, ["user", "assistant"][i % 2], f"{i}.") for i in range(500)]

    def place(row):
        return row[0] is not None, row[0] or 0, row[1], hashlib.sha256(row[2].encode()).digest()

    return {conv_id: sorted(rows, key=place) for conv_id, rows in found.items()}


@pytest.fixture(scope="module")
def turns(spark, broken):
    rows = [(conv_id, *row, "x") for conv_id, rows in broken.items() for row in rows]
    random.Random(1).shuffle(rows)
    return repair.in_order(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place string"))


@pytest.mark.parametrize("chunk_bits", [repair.CHUNK_BITS, 2, 0])
def test_cheapest_repair(turns, broken, chunk_bits):
    edited = repair.edits(turns, chunk_bits)
    reports = {r[0]: tuple(r)[1:] for r in repair.reports(edited).collect()}
    assert reports == {conv_id: _expected(rows)[0] for conv_id, rows in broken.items()}
    said = {conv_id: [] for conv_id in broken}
    for r in repair.repaired(edited).orderBy("place", "part").collect():
        said[r.conv_id].append((r.role, r.text))
    assert said == {conv_id: _expected(rows)[1] for conv_id, rows in broken.items()}


def test_guessed_costs_are_mended():
    kinds = "uauaUAxsuaaauu" * 5
    guess, after = repair.END, bytes([7, 0, 2, 7])
    full = repair._mended(kinds, None, after, None)
    assert repair._mended(kinds, guess, after, repair._mended(kinds, None, guess, None)) == full


def test_nulls_and_no_rows(spark):
    rows = spark.createDataFrame([(1, None, None, None), (1, 2, "user", "a.")], "conv_id int, turn int, role string, text string")
    (row,) = repair.repair(rows).collect()
    assert row[:8] == (1, 0, 1, 0, 0, 1, 4, "DD")  # cheaper than a new answer to the only question
    assert repair.repair(rows.limit(0)).collect() == []
