"""Plain-Python versions of the token and topic jobs, for small tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

WINDOW_US = 5_000_000


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def jvm_split(text: str, sep: str = ",") -> list[str]:
    """``String.split`` on the JVM: trailing empty parts dropped, an empty text is one part."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def micros(ts) -> int:
    import datetime

    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=datetime.timezone.utc)
    delta = ts - epoch
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def window_starts(ts, sliding: bool = False) -> list[int]:
    start = (micros(ts) // WINDOW_US) * WINDOW_US
    return [start, start - WINDOW_US] if sliding else [start]


def decode(payload: bytes | None) -> str | None:
    return None if payload is None else payload.decode("utf-8", errors="replace")


def valid(payload: bytes | None) -> bool | None:
    if payload is None:
        return None
    try:
        payload.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def distinct_records(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def window_counts(items, sliding: bool = False) -> Counter:
    """``items``: (group, ts, text); returns Counter over (group, window_start_us, word)."""
    out = Counter()
    for group, ts, text in items:
        if text is None:
            continue
        for start in window_starts(ts, sliding):
            for word in jvm_split(text):
                out[(group, start, word)] += 1
    return out


def top_k(counts: Counter, k: int) -> dict:
    """Per (group, window): the k best words as (place, word, n)."""
    per = defaultdict(list)
    for (group, start, word), n in counts.items():
        per[(group, start)].append((-n, word))
    out = {}
    for key, items in per.items():
        items.sort()
        out[key] = [(i + 1, w, -negn) for i, (negn, w) in enumerate(items[:k])]
    return out
