"""Offsets delivered so far, as intervals."""

import random

import numpy as np

from encore.streaming.deliveries import merged, not_within


def test_intervals_hold_what_was_delivered():
    rng = random.Random(2)
    first = last = np.zeros(0, dtype=np.int64)
    seen = set()
    for _ in range(200):
        offsets = np.array(sorted({rng.randrange(300) for _ in range(rng.randrange(1, 9))}))
        fresh = offsets[not_within(offsets, first, last)]
        assert set(fresh.tolist()) == set(offsets.tolist()) - seen
        first, last = merged(first, last, fresh) if len(fresh) else (first, last)
        seen |= set(offsets.tolist())
        assert {o for a, b in zip(first, last, strict=True) for o in range(a, b + 1)} == seen
        # One interval for each run without a gap.
        assert len(first) == sum(o - 1 not in seen for o in seen)
