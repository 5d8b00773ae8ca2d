"""Bursts and cores against plain Python. All mail is made up for the tests."""

import datetime as dt
import math
import random

import pytest

from mailyard.operators import bursts


def cheapest(times: list[int]) -> list[tuple]:
    """Bursts by dynamic programming over all labellings: ``start, end, strength``."""
    gaps = [b - a for a, b in zip(times, times[1:])]
    n, rate = len(gaps), len(gaps) / (times[-1] - times[0])
    normal, burst = (0.0, []), (math.inf, [])
    for x in gaps:
        leave = min(normal, burst, key=lambda s: s[0])
        enter = min((normal[0] + math.log(n), normal[1]), burst, key=lambda s: s[0])
        normal, burst = (leave[0] + rate * x - math.log(rate), [*leave[1], 0]), (enter[0] + 2 * rate * x - math.log(2 * rate), [*enter[1], 1])
    labels, found = min(normal, burst, key=lambda s: s[0])[1], []
    for i, label in enumerate(labels):
        if label and i and labels[i - 1]:
            found[-1][1:] = times[i + 1], found[-1][2] + math.log(2) - rate * gaps[i]
        elif label:
            found.append([times[i], times[i + 1], math.log(2) - rate * gaps[i]])
    return found


@pytest.mark.parametrize("seed", range(2))
def test_bursts_equal_the_cheapest_labels(spark, seed):
    chance, start = random.Random(seed), dt.datetime(2001, 1, 20)
    rows, expected = [("one@x", start), ("two@x", start), (None, start), ("", start), ("two@x", start + dt.timedelta(days=9)), ("none@x", None)], []
    for i in range(12):
        times, at = [], 0
        for _ in range(chance.randrange(5, 12)):
            rate = chance.choice([86400 * 9, 86400, 600])
            for _ in range(chance.randrange(1, 15)):
                at += 1 + int(chance.expovariate(1 / rate))
                times += [at] * chance.choice([1, 1, 3])
        rows += [(f" s{i}@x", start + dt.timedelta(seconds=t)) for t in times]
        for first, last, strength in cheapest(sorted(set(times))):
            ends = [start + dt.timedelta(seconds=t) for t in (first, last)]
            expected.append((f"s{i}@x", *ends, sum(first <= t <= last for t in times), strength))
    chance.shuffle(rows)
    found = sorted(map(tuple, bursts.sender_bursts(spark.createDataFrame(rows, "sender string, date timestamp_ntz")).collect()))
    assert [r[:4] for r in found] == [r[:4] for r in sorted(expected)] and len(found) > 5
    assert [r[4] for r in found] == pytest.approx([r[4] for r in sorted(expected)])
