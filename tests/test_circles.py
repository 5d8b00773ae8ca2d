"""Betweenness, recipient groups and topics. All mail is made up for the tests."""

import itertools
import random
from collections import Counter, deque

import pytest

from mailyard.operators import groups
from made_up_mail import in_order, messages, received, rows_of, table


def exact_betweenness(links: set[tuple[str, str]]) -> dict[str, float]:
    """By listing every shortest path between any two addresses."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    through, n = Counter(), len(near)
    for a, b in itertools.combinations(sorted(near), 2):
        paths, queue = [], deque([(a,)])
        while queue:
            path = queue.popleft()
            if paths and len(path) >= len(paths[0]):
                break
            for following in near[path[-1]] - set(path):
                (paths if following == b else queue).append((*path, following))
        for path in paths:
            for middle in path[1:-1]:
                through[middle] += 1 / len(paths)
    return {v: (len(near[v]), through[v] * 2 / ((n - 1) * (n - 2)) if n > 2 else 0.0) for v in near}


def graph(seed: int, people: int, links: int) -> set[tuple[str, str]]:
    chance = random.Random(seed)
    pairs = {(f"p{a}", f"p{b}") for a, b in (chance.sample(range(people), 2) for _ in range(links))}
    return pairs | {("x", "y"), ("y", "z")}  # a circle of its own


def edges(spark, links):
    odd = [(None, "a", "n1"), ("", "a", "n2"), ("q", "q", "n3")]
    rows = [(a, b, f"m{i}") for i, (a, b) in enumerate(sorted(links) * 2)]
    return spark.createDataFrame(rows + odd, "sender string, recipient string, source_folder string")


def every_group(lists: list[frozenset]) -> list[tuple]:
    """All groups, from the common people of any lists."""
    common = set(lists)
    while True:
        wider = common | {a & b for a in common for b in lists}
        if wider == common:
            break
        common = wider
    held = {g: sum(g <= people for people in lists) for g in common if len(g) >= 3}
    found = [(",".join(sorted(g)), len(g), n) for g, n in held.items() if n >= 2]
    return sorted(found, key=lambda row: (-row[2], -row[1], row[0]))


@pytest.mark.parametrize("k", [5, 1000])
def test_recipient_groups_equal_enumeration(spark, k):
    chance = random.Random(k)
    rows = messages(9, 120)
    for i, row in enumerate(rows):
        size = 30 if i < 3 else chance.choice([0, 1, 2, 3, 4, 5, 6])
        people = [f"p{int(chance.paretovariate(0.8)) % 12 if i >= 3 else j}" for j in range(size)]
        row["recipients"], row["copied_recipients"], row["blind_copied_recipients"] = ", ".join(people[::2]), ",".join(people), None
    expected = every_group([frozenset(address for _, address in received(row)) for row in rows])
    assert len(expected) > 20
    assert rows_of(groups.recipient_groups(table(spark, rows), k)) == in_order(expected[:k])


def test_no_recipient_groups(spark):
    assert groups.recipient_groups(table(spark, [])).count() == 0


SUBJECTS = {
    "gas": "pipeline gas storage price contract delivery volume meter".split(),
    "law": "court judge filing appeal counsel hearing motion witness".split(),
    "sport": "football ticket stadium coach playoff season team score".split(),
}
