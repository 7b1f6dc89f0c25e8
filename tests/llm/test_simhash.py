"""Links between fingerprints, against a search of all pairs."""

import random

import pytest

from floodmesh.llm import simhash
from floodmesh.operators.regions import components


def _signed(values):
    return [v - (1 << 64) if v >> 63 else v for v in values]


def _fingerprints(seed):
    """Random values and others up to four bits away from earlier ones, many with one half in common."""
    rng = random.Random(seed)
    found = [0, (1 << 64) - 1, 1 << 63, 1, 3, 4, 5]
    for _ in range(250):
        base = rng.choice(found) if rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randrange(5)):
            base ^= 1 << rng.randrange(64)
        found.append(base)
    return sorted(set(_signed(found)))


def _groups(values, distance):
    """Smallest value that each can reach, by comparing all pairs."""
    label = {}
    for start in values:
        if start in label:
            continue
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in label:
                label[x] = start
                todo += [y for y in values if y not in label and bin((x ^ y) & ((1 << 64) - 1)).count("1") <= distance]
    return label


@pytest.mark.parametrize(("distance", "crowded"), [(1, 100), (1, 0), (2, 100), (2, 3), (2, 0), (3, 100), (4, 100), (4, 60)])
def test_links_connect_what_is_near(spark, distance, crowded):
    values = _fingerprints(distance)
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.links(nodes, distance, crowded)
    got = [(r.u, r.v) for r in links.collect()]
    assert all(bin((u ^ v) & ((1 << 64) - 1)).count("1") <= distance for u, v in got)
    found = components(nodes.toDF("node"), spark.createDataFrame(got, "u long, v long"), [])
    assert {r.node: r.label for r in found.collect()} == _groups(values, distance)


def test_other_distances_are_refused(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.links(spark.createDataFrame([(1,)], "fingerprint long"), 5)
