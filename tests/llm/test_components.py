"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from rankeval.functions.lineage import Scratch
from rankeval.llm import components as C


def searched(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        waiting = [node] if node not in found else []
        while waiting:
            n = waiting.pop()
            if n not in found:
                found[n] = node
                waiting += near[n]
    return found


@pytest.mark.parametrize("chunk", [3, 1 << 20])
@pytest.mark.parametrize("kind", ["long", "string"])
def test_components_match_a_plain_search(spark, monkeypatch, chunk, kind):
    """Chains, stars, loops, repeated edges and NULL ends, also when each task holds few edges."""
    monkeypatch.setattr(C, "CHUNK_EDGES", chunk)
    draw = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)]
    edges += [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(60)] + [(7, 7), (400, 400), (100, 101)]
    if kind == "string":
        edges = [(f"n{a}", f"n{b}") for a, b in edges]
    edges += [(None, edges[0][0]), (edges[0][0], None)]
    draw.shuffle(edges)
    with Scratch(spark) as scratch:
        rows = C.connected_components(scratch, spark.createDataFrame(edges, f"x {kind}, y {kind}").repartition(5)).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == searched(edges)


def test_no_edges(spark):
    with Scratch(spark) as scratch:
        assert C.connected_components(scratch, spark.createDataFrame([], "x long, y long")).collect() == []
