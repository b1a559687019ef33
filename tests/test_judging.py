"""Studies of the judgments themselves, against plain Python over small made-up lists."""

from __future__ import annotations

import random

import pytest
from rankeval.operators.stability import representative_topics
from tests import stats_reference as ref

RUN_SCHEMA = "system_name string, query_id string, doc_id string, score double"
QREL_SCHEMA = "query_id string, doc_id string, relevance int"


@pytest.fixture(scope="module")
def lists():
    """Documents of each (system, topic) in rank order, with repeats; one system answers a single topic."""
    draw = random.Random(11)
    keys = [(s, t) for s in ("a", "B", "b", "ç") for t in "123"] + [("late", "2")]
    rows = {key: [(f"d{draw.randrange(30)}", float(draw.randrange(12))) for _ in range(15)] for key in keys}
    return {key: sorted(own, key=lambda r: (-r[1], r[0])) for key, own in rows.items()}


@pytest.fixture(scope="module")
def grades():
    draw = random.Random(12)
    found = {(t, f"d{i}"): draw.choice([-1, 0, 0, 1, 2]) for t in "12" for i in range(30) if draw.random() < 0.6}
    return found | {("3", "d1"): 0}


@pytest.fixture(scope="module")
def runs(spark, lists):
    return spark.createDataFrame([(*key, *row) for key, own in lists.items() for row in own], RUN_SCHEMA)


@pytest.fixture(scope="module")
def qrels(spark, grades):
    return spark.createDataFrame([(*key, g) for key, g in grades.items()], QREL_SCHEMA)


def average_precision(own, topic, grades):
    hits = total = 0
    for i, (doc, _) in enumerate(own, 1):
        if grades.get((topic, doc), 0) > 0:
            hits += 1
            total += hits / i
    relevant = sum(g > 0 for (t, _), g in grades.items() if t == topic)
    return total / relevant if relevant else 0.0


def system_values(lists, score):
    own = {}
    for (system, topic), rows in lists.items():
        own.setdefault(system, []).append(score(rows, topic, system))
    return {s: sum(v) / len(v) for s, v in own.items()}


def places(means):
    return {s: i for i, s in enumerate(sorted(means, key=lambda s: (-round(means[s], 12), s)), 1)}


def bpref(own, topic, grades):
    judged = {d: g > 0 for (t, d), g in grades.items() if t == topic}
    r, n = sum(judged.values()), len(judged) - sum(judged.values())
    above, total = 0, 0.0
    for doc in dict.fromkeys(d for d, _ in own):
        if judged.get(doc):
            total += 1 - min(above, r) / min(r, n) if above else 1
        elif doc in judged:
            above += 1
    return total / r if r else 0.0


def test_representative_topics_match_a_plain_search(spark):
    draw = random.Random(5)
    values = {(s, str(t)): draw.randrange(9) / 8 for s in "abcDEF" for t in range(8) if draw.random() < 0.8}
    names, topics = sorted({s for s, _ in values}), sorted({t for _, t in values})

    def means(among):
        own = {s: [values[s, t] for t in among if (s, t) in values] for s in names}
        return [round(sum(v) / len(v), 12) if v else 0.0 for v in own.values()]

    expected, chosen = [], []
    for step in range(1, 5):
        taus = {}
        for t in topics:
            x, y = means(topics), means([*chosen, t])
            if t not in chosen:
                taus[t] = round(ref.kendall(x, y)[0], 12) if len(set(y)) > 1 else -2
        best = min(taus, key=lambda t: (-taus[t], t))
        chosen.append(best)
        expected.append((step, best, pytest.approx(taus[best])))
    table = spark.createDataFrame([(*key, v) for key, v in values.items()], "system_name string, query_id string, value double")
    assert [tuple(r) for r in representative_topics(table, size=4).orderBy("step").collect()] == expected
    alone = table.filter("system_name = 'a'")
    assert {r.kendall for r in representative_topics(alone).collect()} == {None}
    assert representative_topics(table, size=99).count() == len(topics)
    assert representative_topics(table.limit(0)).isEmpty()
