"""Embedding links against all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from rankeval.llm.embedding_links import embedding_links, found_share


def test_links_match_all_pairs(spark):
    """Random vectors with tight groups, one larger than a block, copies and odd rows; all made up."""
    random = np.random.default_rng(2)
    base = random.normal(size=(900, 16))
    for size, start in ((600, 0), (30, 600), (2, 700), (2, 702)):
        base[start : start + size] = base[start] + 0.05 * random.normal(size=(size, 16))
    base[720:760] = base[705]
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0, None]), (905, [1.0, 2.0]), (906, [2.0, 4.0])]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
             embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    label = np.arange(900)
    for _ in range(900):
        lower = np.where(linked, label, 900).min(1)
        if (lower == label).all():
            break
        label = lower
    expected = {i: (int(linked[i].sum()) - 1, int(label[i]), int(label[i]) == i) for i in range(900)}
    expected |= {i: (0, i, True) for i in range(900, 905)} | {905: (1, 905, True), 906: (1, 905, False)}
    assert found == expected
    assert embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_copies_link_beside_near_vectors(spark):
    """Made-up vectors: two equal ones and a third near them."""
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.1]), (4, [0.0, 1.0]), (5, [0.0, 1.0])]
    found = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 4), 5: (1, 4)}


def test_few_isolated_pairs_are_found(spark):
    """Random made-up vectors among which only a few pairs link, each just above the threshold."""
    random = np.random.default_rng(6)
    base = random.normal(size=(6000, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    for i in range(0, 120, 2):
        side = random.normal(size=32)
        side -= side @ base[i] * base[i]
        base[i + 1] = 0.905 * base[i] + (1 - 0.905**2) ** 0.5 * side / np.linalg.norm(side)
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)], "vec_id long, embedding array<double>")
    linked = {r.vec_id for r in embedding_links(docs).collect() if r.n_links}
    assert linked == set(range(120))


def test_audit_counts_lost_links_of_small_groups():
    """One large group found whole does not hide pairs that were lost."""
    truth = pd.DataFrame({"vec_id": [1, 2, 3, 4], "true_links": [9000, 9000, 1, 1]})
    found = pd.DataFrame({"vec_id": [1, 2], "others": [9000, 9000]})
    assert found_share(truth, found) == 0.5
