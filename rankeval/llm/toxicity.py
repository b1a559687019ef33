"""Toxicity scores from a small convolutional text classifier.

Each word is the sum of two hashed embedding rows, one for the whole word and
one for its first letters, so that inflected forms share a row.  Filters one, two and three words wide slide
over the whole text, each filter keeps its strongest response (max pooling),
and a logistic layer turns the responses into a score between 0 and 1.  The
network is trained in numpy on a bounded sample of labelled texts; Spark
scores every text in Arrow batches with the fixed weights.  A threshold
per language is calibrated on all labelled texts that training did not see.

NULL and empty texts have no words, so they get the score of a text in which
no filter responds.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankeval.functions.lineage import checkpointed
from rankeval.llm.text import LETTERS, add_columns, word_hashes

# Labelled texts used for fitting; the bound keeps training within one task.
SAMPLE_ROWS = 8000
BUCKETS = 1 << 15
DIM = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
# Gradient steps, at any number of labelled texts.
STEPS = 1500
BATCH = 32
RATE = 0.08
# Share of the sample held back to calibrate thresholds, besides all labelled texts outside it.
CALIBRATION_SHARE = 0.25
# Thresholds lie between bins of the score.
SCORE_BINS = 1000
# Texts for which the labels of all languages count in each language's threshold.
SHARED_ROWS = 20
# Word positions scored at once; bounds memory on very long texts.
BLOCK = 1 << 14
# Bytes of a word's beginning that have an embedding of their own.
STEM = 4
# Row 0 of the embeddings stays zero: it separates texts.
PAD = max(WIDTHS) - 1


@dataclass
class ToxicityModel:
    """Weights and thresholds.  ``thresholds[None]`` serves languages without labelled texts."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    filter_bias: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: 0.5})


def word_rows(text: str | bytes | None) -> np.ndarray:
    """Two embedding rows (1 and up) for each word of one whole text."""
    data = text.encode() if isinstance(text, str) else text or b""
    both = np.stack(word_hashes(data, LETTERS, STEM), 1)
    return (both % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def _joined(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each followed by padding, and where each text starts."""
    pad = np.zeros((PAD + 1, 2), np.int64)
    starts = np.cumsum([0] + [len(r) + len(pad) for r in rows])[:-1]
    return np.concatenate([x for r in rows for x in (r, pad)] + [pad]), starts


def score_texts(model: ToxicityModel, rows: list[np.ndarray]) -> np.ndarray:
    """One score per text, computed over blocks of word positions."""
    if not rows:
        return np.zeros(0)
    flat, starts = _joined(rows)
    total = len(flat) - PAD - 1
    # Windows that start in the last rows of a text's padding reach into the next text.
    crossing = (np.append(starts[1:], total)[:, None] - np.arange(PAD, 0, -1)).ravel()
    pooled = np.zeros((len(rows), len(WIDTHS) * FILTERS), np.float32)
    for begin in range(0, total, BLOCK):
        end = min(begin + BLOCK, total)
        first = int(np.searchsorted(starts, begin, "right")) - 1
        last = int(np.searchsorted(starts, end, "left"))
        cuts = np.maximum(starts[first:last], begin) - begin
        near = flat[begin : end + PAD]
        vectors = model.embeddings[near[:, 0]] + model.embeddings[near[:, 1]]
        size = end - begin
        across = crossing[np.searchsorted(crossing, begin) : np.searchsorted(crossing, end)] - begin
        for i, w in enumerate(WIDTHS):
            response = vectors[:size] @ model.filters[w][0] + model.filter_bias[w]
            for k in range(1, w):
                response += vectors[k : size + k] @ model.filters[w][k]
            response[across] = 0
            part = pooled[first:last, i * FILTERS : (i + 1) * FILTERS]
            np.maximum(part, np.maximum.reduceat(response, cuts, axis=0), out=part)
    return 1 / (1 + np.exp(-(pooled.astype(np.float64) @ model.weights + model.bias)))


def train(rows: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit the network with Adagrad; max pooling sends each gradient to one window."""
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.3, (BUCKETS, DIM)).astype(np.float32)
    embeddings[0] = 0
    kernels = {w: random.normal(0, (2 / (w * DIM)) ** 0.5, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS}
    offsets = {w: np.zeros(FILTERS, np.float32) for w in WIDTHS}
    rate = min(max(float(np.mean(labels)) if len(labels) else 0.5, 1e-3), 1 - 1e-3)
    model = ToxicityModel(embeddings, kernels, offsets,
                          random.normal(0, 0.1, len(WIDTHS) * FILTERS), float(np.log(rate / (1 - rate))))
    seen = {"e": np.full(embeddings.shape, 1e-3, np.float32), "o": np.full(len(model.weights), 1e-3), "b": 1e-3}
    seen |= {w: np.full(kernels[w].shape, 1e-3, np.float32) for w in WIDTHS}
    seen |= {-w: np.full(FILTERS, 1e-3, np.float32) for w in WIDTHS}
    for _ in range(-(-STEPS * BATCH // len(rows)) if rows else 0):
        order = random.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            flat, starts = _joined([rows[i] for i in chosen])
            ends = np.append(starts[1:], len(flat) - PAD - 1)
            vectors = embeddings[flat].sum(1)
            pooled, where = [], []
            for w in WIDTHS:
                size = len(flat) - PAD
                response = offsets[w] + sum(vectors[k : size + k] @ kernels[w][k] for k in range(w))
                best = np.stack([s + response[s : e - PAD].argmax(0) for s, e in zip(starts, ends)])
                where.append(best)
                pooled.append(np.maximum(response[best, np.arange(FILTERS)], 0))
            features = np.concatenate(pooled, 1).astype(np.float64)
            score = 1 / (1 + np.exp(-(features @ model.weights + model.bias)))
            error = (score - labels[chosen]) / len(chosen)
            back = (error[:, None] * model.weights * (features > 0)).astype(np.float32)
            touched, pushes = [], []
            for i, w in enumerate(WIDTHS):
                push = back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(w):
                    step = np.einsum("bf,bfd->df", push, vectors[where[i] + k])
                    touched += [flat[where[i] + k, row].ravel() for row in (0, 1)]
                    pushes += [(push[:, :, None] * kernels[w][k].T).reshape(-1, DIM)] * 2
                    seen[w][k] += step**2
                    kernels[w][k] -= RATE * step / np.sqrt(seen[w][k])
                step = push.sum(0)
                seen[-w] += step**2
                offsets[w] -= RATE * step / np.sqrt(seen[-w])
            words, slots = np.unique(np.concatenate(touched), return_inverse=True)
            step = np.zeros((len(words), DIM), np.float32)
            np.add.at(step, slots.ravel(), np.concatenate(pushes))
            step[words == 0] = 0
            seen["e"][words] += step**2
            embeddings[words] -= RATE * step / np.sqrt(seen["e"][words])
            step = features.T @ error
            seen["o"] += step**2
            model.weights -= RATE * step / np.sqrt(seen["o"])
            seen["b"] += error.sum() ** 2
            model.bias -= RATE * error.sum() / np.sqrt(seen["b"])
    return model


def language_thresholds(counts: list[tuple[str | None, int, int, int]]) -> dict[str | None, float]:
    """The cut that errs least for each language, from ``(lang, bin, label, rows)``; the one nearest 0.5 wins ties.

    The error rate over all languages counts as ``SHARED_ROWS`` further texts.  It decides
    where a language has few labels and fades where it has many.
    """
    tables: dict[str | None, np.ndarray] = {None: np.zeros((2, SCORE_BINS))}
    for lang, place, label, rows in counts:
        tables[None][label, place] += rows
        if lang is not None:
            tables.setdefault(lang, np.zeros((2, SCORE_BINS)))[label, place] += rows
    cuts = np.arange(SCORE_BINS + 1) / SCORE_BINS

    def errors(table: np.ndarray) -> np.ndarray:
        missed = np.concatenate([[0], np.cumsum(table[1])])
        return missed + np.concatenate([np.cumsum(table[0][::-1])[::-1], [0]])

    overall = errors(tables[None])
    shared = SHARED_ROWS * overall / max(tables[None].sum(), 1)
    best = {}
    for lang, table in tables.items():
        total = overall if lang is None else errors(table) + shared
        best[lang] = float(cuts[np.lexsort((np.abs(cuts - 0.5), total.round(9)))[0]])
    return best


def _fit_task(sample: pd.DataFrame) -> pd.DataFrame:
    sample = sample.sort_values("draw", kind="stable")
    sample = sample[int(len(sample) * CALIBRATION_SHARE) :]
    model = train([word_rows(t) for t in sample["text"]], sample["label"].to_numpy(np.float64))
    return pd.DataFrame({"model": [pickle.dumps(model)], "first": [sample["draw"].iloc[0]], "last": [sample["draw"].iloc[-1]]})


def _scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, computed from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, ["text"], "score double", lambda texts: [score_texts(shared.value, [word_rows(t) for t in texts])])


def _with_thresholds(scored: DataFrame, model: ToxicityModel) -> DataFrame:
    """``scored`` with its language's ``threshold`` and ``toxic`` (score at or above it)."""
    own = {k: v for k, v in model.thresholds.items() if k is not None}
    known = F.create_map(*[F.lit(x) for item in own.items() for x in item]) if own else F.lit(None).cast("map<string,double>")
    cut = F.coalesce(F.try_element_at(known, F.col("lang")), F.lit(model.thresholds[None]))
    return scored.withColumn("threshold", cut).withColumn("toxic", F.col("score") >= F.col("threshold"))


def classify(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[DataFrame, ToxicityModel]:
    """``doc_id, lang, score, threshold, toxic`` for every row of ``docs``, and the model behind them.

    ``docs`` needs doc_id, text and lang; ``labels`` needs doc_id and toxic (0
    or 1).  Rows with a NULL label or id are left out.  The model is trained in one Spark task on at most
    ``sample_rows`` labelled texts, drawn by a hash of their id; only the weights come back.  Every text is
    then scored once, and the scores of all labelled texts that training did not see set the
    thresholds.  Texts are never shuffled, but for the sample.  Without labelled texts every text scores 0.5.
    """
    marked = (labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
              .withColumn("draw", F.xxhash64("doc_id")))
    draw = marked.orderBy("draw", "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", "text", "lang")
    rows = (texts.join(F.broadcast(draw), "doc_id")
            .withColumn("one", F.lit(0)).groupBy("one").applyInPandas(_fit_task, "model binary, first long, last long").collect())
    model = pickle.loads(rows[0]["model"]) if rows else train([], np.zeros(0))
    scored = checkpointed(_scored(texts, model).drop("text"))
    if rows:
        unseen = marked.filter(~F.col("draw").between(rows[0]["first"], rows[0]["last"]))
        place = F.least(F.floor(F.col("score") * SCORE_BINS), F.lit(SCORE_BINS - 1)).cast("int")
        counts = scored.join(unseen, "doc_id").groupBy("lang", place.alias("bin"), "label").count()
        model.thresholds = language_thresholds([tuple(r) for r in counts.collect()])
    return _with_thresholds(scored, model), model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the language's ``threshold`` and ``toxic`` (score at or above it).

    Only the text feeds the score.  Columns of ``docs`` with these names are replaced.
    """
    return _with_thresholds(_scored(docs, model), model)
