"""Personal data in texts: exact patterns plus a conditional random field.

E-mail addresses, IP addresses, card numbers and international phone numbers have
patterns and checks that settle them.  What people write more freely (local phone
numbers, addresses with a spelled-out "at") is found by a linear-chain
conditional random field over word shapes.  It is trained in numpy from a small labelled
table and decodes all texts of a batch together with Viterbi.

A word without a digit or an at-sign cannot belong to such data, so its label is
known and the chain splits there exactly.  Only the words between take part in decoding, with
their neighbours as features.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from rankeval.llm.text import add_columns

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,begin:int,end:int>>"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match starts with the first digit of its run: later digits of a run that failed fail too.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

# The first word of an item has its kind as label, each further word the kind's "more".
LABELS = ("other", "email", "phone", "more email", "more phone")
FEATURES = 1 << 12
# Words of all chains decoded at once.
DECODED_WORDS = 1 << 16

# Small labelled table, made up for training: [kind|text] marks personal data.
EXAMPLES = """
Call me at [phone|555-010-4477] before noon
Phone: [phone|(555) 010-7788] or ask at the desk
Tel. [phone|0171 5550 199] between 9 and 5
my number is [phone|555 010 2299] thanks
mobile [phone|07700 900 123] for urgent matters
fax [phone|555.010.3344] attention of the office
Reach us on [phone|020 7946 0958] any weekday
phone [phone|555-0134] after 6
tel [phone|030 5550 1234] Berlin
Telefon: [phone|089/5550-1299] werktags
appelez le [phone|01 99 00 12 34] le matin
llame al [phone|912 555 019] por la tarde
cell [phone|(555)010-9911] text only
contact [phone|555-010-1212] or write to [email|info(at)example.com] today
write to [email|anna.b(at)example.org] for details
mail [email|joe[at]example.net] please
e-mail: [email|sales@localhost] inside the network
send it to [email|k.lee@intranet] now
reach [email|team(at)sub.example.com] or [email|help[at]example.org] soon
numbers [phone|555-010-4411], [phone|555-010-6622], [phone|555-010-9933]
call [phone|+1 555 010 2211], [phone|555-010-3377] or the desk
phones: [phone|555-010-1919] [phone|555-010-2828] [phone|555-0146]
tel [phone|0171 5550 123], [phone|0171 5550 177]
ring [phone|(555) 010-6161], [phone|(555) 010-7272]; [phone|555 010 8383]
mobile [phone|555 010 4545], [phone|555 010 5656], [phone|+44 20 7946 0321]
copy [email|kim@example.com], [email|lou(at)example.org], [email|max(at)example.net]
to [email|info[at]example.org]; [email|eve@example.com] [email|pat(at)example.com]
write [email|desk(at)example.com], [phone|555-010-7171]
version 3.0 of the license was released in 2007
Licensed under the Apache License, Version 2.0.
This work is licensed under CC BY-NC 4.0.
in 1998 there were 1200 people and 35 dogs
the order 4455012 shipped on 2024-05-01 at 12:30
ISBN 978-3-16-148410-0 is out of print
it cost $1,200.50 or about 900.00 euros
pages 120-135 and 140 of volume 7
password=0198f9bf6994701899 was leaked
commit 9f8e7d6c5b4a and build 20240501
call number 3 of the 12 functions
the phone has 128 GB and 3 cameras
scores were 21-19 21-15 in 2 sets
card 4000123412341234 was declined
numbers 1234567890123456 and 9999888877776666 are made up
server 10.0.0.1 port 8080 timeout 3000
from 1914 to 1918 and 1939 to 1945
temperature 20.5 to 23.5 degrees at 900 hPa
see sections 1.2.3 and 4.5.6 for more
tag @home and @2x images
section 12(a) and 13(b) apply
a 50-50 split of 1000000 units
""".strip().splitlines()


def _luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def _emails(text: str):
    """Leftmost matches, found from each at-sign back to the start of its name."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield "email", start, free
        at = text.find("@", free)


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, begin, end)`` of all pattern matches that pass their checks, by kind and place."""
    if not text:
        return []
    spans = list(_emails(text))
    spans += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 16:
            digits = found[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", found.start(), found.end()))
    spans += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text)
              if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


_OPEN_WORD = re.compile(r"[0-9@]|[(\[]at[)\]]")
_SPACE = re.compile(r"\s")


def _word_at(text: str, at: int) -> tuple[int, int]:
    """The white-space separated word around a position."""
    begin = at
    while begin and not text[begin - 1].isspace():
        begin -= 1
    after = _SPACE.search(text, at)
    return begin, after.start() if after else len(text)


def _word_before(text: str, at: int) -> str:
    """The word that ends before a position, for features."""
    while at and text[at - 1].isspace():
        at -= 1
    return text[_word_at(text, at - 1)[0] : at].strip(".,:;").lower() if at else ""


def chains(text: str | None) -> list[list[tuple[int, int]]]:
    """Maximal runs of neighbouring words that may hold personal data."""
    out: list[list[tuple[int, int]]] = []
    end = 0
    found = _OPEN_WORD.search(text) if text else None
    while found:
        word = _word_at(text, found.start())
        if out and text[end : word[0]].isspace():
            out[-1].append(word)
        else:
            out.append([word])
        end = word[1]
        found = _OPEN_WORD.search(text, end)
    return out


def _hashed(feature: str) -> int:
    return zlib.crc32(feature.encode()) % FEATURES


_remembered = lru_cache(100_000)(_hashed)


def _slot(feature: str) -> int:
    """The weight row of a feature; only short features are remembered."""
    return _remembered(feature) if len(feature) < 100 else _hashed(feature)


def _shape(word: str) -> str:
    """Letters as a, digits as 9; runs of letters collapse, long runs of digits end in +."""
    word = re.sub(r"[^\W\d_]+", "a", word)
    return re.sub(r"\d+", lambda m: "9" * len(m[0]) if len(m[0]) < 6 else "99+", word)


def chain_features(text: str, chain: list[tuple[int, int]]) -> list[list[int]]:
    """Feature slots of each word: its shape, its neighbours' shapes and the word before the chain."""
    shapes = ["<"] + [_shape(text[b:e].strip(".,;:!?")) for b, e in chain] + [">"]
    before = _word_before(text, chain[0][0])
    rows = []
    for i, (begin, end) in enumerate(chain, 1):
        digits = sum(c.isdigit() for c in text[begin:end])
        names = ["bias", f"s {shapes[i]}", f"p {shapes[i - 1]}|{shapes[i]}", f"n {shapes[i]}|{shapes[i + 1]}",
                 f"d {min(digits, 12)}", f"at {'@' in text[begin:end] or 'at)' in text[begin:end] or 'at]' in text[begin:end]}",
                 f"e {text[chain[i - 2][1] - 1] in ',;/' if i > 1 else '-'}", f"b {before if i == 1 else '-'}", f"c {min(len(chain), 5)} {before}"]
        rows.append([_slot(n) for n in names])
    return rows


@dataclass
class ChainModel:
    """Feature weights per label and the weights of one label after another."""

    emit: np.ndarray
    move: np.ndarray


def _labelled(line: str) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for part in re.split(r"(\[(?:email|phone)\|.*?\](?=[\s,;]|$))", line):
        mark = re.fullmatch(r"\[(email|phone)\|(.*)\]", part)
        if mark:
            spans.append((mark[1], len(text), len(text) + len(mark[2])))
        text += mark[2] if mark else part
    return text, spans


def train(examples: list[str] | None = None, steps: int = 150) -> ChainModel:
    """Fit by gradient ascent on the likelihood, from lines with ``[kind|text]`` marks."""
    chained = []
    for line in EXAMPLES if examples is None else examples:
        text, spans = _labelled(line)
        for chain in chains(text):
            gold = [next((LABELS.index(k if b == w[0] else f"more {k}") for k, b, e in spans if b <= w[0] < e), 0) for w in chain]
            chained.append((np.array(chain_features(text, chain)), np.array(gold)))
    count = len(LABELS)
    model = ChainModel(np.zeros((FEATURES, count)), np.zeros((count, count)))
    seen_emit, seen_move = np.full_like(model.emit, 1e-2), np.full_like(model.move, 1e-2)
    for _ in range(steps):
        emit, move = -0.02 * model.emit, -0.02 * model.move
        for slots, gold in chained:
            scores = model.emit[slots].sum(1)
            ahead, back = [scores[0]], [np.zeros(count)]
            for row in scores[1:]:
                ahead.append(row + np.logaddexp.reduce(ahead[-1][:, None] + model.move, axis=0))
            for row in scores[:0:-1]:
                back.append(np.logaddexp.reduce(model.move + row + back[-1], axis=1))
            back.reverse()
            total = np.logaddexp.reduce(ahead[-1])
            push = np.eye(count)[gold] - np.exp(np.array(ahead) + np.array(back) - total)
            np.add.at(emit, slots, push[:, None, :])
            for i in range(1, len(gold)):
                move[gold[i - 1], gold[i]] += 1
                move -= np.exp(ahead[i - 1][:, None] + model.move + scores[i] + back[i] - total)
        seen_emit += emit**2
        seen_move += move**2
        model.emit += 0.3 * emit / np.sqrt(seen_emit)
        model.move += 0.3 * move / np.sqrt(seen_move)
    return model


def decode(model: ChainModel, features: list[list[list[int]]]) -> list[np.ndarray]:
    """Best label sequence of every chain; chains of like length are decoded side by side."""
    out: list[np.ndarray] = [np.zeros(0, int)] * len(features)
    order = sorted(range(len(features)), key=lambda i: len(features[i]))
    while order:
        size = len(features[order[-1]])
        take = max(1, DECODED_WORDS // size)
        group, order = order[-take:], order[:-take]
        lengths = np.array([len(features[i]) for i in group])
        scores = np.zeros((len(group), size, len(model.move)))
        for row, i in enumerate(group):
            scores[row, : lengths[row]] = model.emit[np.array(features[i])].sum(1)
        best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, size):
            ways = best[:, :, None] + model.move
            back[:, t] = ways.argmax(1)
            best = np.where((t < lengths)[:, None], ways.max(1) + scores[:, t], best)
        label = best.argmax(1)
        labels = np.zeros((len(group), size), int)
        for t in range(size - 1, -1, -1):
            labels[:, t] = label
            label = np.where(t < lengths, back[np.arange(len(group)), t, label], label) if t else label
        for row, i in enumerate(group):
            out[i] = labels[row, : lengths[row]]
    return out


def _free_words(words: list[tuple[int, int]], covered: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Runs of words that no covered range touches; the ranges are sorted and apart."""
    runs: list[list[tuple[int, int]]] = [[]]
    for begin, end in words:
        at = bisect_left(covered, (end,)) - 1
        if at >= 0 and covered[at][1] > begin:
            runs.append([])
        else:
            runs[-1].append((begin, end))
    return [r for r in runs if r]


def _merged(spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted((b, e) for _, b, e in spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def find_spans(model: ChainModel, texts: list[str | None]) -> tuple[list, list]:
    """Pattern spans of each text, and all spans: the patterns' and those the model adds elsewhere."""
    base = [pattern_spans(t) for t in texts]
    found = [(i, chain) for i, t in enumerate(texts) for chain in chains(t)]
    labels = decode(model, [chain_features(texts[i], chain) for i, chain in found])
    spans = [list(b) for b in base]
    covered = [_merged(b) for b in base]
    for (i, chain), marks in zip(found, labels):
        at = 0
        while at < len(chain):
            end = at + 1
            kind = LABELS[marks[at]].removeprefix("more ")
            while end < len(chain) and LABELS[marks[end]] == f"more {kind}":
                end += 1
            for words in _free_words(chain[at:end], covered[i]) if marks[at] else []:
                begin, stop = words[0][0], words[-1][1]
                spans[i].append((kind, begin, begin + len(texts[i][begin:stop].rstrip(".,;:!?"))))
            at = end
    rank = {k: i for i, k in enumerate(KINDS)}
    return base, [sorted(s, key=lambda x: (rank[x[0]], x[1], x[2])) for s in spans]


def personal_data(docs: DataFrame, examples: list[str] | None = None) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans`` of the whole ``text``.

    Spans hold kind, begin and end in characters, end exclusive, ordered by kind and
    place.  ``spans`` has every pattern span and what the model adds where no pattern matched.  A NULL
    or empty text has none.  Columns of ``docs`` with these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(examples))
    as_rows = lambda lists: [[dict(kind=k, begin=b, end=e) for k, b, e in spans] for spans in lists]
    return add_columns(docs, ["text"], f"pattern_spans {SPAN_TYPE}, spans {SPAN_TYPE}",
                       lambda texts: map(as_rows, find_spans(model.value, texts)))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by its kind in angle brackets."""
    marked = personal_data(docs)

    def cover(texts, spans):
        out = []
        for text, found in zip(texts, spans):
            parts, free = [], 0
            for span in sorted(found or [], key=lambda s: (s["begin"], -s["end"])):
                if span["begin"] >= free:
                    parts += [text[free : span["begin"]], f"<{span['kind']}>"]
                free = max(free, span["end"])
            out.append("".join(parts) + text[free:] if parts else text)
        return [out]

    return add_columns(marked, ["text", "spans"], "text string", cover).select(*docs.columns)
