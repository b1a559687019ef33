"""Encode texts into SentencePiece ids, and decode them, by a streaming Viterbi search.

The model's vocabulary is a byte-pair one, whose right segmentation is the one
that merging in rank order gives.  That segmentation has a local rule: it is the
only one in which every two neighbouring pieces, merged on their own, come out as
the same two pieces.  The search walks over the text once and keeps, for
each boundary that pieces reach, the one piece that may end there.  When the paths back from
every position that a later piece can start at meet on one boundary, the
ids before it are final and leave the window.  Memory is bounded however long the
text is.

No piece runs on past a blank that follows other text, so all paths meet there.
Stretches between such blanks repeat often and are remembered.
"""

from __future__ import annotations

import os
import re

import numpy as np
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rankeval.llm.text import add_columns, broadcast_once, built_once

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Remembered stretches and pairs a Python worker holds; the memory starts anew beyond it.
REMEMBERED = 250_000
_STRETCH = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


def model_bytes(path: str | None = None) -> bytes:
    """The model file, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class PieceCoder:
    """Vocabulary of one model with its encoder and decoder."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = own.get_piece_size()
        self.bytes = {int(own.id_to_piece(i)[1:-1], 16): i for i in range(size) if own.is_byte(i)}
        special = {i for i in range(size) if own.is_byte(i) or own.is_control(i) or own.is_unknown(i)}
        self.ids = {own.id_to_piece(i): i for i in range(size) if i not in special}
        self.rank = {p: -own.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.beginnings = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.spelled = [b"" if i in special else own.id_to_piece(i).replace(BLANK, " ").encode() for i in range(size)]
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.stretches: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short string by merging the best-ranked neighbours first."""
        parts, rank = list(text), self.rank.get
        ranks = [rank(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != np.inf:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], np.inf)
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], np.inf)
        return parts

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when merged on their own."""
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def search(self, text: str) -> list[int]:
        """Ids of ``text`` (blanks already marked) with a bounded window of open paths."""
        out: list[int] = []
        last: dict[int, str] = {0: ""}  # per open boundary, the piece that ends there
        settled, size = 0, len(text)
        ids, beginnings, neighbours = self.ids, self.beginnings, self.neighbours
        for start in range(size):
            left = last.get(start)
            if left is None:
                continue
            if start - settled >= 4 * self.longest:
                settled = self._settle(last, settled, start, out)
            end = start + 1
            piece = text[start]
            if piece not in ids:
                last[end] = piece
                continue
            while piece in beginnings:
                if end not in last and piece in ids:
                    fits = neighbours.get((left, piece))
                    if fits or fits is None and self.may_follow(left, piece):
                        last[end] = piece
                end += 1
                if end > size:
                    break
                piece = text[start:end]
        self._commit(last, settled, size, out)
        return out

    def _settle(self, last: dict[int, str], settled: int, start: int, out: list[int]) -> int:
        """Commit up to the last boundary shared by all paths that a later piece can extend."""
        shared: set[int] | None = None
        for at in [e for e in last if e >= start]:
            path = {at}
            while at > settled:
                at -= len(last[at])
                path.add(at)
            shared = path if shared is None else shared & path
        cut = max(shared)
        self._commit(last, settled, cut, out)
        for gone in [e for e in last if e < cut]:
            del last[gone]
        return cut

    def _commit(self, last: dict[int, str], settled: int, cut: int, out: list[int]) -> None:
        """Append the ids between two boundaries of one path."""
        pieces = []
        while cut > settled:
            pieces.append(last[cut])
            cut -= len(last[cut])
        for piece in reversed(pieces):
            known = self.ids.get(piece)
            if known is None:
                out.extend([self.bytes[b] for b in piece.encode()])
            else:
                out.append(known)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one whole text; a NULL or empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        if "  " in text or BLANK in text or text[0] == " " or text[-1] == " ":
            stretches = _STRETCH.findall(BLANK + text.replace(" ", BLANK))
        else:
            stretches = (BLANK + text.replace(" ", f" {BLANK}")).split(" ")
        known = self.stretches
        found = list(map(known.get, stretches))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    stretch = stretches[i]
                    ids = known.get(stretch)
                    if ids is None:
                        ids = np.array(self.search(stretch), np.int32).tobytes()
                        if len(stretch) <= 4 * self.longest:
                            if len(known) >= REMEMBERED:
                                known.clear()
                            known[stretch] = ids
                    found[i] = ids
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids) -> str:
        """The text of ``ids``, without the blank that encoding puts in front."""
        spelled = self.spelled
        text = b"".join([spelled[i] for i in (ids.tolist() if isinstance(ids, np.ndarray) else ids)])
        return text.decode("utf-8", "replace").removeprefix(" ")


def coder(model: bytes | Broadcast) -> PieceCoder:
    """The coder of ``model``; that of a broadcast one is built once per Python worker."""
    return built_once(model, PieceCoder) if isinstance(model, Broadcast) else PieceCoder(model)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of the whole ``text``; a NULL text has none.

    An existing column ``ids`` is replaced.
    """
    shared = broadcast_once(docs.sparkSession.sparkContext, model)
    return add_columns(docs, ["text"], "ids array<int>", lambda texts: [[coder(shared).encode(t) for t in texts]])


def decode(rows: DataFrame, model: bytes) -> DataFrame:
    """``rows`` with ``text``, spelled from ``ids``; NULL ids give an empty text."""
    shared = broadcast_once(rows.sparkSession.sparkContext, model)
    return add_columns(rows, ["ids"], "text string", lambda ids: [[coder(shared).decode(i or []) for i in ids]])
