"""Encode texts with a tokenizer file, remembering the ids of repeated words.

Byte-pair encoders never merge across the words their first step splits a text
into.  A blank between two visible characters always starts such a word, so a text
can be cut there and each part encoded by the library once per worker.  New parts are
encoded many at a time, with a mark between them by which their ids are told apart.
"""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark import Broadcast
from tokenizers import Tokenizer

from rankeval.llm.text import built_once

# Parts whose ids a Python worker holds; the memory starts anew beyond it.
REMEMBERED = 600_000
# New parts joined into one string for the library.
JOINED = 256
# A control character that is a word of its own after a blank and before the next one.
_MARK = " \x02"
_DOUBLE_SPACE = re.compile(r"\s\s")


def tokenizer_file(name: str) -> str:
    """The text of one tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """One tokenizer with the parts it has encoded so far."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Parts that can't stand beside others: without a blank in front, with the mark or an added token.
        self.apart = re.compile("|".join(["^[^ ]", _MARK[1], *map(re.escape, self.added)]))
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    def parts(self, text: str) -> list[str]:
        """``text`` cut before blanks that start a word; uncut where that isn't certain."""
        if _DOUBLE_SPACE.search(text) or text[:1].isspace() or text[-1:].isspace() or any(a in text for a in self.added):
            return re.split(r"(?<=\S)(?= \S)", text) if not any(a in text for a in self.added) else [text]
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text, without added special tokens; a NULL text has none."""
        cut = [self.parts(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*cut).difference(self.known)
        apart = list(filter(self.apart.search, new))
        for at in range(0, len(apart), 4096):
            some = apart[at : at + 4096]
            coded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update(zip(some, [np.array(c.ids, np.uint32).tobytes() for c in coded]))
        self._learn(list(new.difference(apart)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.uint32) for parts in cut]

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of parts that start with a blank and don't hold the mark."""
        for at in range(0, len(new), 16 * JOINED):
            groups = [new[i : i + JOINED] for i in range(at, min(at + 16 * JOINED, len(new)), JOINED)]
            coded = self.tokenizer.encode_batch_fast([_MARK.join(g) + _MARK for g in groups], add_special_tokens=False)
            for group, one in zip(groups, coded):
                ids = np.array(one.ids, np.uint32)
                ends = np.flatnonzero(ids == self.mark[-1]) + 1
                begins = np.concatenate([[0], ends[:-1]])
                data = ids.tobytes()
                self.known.update(zip(group, [data[b:e] for b, e in zip(
                    (4 * begins).tolist(), (4 * (ends - len(self.mark))).tolist(), strict=True)], strict=True))


def encoder(definition: Broadcast) -> WordEncoder:
    """The encoder of one broadcast tokenizer definition, built once per Python worker."""
    return built_once(definition, WordEncoder)
