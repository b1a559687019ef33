"""Count tokens of texts of any length with a tokenizer file.

A huge text is encoded in overlapping chunks with character offsets.  Two neighbouring
chunks are spliced at a place in their overlap where both start a token after white space:
no token reaches over white space, so what follows is encoded alike in both.  Where
the overlap has no such place it is widened and the chunk encoded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankeval.llm.pretokens import WordEncoder, encoder
from rankeval.llm.text import add_columns, broadcast_once

# Characters of a chunk, and of the overlap tried first.  Shorter texts are one chunk.
CHUNK = 1 << 16
OVERLAP = 1 << 9
_SPACES = " \t\n\r"


def _token_starts(own: WordEncoder, text: str, begin: int, end: int) -> list[int]:
    coded = own.tokenizer.encode(text[begin:end], add_special_tokens=False)
    return [begin + start for start, _ in coded.offsets]


def count_in_chunks(own: WordEncoder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text from overlapping chunks, as many as encoding it whole gives."""
    total, begin, end = 0, 0, min(chunk, len(text))
    starts = _token_starts(own, text, begin, end)
    settled = 0
    while end < len(text):
        width = overlap
        while True:
            next_begin = max(settled, end - width)
            next_end = min(len(text), end + chunk)
            following = _token_starts(own, text, next_begin, next_end)
            common = {s for s in starts if s > next_begin and text[s - 1] in _SPACES} & set(following)
            if common or next_begin == settled:
                break
            width *= 2
        # Without a common place the new chunk reaches back over all that isn't settled.
        cut = max(common) if common else settled
        total += sum(settled <= s < cut for s in starts)
        starts, settled, end = [s for s in following if s >= cut], cut, next_end
    return total + len(starts)


def token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of the whole ``text`` without added special tokens.

    Special strings inside texts count as the tokenizer's default has it.  NULL and empty
    texts have no tokens.  An existing column ``n_tokens`` is replaced.
    """
    shared = broadcast_once(docs.sparkSession.sparkContext, definition)

    def count(texts):
        own = encoder(shared)
        short = own.encode([t if t and len(t) <= CHUNK else None for t in texts])
        return [[count_in_chunks(own, t) if t and len(t) > CHUNK else len(ids) for t, ids in zip(texts, short)]]

    return add_columns(docs, ["text"], "n_tokens long", count)
