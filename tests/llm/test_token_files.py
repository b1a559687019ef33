"""Token files: exact round trips and random access."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
from tokenizers import Tokenizer

from rankeval.llm import token_files
from rankeval.llm.pretokens import tokenizer_file
from rankeval.llm.token_files import compress, read_ids, token_file_documents, write_token_files


def test_any_range_decodes():
    random = np.random.default_rng(3)
    for high, size in ((3, 500), (40, 3000), (50257, 900), (2, 300), (1, 5)):
        ids = np.tile(random.integers(0, high, size).astype(np.uint32), 12)
        first, rules, lengths, symbols = compress(ids)
        assert high < 3 or len(symbols) < len(ids)
        shard = {"first_symbol": first, "rules": rules.tobytes(), "lengths": lengths.tobytes(), "symbols": symbols.tobytes()}
        for begin, end in [(0, len(ids))] + random.integers(0, len(ids), (50, 2)).tolist():
            if begin < end:
                assert read_ids(shard, begin, end).tolist() == ids[begin:end].tolist()


def test_long_repeated_passages_become_few_symbols():
    """A made-up passage of 1,000 different ids, repeated in 50 documents."""
    ids = np.tile(np.append(np.arange(1, 1001), 0).astype(np.uint32), 50)
    assert len(compress(ids)[3]) == 100


def test_later_passes_count_only_pairs_that_may_be_frequent(monkeypatch):
    """Made-up ids: one repeated passage among many that never repeat."""
    counted, count = [], token_files.pair_bins
    monkeypatch.setattr(token_files, "pair_bins", lambda pairs: counted.append(len(pairs)) or count(pairs))
    ids = np.concatenate([np.arange(100, 100_000), np.tile(np.arange(1, 65), 20)]).astype(np.uint32)
    assert len(compress(ids)[3]) < 99_900 + 64
    assert sum(counted) < 1.2 * len(ids)


def test_documents_come_back_in_order(spark, scratch):
    rows = [(i, [None, "", "Some words again. " * (i % 7), f"text {i}"][i % 4]) for i in range(300, 0, -1)]
    path = os.path.join(scratch, uuid.uuid4().hex)
    definition = tokenizer_file("byte_bpe_50k.json")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), definition, path)
    own, expected, start = Tokenizer.from_str(definition), [], 0
    for doc_id, text in sorted(rows):
        ids = np.array(own.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_file_documents(spark, path).collect())) == expected
