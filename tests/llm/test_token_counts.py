"""Token counts and ids against encoding every text whole."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from rankeval.llm.pretokens import WordEncoder, tokenizer_file
from rankeval.llm.token_counts import CHUNK, count_in_chunks, token_counts


def made_up_texts():
    """Texts invented for the test, with odd spaces and special strings."""
    draw = random.Random(6)
    parts = ["The", "erea", "I'm", "été", "12", "  ", " ", "\n", " \n ", "\t", ".", "<|endoftext|>", "　", "\x1c", "\0", "ß", "日本", "é", "ΣΑΣ"]
    return ["", " ", " a", "a ", "a  b"] + ["".join(draw.choice(parts + [" "] * 8) for _ in range(draw.randint(1, 60))) for _ in range(1500)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_wise_ids_equal_whole_encoding(name):
    definition, texts = tokenizer_file(name), made_up_texts()
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, WordEncoder(definition).encode(texts), whole):
        assert ids.tolist() == expected.ids, repr(text)


def test_chunks_count_like_the_whole():
    definition = tokenizer_file("word_bpe_49k.json")
    own = WordEncoder(definition)
    draw = random.Random(1)
    for text in made_up_texts()[:300] + ["ab" * 400, "word " * 300, "x" * 150 + " " + "é" * 200]:
        expected = len(own.tokenizer.encode(text, add_special_tokens=False))
        if "<|" not in text:
            assert count_in_chunks(own, text, draw.randint(20, 90), draw.randint(1, 20)) == expected, repr(text)


def test_columns(spark):
    long_text = "Some words, again. " * (CHUNK // 10)
    docs = spark.createDataFrame([(1, "a b", 9), (2, None, 9), (3, long_text, 9)], "doc_id int, text string, n_tokens int")
    definition = tokenizer_file("word_bpe_49k.json")
    expected = len(Tokenizer.from_str(definition).encode(long_text, add_special_tokens=False))
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, definition).collect()} == {1: 2, 2: 0, 3: expected}
