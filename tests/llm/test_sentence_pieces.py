"""Piece ids against the sentencepiece library, and round trips."""

from __future__ import annotations

import random

import sentencepiece

from rankeval.llm.sentence_pieces import PieceCoder, decode, encode, model_bytes


def made_up_texts():
    """Texts invented for the test, odd ones included."""
    draw = random.Random(2)
    syllables = ["th", "e", "ation", "er", "ou", "ß", "é", "qu", "str", "ing", "A", "In", "zz", "\n", "\t", ".", ",", "12", "9", "日本", "𝔘"]
    texts = ["", " ", "   ", "  a  b ", "x\ny\tz ", "<s> hi </s>", "<0x41>", "a" * 3000, "ab" * 999 + "é" * 70, "=" * 500 + "-" * 77]
    for _ in range(400):
        words = ["".join(draw.choice(syllables) for _ in range(draw.randint(1, 6))) for _ in range(draw.randint(1, 30))]
        texts.append(draw.choice([" ", " ", "  "]).join(words))
    texts += ["".join(draw.choice("etaoinshrdlu") for _ in range(2000)) for _ in range(3)]
    return texts


def test_ids_equal_the_library_and_decode_to_the_text():
    model = model_bytes()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCoder(model)
    for text in made_up_texts():
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text), text[:80]
        assert own.decode(ids) == text


def test_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "old"), (2, None, None), (3, "", "x")], "doc_id int, text string, ids string")
    coded = encode(docs, model_bytes())
    assert coded.columns == ["doc_id", "text", "ids"]
    back = {r.doc_id: r.text for r in decode(coded, model_bytes()).collect()}
    assert back == {1: "a b", 2: "", 3: ""}
    assert encode(docs.limit(0), model_bytes()).collect() == []
