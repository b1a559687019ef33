"""Licence rules on notices inside invented texts."""

from __future__ import annotations

import random
import re
import textwrap

import pytest

from rankeval.llm.licenses import RULES, SENTENCES, license_scan


def test_every_rule_is_recognised(spark):
    rows = [(i, "Some text before.\n" + "\n".join(SENTENCES[s] for s in ids) + "\nMore text.", name) for i, (name, ids) in enumerate(RULES)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, expected string")
    for row in license_scan(docs).collect():
        assert row.licenses == [row.expected], row


def test_odd_texts_and_order(spark):
    rows = [(1, None), (2, ""), (3, "we talk about the mit license and apache"),
            (4, "Licensed under CC BY-NC 4.0.\nfoo bar. released   UNDER the MIT license! x"),
            (5, "* Redistributions of source code must retain the above copyright notice,\n  this list of conditions and the following disclaimer.")]
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id int, text string, licenses string")
    found = {r.doc_id: (r.sentence_ids, r.licenses) for r in license_scan(docs).collect()}
    assert found == {1: ([], []), 2: ([], []), 3: ([], []), 4: (["cc-by-nc-4", "mit-line"], ["MIT", "CC-BY-NC-4.0"]), 5: (["bsd-source"], [])}
    assert license_scan(docs.limit(0)).collect() == []


def test_notices_wrapped_in_comments(spark):
    """Every rule's sentences as one notice, wrapped at several widths behind comment marks."""
    rows = []
    for mark in (" * ", "-- ", "# ", "// ", ";; ", "dnl ", ""):
        for width in (44, 60, 71, 78):
            for name, ids in RULES:
                notice = "\n\n".join(textwrap.fill(SENTENCES[s], width, break_on_hyphens=False, break_long_words=False) for s in ids)
                lines = ["Copyright (c) 2020 Somebody", "", *notice.split("\n"), "", "End of notice."]
                rows.append(("/*\n" + "\n".join((mark + x).rstrip() for x in lines) + "\n */\nint x;", name))
    docs = spark.createDataFrame(rows, "text string, expected string")
    assert [(r.text, r.licenses) for r in license_scan(docs).collect() if r.licenses != [r.expected]] == []


def test_running_text_inside_one_paragraph(spark):
    text = textwrap.indent(textwrap.fill(" ".join(SENTENCES[s] for s in ("mit-grant", "mit-notice", "mit-warranty")), 70), " * ")
    found = license_scan(spark.createDataFrame([(text,)], "text string")).collect()[0]
    assert (found.sentence_ids, found.licenses) == (["mit-grant", "mit-notice", "mit-warranty"], ["MIT"])


def plain_matches(text):
    """Identifiers of the sentences whose words stand in ``text``, in order; names may be any words."""
    words = " ".join(re.findall(r"[^\W_]+", text.lower()))
    found = []
    for i, sentence in SENTENCES.items():
        pattern = " ".join(re.findall(r"[^\W_]+", sentence.lower())).replace("someone", r"\w+(?: \w+)*?")
        found += [(m.start(), -m.end(), i) for m in re.finditer(rf"\b{pattern}\b", words)]
    kept, free = [], 0
    for begin, end, i in sorted(found):
        if begin >= free:
            kept.append(i)
            free = -end
    return kept


def test_matches_plain_word_search(spark):
    """Notices of invented owners in invented texts."""
    draw = random.Random(3)
    owners = ["Example Inc.", "the University of Nowhere, Eastside", "ACME", "Smith & Sons Co., Ltd.", "the copyright holder", "Müller e.V."]
    texts = []
    for _ in range(80):
        parts = draw.sample(list(SENTENCES.values()), 4)
        texts.append("\n\n".join(x.replace("<someone>", draw.choice(owners)).replace("... ", draw.choice(["This file is ", "All of it, tests too, is "]))
                                 for x in ["Foo bar.", *parts, "The end."]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.sentence_ids for r in license_scan(docs).collect()} == {i: plain_matches(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("owner", ["Example Inc.", "Google LLC", "the University of Nowhere, Eastside", "copyright holders"])
def test_three_clauses_of_any_owner(spark, owner):
    notice = " ".join(SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")).replace("<someone>", owner)
    text = textwrap.indent(textwrap.fill(notice, 66), " * ")
    assert license_scan(spark.createDataFrame([(text,)], "text string")).first().licenses == ["BSD-3-Clause"]


def test_short_names_and_running_sentences(spark):
    rows = [("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]), ("// SPDX-License-Identifier: Apache-2.0\r\nint x;", ["Apache-2.0"]),
            ("This project is released under the MIT License.", ["MIT"]), ("It is not licensed under the MIT License.", []),
            ("This file is licensed under the Apache License, Version 2.0.", ["Apache-2.0"]), ("SPDX-License-Identifier: MITRE", [])]
    docs = spark.createDataFrame(rows, "text string, expected array<string>")
    assert [(r.text, r.licenses) for r in license_scan(docs).collect() if r.licenses != r.expected] == []
