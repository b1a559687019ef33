"""Recognise software and content licences from their sentences.

Normalised sentences that occur in known licences are replaced by their identifiers.  A sentence may
be wrapped over lines, also inside a comment whose lines start with marks.  Ordered rules then look for runs of
identifiers; a rule that matches takes its sentences away, so a longer licence stands before one whose
sentences it contains.  All of it is DataFrame functions over one scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licence texts and notices, by identifier.  <someone> stands for a name of one or more words, and a
# sentence that starts with ... may end a longer one.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "mit-line": "... released under the MIT License.",
    "mit-line-2": "... licensed under the MIT License.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of <someone> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-name": "The name of <someone> may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-2-line": "... licensed under the Apache License, Version 2.0.",
    "apache-2-header": "... licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl-3-line": "... licensed under the GNU General Public License, version 3.",
    "gpl-2-line": "... licensed under the GNU General Public License, version 2.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-free-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "lgpl-3-line": "... licensed under the GNU Lesser General Public License, version 3.",
    "lgpl-3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-3-free-2": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-2.1-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "agpl-3-line": "... licensed under the GNU Affero General Public License, version 3.",
    "agpl-3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "epl-1": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl-2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "epl-2-long": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at http://www.eclipse.org/legal/epl-2.0.",
    "boost": "... distributed under the Boost Software License, Version 1.0.",
    "zlib-warranty": "This software is provided 'as-is', without any express or implied warranty.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "cc0": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "cc0-line": "... licensed under CC0 1.0.",
    "cc0-line-2": "... licensed under CC0 1.0 Universal.",
    "mpl-2-line": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc-by-4": "... licensed under CC BY 4.0.",
    "cc-by-sa-4": "... licensed under CC BY-SA 4.0.",
    "cc-by-nc-4": "... licensed under CC BY-NC 4.0.",
    "cc-by-4-long": "... licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4-long": "... licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-4-long": "... licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}

# Licences by the sentences that state them, in the order in which they are tried.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-line"]),
    ("MIT", ["mit-line-2"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-2"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-header", "apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-2-header"]),
    ("Apache-2.0", ["apache-2-line"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-2.0-or-later", ["gpl-free-2"]),
    ("GPL-3.0-only", ["gpl-3-line"]),
    ("GPL-2.0-only", ["gpl-2-line"]),
    ("GPL-2.0-only", ["gpl-2-free"]),
    ("LGPL-3.0-or-later", ["lgpl-3-free"]),
    ("LGPL-3.0-or-later", ["lgpl-3-free-2"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-free"]),
    ("LGPL-3.0-only", ["lgpl-3-line"]),
    ("AGPL-3.0-or-later", ["agpl-3-free"]),
    ("AGPL-3.0-only", ["agpl-3-line"]),
    ("EPL-1.0", ["epl-1"]),
    ("EPL-2.0", ["epl-2"]),
    ("EPL-2.0", ["epl-2-long"]),
    ("BSL-1.0", ["boost"]),
    ("Zlib", ["zlib-grant"]),
    ("CC0-1.0", ["cc0"]),
    ("CC0-1.0", ["cc0-line"]),
    ("CC0-1.0", ["cc0-line-2"]),
    ("MPL-2.0", ["mpl-2-line"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-long"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-long"]),
]

# Every licence can also be named by its short identifier in a line of its own.
SHORT_NAMES = {f"short-{name}": f"SPDX-License-Identifier: {name}" for name, _ in RULES}
SENTENCES |= SHORT_NAMES
RULES += [(i.removeprefix("short-"), [i]) for i in SHORT_NAMES]

# Most words of a name.
NAME_WORDS = 40


# Where a sentence ends for certain, and where it may end or go on.
END, PAUSE = "\u0001", "\u0002"


def normalised(text: Column) -> Column:
    """Lower-case text with every run of other characters than letters and digits as one blank.

    ``END`` stands for . ! or ? before white space and for a line without letters and digits.  ``PAUSE`` stands
    for ; or : before white space, and for a line end before a capital letter, digit, list or comment mark.
    """
    named = F.regexp_replace(F.coalesce(text, F.lit("")), r"(SPDX-License-Identifier:[^\n]*)", f"$1{END}")
    ended = F.regexp_replace(named, r"(?<!\bv)[.!?]+(?=\s|$)|\n[^\p{L}\p{N}\n]*(?=\n)", END)
    paused = F.regexp_replace(ended, r"[;:](?=\s)|\n[^\p{L}\p{N}\n]*(?:dnl|REM)(?=\s)|\n(?=[^\p{L}\p{N}\n]*[A-Z0-9]|\s*[^\p{L}\p{N}\s])", PAUSE)
    return F.regexp_replace(F.lower(paused), rf"[^\p{{L}}\p{{N}}{END}{PAUSE}]+", " ")


def _sentence_ids(spark, text: Column) -> Column:
    """Identifiers of the known sentences that end, and unless open begin, where sentences may."""
    rows = spark.createDataFrame(list(SENTENCES.items()), "id string, text string")
    plain = F.trim(F.regexp_replace(normalised(F.col("text")), f"[ {END}{PAUSE}]+", " "))
    known = {r[0]: (r[1], r[2]) for r in rows.select(plain, "id", F.startswith("text", F.lit("..."))).collect()}
    word, gap = r"[\p{L}\p{N}]+", f"[ {END}{PAUSE}]+"

    def ways(is_open: bool) -> str:
        chosen = sorted((s for s, (_, o) in known.items() if o == is_open), key=len, reverse=True)
        return "|".join(s.replace(" ", f"[ {PAUSE}]+").replace(f"[ {PAUSE}]+someone[ {PAUSE}]+",
                                                              f"{gap}{word}(?:{gap}{word}){{0,{NAME_WORDS - 1}}}?{gap}") for s in chosen)

    found = F.regexp_extract_all(
        F.concat(F.lit(END), normalised(text)),
        F.lit(f"(?:[{END}{PAUSE}] ?(?:{ways(False)})|(?<!not|never)[ {END}{PAUSE}](?:{ways(True)}))(?= ?[{END}{PAUSE}]| ?$)"), F.lit(0))
    names = F.create_map(*[F.lit(x) for s, (i, _) in known.items() for x in (s, i)])

    def identifier(sentence: Column) -> Column:
        bare = F.trim(F.regexp_replace(sentence, gap, " "))
        with_name = [F.when(bare.rlike("^" + s.replace("someone", ".+") + "$"), F.lit(i)) for s, (i, _) in known.items() if " someone " in s]
        return F.coalesce(F.try_element_at(names, bare), *with_name)

    return F.transform(found, identifier)


def license_scan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``sentence_ids`` and ``licenses``, both in order of recognition.

    ``sentence_ids`` lists the known sentences of the whole ``text``; ``licenses`` the distinct licences
    whose rules match.  NULL and empty texts have neither.  Columns with these names are replaced.
    """
    found = docs.withColumn("sentence_ids", _sentence_ids(docs.sparkSession, F.col("text")))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in ids)).alias("ids"))
                      for name, ids in RULES])
    start = F.struct(F.concat(F.lit("<"), F.array_join("sentence_ids", "><"), F.lit(">")).alias("rest"),
                     F.array().cast("array<string>").alias("names"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["ids"])
        return F.struct(F.replace(state["rest"], rule["ids"], F.lit("|")).alias("rest"),
                        F.when(hit, F.array_append(state["names"], rule["name"])).otherwise(state["names"]).alias("names"))

    licenses = F.array_distinct(F.aggregate(rules, start, apply, lambda s: s["names"]))
    return found.withColumn("licenses", F.when(F.size("sentence_ids") > 0, licenses).otherwise(F.array().cast("array<string>")))
