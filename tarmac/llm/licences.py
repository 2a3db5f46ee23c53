"""Licences named or quoted in texts.

Sentences are brought to one form and looked up among known licence sentences. The identifiers
found, in the order of the text, are then matched against rules: a rule is the sequence of
sentences that makes up a notice or a licence text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import named, read_table

#: Names of licences by SPDX identifier. They stand alone, as in a heading, or in a notice.
NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3", "GPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3", "AGPL-3.0"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD-3-Clause"],
    "BSD-4-Clause": ["BSD 4-Clause License", "Original BSD License", "BSD-4-Clause"],
    "Zlib": ["zlib License", "zlib/libpng License", "Zlib"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "EPL-1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL-2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0", "Creative Commons Zero v1.0 Universal"],
    "Unlicense": ["Unlicense"],
} | {
    f"CC-{short.replace(' ', '-')}-4.0": [
        f"CC {short} 4.0", f"Creative Commons {long} 4.0 International License", f"Creative Commons {long} 4.0 International"
    ]
    for short, long in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}
#: What stands before the name in a notice.
NOTICES = [
    f"{start}{verb} under"
    for start in ("", "This work is ", "This software is ", "This project is ", "This program is ")
    for verb in ("licensed", "released", "distributed")
]
#: What stands before an identifier, in normal form.
SPDX = "spdx license identifier "
#: GNU licences by the name and version that their notices give.
GNU = {
    "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3"),
}
#: Known sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "apache-compliance": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-warranty": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "reserved": "All rights reserved",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-warranty": 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS',
    # The stop after "v" ends a sentence like any other.
    "mpl-2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "mpl-1-terms": 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License',
    "cc0-waiver": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "unlicense-domain": "This is free and unencumbered software released into the public domain",
    "unlicense-free": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    "bsd-use": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "zlib-warranty": "This software is provided 'as-is', without any express or implied warranty",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:',
    "epl-1-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl-2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
}
#: Other wordings of known sentences.
WORDINGS = [
    ("apache-copy", "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"),
    # The address often stands in a paragraph of its own.
    ("apache-copy", "You may obtain a copy of the License at"),
    ("isc-grant", SENTENCES["isc-grant"].replace("and/or", "and")),
]
for _thing in ("program", "library", "software", "file"):
    WORDINGS.append(("gnu-warranty", f"This {_thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"))
    for _licence, (_name, _version) in GNU.items():
        _terms = f"This {_thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
        WORDINGS += [
            (f"{_licence} free", f"{_terms} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version"),
            (f"{_licence} free", f"{_terms} as published by the Free Software Foundation, version {_version} of the License"),
            (f"{_licence} free", f"{_terms} as published by the Free Software Foundation, version {_version}"),
            (f"{_licence} free", f"{_terms} version {_version} as published by the Free Software Foundation"),
        ]
for _licence, _names in NAMES.items():
    WORDINGS += [(f"{_licence} name", the + name) for name in _names if " " in name for the in ("", "The ")]
    WORDINGS += [(f"{_licence} notice", f"{notice} {the}{name}") for notice in NOTICES for name in _names for the in ("", "the ")]
for _licence in {**NAMES, **GNU}:
    WORDINGS += [(f"{_licence} identifier", SPDX + _licence + end) for end in ("", *(("-only", "-or-later") if _licence in GNU else ()))]
#: (licence, form, sentences in order). Of rules that begin alike the longest match counts.
RULES = [
    *((licence, form, [f"{licence} {form}"]) for licence in NAMES for form in ("name", "notice")),
    *((licence, "identifier", [f"{licence} identifier"]) for licence in {**NAMES, **GNU}),
    *((licence, "notice", [f"{licence} free"]) for licence in GNU),
    *((licence, "header", [f"{licence} free", "gnu-warranty"]) for licence in GNU),
    ("all rights reserved", "notice", ["reserved"]),
    ("ISC", "text", ["isc-grant", "isc-warranty"]),
    ("MPL-2.0", "header", ["mpl-2-terms"]),
    ("MPL-1.1", "header", ["mpl-1-terms"]),
    ("CC0-1.0", "notice", ["cc0-waiver"]),
    ("Unlicense", "notice", ["unlicense-domain"]),
    ("Unlicense", "text", ["unlicense-domain", "unlicense-free"]),
    ("MIT", "text", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("Apache-2.0", "notice", ["apache-compliance"]),
    ("Apache-2.0", "header", ["apache-compliance", "apache-copy", "apache-warranty"]),
    ("BSD-2-Clause", "text", ["bsd-use", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", "text", ["bsd-use", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-4-Clause", "text", ["bsd-use", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("Zlib", "text", ["zlib-warranty", "zlib-grant"]),
    ("BSL-1.0", "text", ["boost-grant"]),
    ("EPL-1.0", "header", ["epl-1-terms"]),
    ("EPL-2.0", "header", ["epl-2-terms"]),
]
#: A sentence ends at a full stop or the like before white space, a colon before a line end, or a line without letters and digits,
#: such as a blank one or one with only a comment mark.
SENTENCE_END = r"[.!?]+(?:\s+|$)|:\s*\n|\n\s*\n|\n[^\p{L}\p{N}\n]*\n"


def normal_form(sentence: Column) -> Column:
    """Lower case, with one blank for everything between letters and digits."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def usual_wording(words: Column) -> Column:
    """A sentence in normal form without what varies: where the whole licence lies, and who holds a BSD licence's rights."""
    pointer = " see (the )?[a-z0-9 ]{1,200}for (more |further |full )?(details|information|terms)$"
    holder = "^neither the names? of .+ nor the names? of (its|their|the|any) contributors"
    return (
        F.when(F.contains(words, F.lit(" see ")), F.regexp_replace(words, pointer, ""))
        .when(F.startswith(words, F.lit("neither the name")), F.regexp_replace(words, holder, "neither the name of the copyright holder nor the names of its contributors"))
        .otherwise(words)
    )


def read_sentences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every sentence, and every line of a sentence that has several: id, text_hash, at and words.

    Licence texts come wrapped, so that a sentence runs over lines, and also as a line of their own
    below a line without a full stop. ``at`` orders sentences and lines alike. A line with several
    licence identifiers gives one entry for each.
    """
    text = named(text_col)
    split = docs.select(
        named(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, SENTENCE_END))
    )
    lines = F.when(F.contains("col", F.lit("\n")), F.split("col", "\n"))
    parts = F.concat(F.array("col"), F.coalesce(lines, F.array().cast("array<string>")))
    each = split.select("id", "text_hash", "pos", F.posexplode(parts).alias("line", "part"))
    formed = each.select("id", "text_hash", "pos", "line", F.contains("part", F.lit("\n")).alias("wrapped"), normal_form(F.col("part")).alias("words"))
    formed = formed.withColumn("words", usual_wording(F.col("words")))
    several = F.transform(
        F.split(F.substr("words", F.lit(len(SPDX) + 1)), " (?:or|and) "),
        lambda one: F.concat(F.lit(SPDX), F.regexp_replace(one, " with .*", "")),
    )
    pieces = F.when(~F.col("wrapped") & F.startswith("words", F.lit(SPDX)), several).otherwise(F.array("words"))
    named_once = formed.select("id", "text_hash", "pos", "line", F.posexplode(pieces).alias("piece", "words"))
    return named_once.select("id", "text_hash", F.struct("pos", "line", "piece").alias("at"), "words")


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences found, one row each: id, licence, form, sentence (its place in the text), n_sentences.

    Letter case, punctuation and line breaks inside a sentence don't matter. Other text may stand
    between the sentences of a rule, but no other licence sentence. Null and empty texts have none,
    repeated rows count once, rows with a null id are reported under a null id, other columns are
    not read, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([*SENTENCES.items(), *WORDINGS], "sentence_id string, words string")
    known = known.select("sentence_id", normal_form(F.col("words")).alias("words")).distinct()
    rules = spark.createDataFrame(RULES, "licence string, form string, sentences array<string>")
    rules = rules.withColumn("sentence_id", F.col("sentences")[0])
    found = read_sentences(docs, id_col, text_col).join(F.broadcast(known), "words")
    texts = found.groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("at", "sentence_id"))).alias("found")
    )

    def first(one: Column, i: Column) -> Column:
        """False for a line that says the same as the sentence around it."""
        last = F.get("found", i - 1)
        same = (last["at"]["pos"] == one["at"]["pos"]) & (last["sentence_id"] == one["sentence_id"])
        return ~F.coalesce(same & (last["at"]["line"] == 0), F.lit(False)) | (one["at"]["line"] == 0)

    texts = texts.withColumn("found", F.filter("found", first))
    starts = texts.select("id", "text_hash", "found", F.posexplode("found").alias("i", "start"))
    starts = starts.select("id", "text_hash", "found", "i", "start.at", "start.sentence_id")
    matched = starts.join(rules, "sentence_id").where(
        F.slice(F.col("found.sentence_id"), F.col("i") + 1, F.size("sentences")) == F.col("sentences")
    )
    longest = F.max(F.struct(F.size("sentences").alias("n_sentences"), "licence", "form")).alias("best")
    return (
        matched.groupBy("id", "text_hash", "at")
        .agg(longest)
        .select("id", "best.licence", "best.form", F.col("at.pos").alias("sentence"), "best.n_sentences")
    )


def run_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice or text in the documents."""
    return find_licences(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
