"""Licence notices and wrapped licence texts in documents made up for the test."""

from __future__ import annotations

import textwrap

from pyspark.sql import functions as F

from tarmac.llm.licences import SENTENCES, find_licences

SCHEMA = "doc_id long, text string, licence string, at int"
MIT = "\n\n".join(textwrap.fill(SENTENCES[k], 60) + ("" if k == "mit-grant" else ".") for k in ("mit-grant", "mit-condition", "mit-warranty"))


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)
    return sorted(((r.id, r.licence, r.form) for r in find_licences(docs).collect()), key=str)


def test_notices_and_texts(spark):
    apache = ". ".join(SENTENCES[k] for k in ("apache-compliance", "apache-copy", "apache-warranty")) + "."
    texts = [
        (1, "Some words\nReleased under the MIT License."),
        (2, f"Copyright (c) 2020 A. Person\n\n{MIT}\n"),
        (3, apache),
        (4, "licensed  under CC BY-NC 4.0!\nMore. Released under the MIT license"),
        (5, "A text about the MIT License and how it is used."),
        (6, f"{SENTENCES['mit-warranty']}. {SENTENCES['mit-grant']}"),
        (7, None),
        (8, ""),
        (9, "\n".join(SENTENCES[k] + "." for k in ("bsd-source", "bsd-binary", "bsd-names"))),
    ]
    assert found(spark, texts) == [
        (1, "MIT", "notice"), (2, "MIT", "text"), (3, "Apache-2.0", "header"), (4, "CC-BY-NC-4.0", "notice"), (4, "MIT", "notice"),
    ]


def test_comment_blocks_and_other_licences(spark):
    header = (
        'Copyright 2020 A. Person\n\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in '
        "compliance with the License.\nYou may obtain a copy of the License at\n{}    http://www.apache.org/licenses/LICENSE-2.0\n\n"
        + textwrap.fill(SENTENCES["apache-warranty"], 60) + ".\n"
    )
    gnu = (
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version."
    )
    texts = [
        (10, textwrap.indent(header.format("\n"), "# ", lambda line: True)),
        (11, "/*\n" + textwrap.indent(header.format(""), " * ", lambda line: True) + " */"),
        (12, "The MIT License"),
        (13, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0)\nint x;"),
        (14, gnu),
        (15, "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy"),
        (16, "(c) A. Person. All Rights Reserved"),
        (17, f"{SENTENCES['isc-grant']}.\n\n{SENTENCES['isc-warranty']}."),
        (18, "Licensed under CC0 1.0.\n"),
        (19, SENTENCES["unlicense-domain"] + "."),
    ]
    assert found(spark, texts) == [
        (10, "Apache-2.0", "header"), (11, "Apache-2.0", "header"), (12, "MIT", "name"), (13, "GPL-2.0", "identifier"),
        (13, "MIT", "identifier"), (14, "LGPL-2.1", "notice"), (15, "MPL-2.0", "header"), (16, "all rights reserved", "notice"),
        (17, "ISC", "text"), (18, "CC0-1.0", "notice"), (19, "Unlicense", "notice"),
    ]


def test_notices_as_projects_write_them(spark):
    bsd = ["bsd-use", "bsd-source", "bsd-binary", "bsd-names"]
    university = SENTENCES["bsd-names"].replace("the copyright holder", "the University of Somewhere, Inc")
    texts = [
        (20, "# Project\n\nThis project is licensed under the MIT License - see the LICENSE file for details."),
        (21, "This project is licensed under the Apache License 2.0 - see the [LICENSE.md](LICENSE.md) file for details\n"),
        (22, ".\n\n".join([*(SENTENCES[k] for k in bsd[:3]), university]) + "."),
        (23, ".\n\n".join(SENTENCES[k] for k in [*bsd[:3], "bsd-advertising", "bsd-names"]) + "."),
        (24, f"{SENTENCES['zlib-warranty']}. In no event will the authors be held liable.\n\n{SENTENCES['zlib-grant']}\n\n1. The origin"),
        (25, "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file)"),
        (26, " * This program and the accompanying materials are made\n * available under the terms of the Eclipse Public License 2.0\n * which is available at https://www.eclipse.org/legal/epl-2.0/\n *\n"),
        (27, "People see the MIT License for details of a licence."),
    ]
    assert found(spark, texts) == [
        (20, "MIT", "notice"), (21, "Apache-2.0", "notice"), (22, "BSD-3-Clause", "text"), (23, "BSD-4-Clause", "text"), (24, "Zlib", "text"),
        (25, "BSL-1.0", "notice"), (26, "EPL-2.0", "header"),
    ]


def test_repeated_rows_null_ids_and_empty_table(spark):
    line = "Released under the MIT License."
    assert found(spark, [(1, line), (1, line), (None, line)]) == [(1, "MIT", "notice"), (None, "MIT", "notice")]
    assert found(spark, []) == []


def test_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    lines = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.",
             "This work is licensed under the GNU General Public License, version 3.", "All rights reserved."]
    want = docs.where(F.arrays_overlap(F.split("text", "\n"), F.array(*map(F.lit, lines))))
    assert {r.id for r in find_licences(docs).collect()} == {r.doc_id for r in want.collect()}
