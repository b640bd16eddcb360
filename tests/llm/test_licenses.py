"""Notices in files and licenses inherited from the directories above."""

from __future__ import annotations

from peoplestar.llm.licenses import own_licenses, scan_licenses


def test_own_notice_first_then_the_nearest_directory(spark):
    # made-up files
    rows = [("LICENSE", "MIT License\n\nPermission is hereby granted"), ("a/x.py", "import os"), ("a/b/COPYING", "GNU General Public License version 3"),
            ("a/b/c/y.py", "pass"), ("a/b/z.py", "# Licensed under the Apache License, Version 2.0.\npass"), ("a/n.txt", None), (None, "text"),
            ("a/w.md", "You may license a dog"), ("a/b/COPYING.old", "Licensed under Creative Commons")]
    files = spark.createDataFrame(rows, "path string, text string")
    found = {r["path"]: (r["license"], r["origin"]) for r in scan_licenses(files).collect()}
    assert found["a/x.py"] == found["a/n.txt"] == found["a/w.md"] == ("MIT", "LICENSE")
    assert found["a/b/c/y.py"] == ("GPL-3.0", "a/b/COPYING")
    assert found["a/b/z.py"] == ("Apache-2.0", "a/b/z.py")
    assert found[None] == (None, None) and len(found) == len(rows)
    assert scan_licenses(files.where("false")).count() == 0


BSD = """Copyright (c) 1994, The Regents of the University. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:

1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""
NAMES = """
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""


def test_usual_tags_headers_and_license_files(spark):
    gpl = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version %s of the License, or
# (at your option) any later version.
#
import os"""
    isc = """Copyright (c) 2020 A. Writer

Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    texts = {
        "// SPDX-License-Identifier: MIT\nint x;": "MIT", "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-3.0-or-later */": "GPL-3.0", "# SPDX-License-Identifier: MIT OR Apache-2.0\n": "MIT OR Apache-2.0",
        "BSD 3-Clause License": "BSD-3-Clause", gpl % 2: "GPL-2.0", gpl % 3: "GPL-3.0", isc: "ISC",
        BSD % "": "BSD-2-Clause", BSD % NAMES: "BSD-3-Clause", "/*\n * " + (BSD % NAMES).replace("\n", "\n * ") + "/\nint x;": "BSD-3-Clause",
        "   GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Everyone is permitted to copy": "GPL-3.0",
        "   GNU GENERAL PUBLIC LICENSE\n     Version 1, February 1989\n\n Everyone is permitted to copy": "GPL-1.0",
        "      Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS": "Apache-2.0",
        "The owner of the dog has to renew the license of the dog in the town hall, and the clerk of the town is to file it.": None}
    files = spark.createDataFrame(list(texts.items()), "path string, expected string").selectExpr("path", "path AS text")
    found = {r["path"]: r["license"] for r in own_licenses(files).collect()}
    assert {text: found.get(text) for text in texts} == texts


def test_licenses_with_similar_names(spark):
    texts = {
        "Creative Commons Attribution-ShareAlike 4.0 International Public License": "CC-BY-SA-4.0",
        "Creative Commons Attribution 4.0 International Public License": "CC-BY-4.0",
        "# This work is licensed under Creative Commons Attribution-NonCommercial 4.0": "CC-BY-NC-4.0",
        "Licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "// Licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Eclipse Public License 2.0": "EPL-2.0", "Eclipse Public License - v 1.0": "EPL-1.0",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0", "zlib License": "Zlib", "The Unlicense": "Unlicense",
        "Boost Software License - Version 1.0 - August 17th, 2003": "BSL-1.0", "EUROPEAN UNION PUBLIC LICENCE v. 1.2": "EUPL-1.2",
        "MIT License": "MIT", "ISC License": "ISC"}
    files = spark.createDataFrame([(text,) for text in texts], "path string").selectExpr("path", "path AS text")
    found = {r["path"]: r["license"] for r in own_licenses(files).collect()}
    assert {text: found.get(text) for text in texts} == texts
