"""Licences named in files, and those inherited from directories."""

from __future__ import annotations

import textwrap

from tests.llm.corpus import table
from trendlake.llm.license_texts import LICENSE_TEXTS
from trendlake.llm.licenses import license_scan, site_paths

FILES = {
    "LICENSE": LICENSE_TEXTS["MIT"][2],
    "readme.md": "How to use this tool and what it is good for.",
    "src/main.py": "print('hello')\n" * 50,
    "lib/COPYING": "Copyright the authors\n\n" + LICENSE_TEXTS["GPL-3.0-only"][1],
    "lib/deep/er/a.c": "int main(void) { return 0; }",
    "lib/deep/b.c": "/* Licensed under the Apache License, Version 2.0. */\nint x;",
}


def test_own_and_inherited_licences(spark):
    found = {r["path"]: (r["license"], r["inherited_from"]) for r in license_scan(table(spark, list(FILES.items()), "path string, text string")).collect()}
    assert found == {
        "LICENSE": ("MIT", None), "readme.md": ("MIT", ""), "src/main.py": ("MIT", ""),
        "lib/COPYING": ("GPL-3.0-only", None), "lib/deep/b.c": ("Apache-2.0", None), "lib/deep/er/a.c": ("Apache-2.0", "lib/deep"),
    }


def test_wrapped_licence_texts(spark):
    mit, apache = LICENSE_TEXTS["MIT"][2], LICENSE_TEXTS["Apache-2.0"][1]
    notice = LICENSE_TEXTS["MIT"][1]
    files = {
        "a/LICENSE": "Copyright the authors\n\n" + textwrap.fill(mit, 72) + "\n\nNo warranty.",
        "b/x.py": textwrap.indent(textwrap.fill(apache, 70), "# ") + "\nimport os\n" + "print(os.name)\n" * 60,
        "c/x.c": "/*\n" + textwrap.indent(textwrap.fill(mit, 70), " * ") + "\n */\n" + "int next(int x);\n" * 60,
        "d/x.js": f"// {notice}\n" + "let value = other;\n" * 60,
        "e/page": '<p>Licensed under the <a href="/terms">Apache License</a>, Version 2.0.</p>' + "<p>Other words follow here.</p>" * 9,
        "f/x.py": "import os\n" * 60,
    }
    found = {r["path"][0]: r["license"] for r in license_scan(table(spark, list(files.items()), "path string, text string")).collect()}
    assert found == {"a": "MIT", "b": "Apache-2.0", "c": "MIT", "d": "MIT", "e": "Apache-2.0", "f": None}


def test_home_pages_cover_their_own_site_only(spark):
    mit, apache = LICENSE_TEXTS["MIT"][1], LICENSE_TEXTS["Apache-2.0"][0]
    pages = {
        "http://one.example/": mit, "http://one.example/a/b": "Words.", "https://two.example?x=1/2": apache, "https://two.example/c": "Words.",
        "http://three.example/d": "Words.", "http://three.example/docs/": mit, "http://three.example/docs/e#top": "Words.", "": mit, None: "Words.",
    }
    files = site_paths(table(spark, [(i, url, text) for i, (url, text) in enumerate(pages.items())], "page_id long, url string, html string"))
    found = {r["path"]: r["license"] for r in license_scan(files).collect()}
    assert found == {
        "one.example/index": "MIT", "one.example/a/b": "MIT", "two.example/index": "Apache-2.0", "two.example/c": "Apache-2.0",
        "three.example/d": None, "three.example/docs/index": "MIT", "three.example/docs/e": "MIT", None: found[None],
    }


BSD = """Copyright (c) 2020 A Name

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
"""
ENDORSE = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GNU = """This {what} is free software: you can redistribute it and/or modify
it under the terms of the GNU {kind}General Public License as published by
the Free Software Foundation, {version}.
"""


def test_variants_and_several_licence_files(spark):
    later = "either version {} of the License, or (at your option) any later version"
    files = {
        "a/LICENSE": BSD, "b/LICENSE": BSD + ENDORSE, "c/x.py": GNU.format(what="program", kind="", version=later.format(3)),
        "d/x.py": GNU.format(what="library", kind="Lesser ", version=later.format(2.1)), "e/x.py": GNU.format(what="program", kind="", version="version 3 of the License"),
        "f/LICENSE-MIT": "Licensed under the MIT license.", "f/LICENSE-APACHE": "Licensed under the Apache License, Version 2.0.", "f/main.rs": "fn main() {}",
    }
    rows = table(spark, [(i, p, t) for i, (p, t) in enumerate(files.items())], "page_id int, path string, text string")
    found = license_scan(rows, ["page_id"])
    assert found.columns == ["page_id", "path", "license", "cosine", "inherited_from"]
    assert {r["path"]: r["license"] for r in found.collect()} == {
        "a/LICENSE": "BSD-2-Clause", "b/LICENSE": "BSD-3-Clause", "c/x.py": "GPL-3.0-or-later", "d/x.py": "LGPL-2.1-or-later", "e/x.py": "GPL-3.0-only",
        "f/LICENSE-MIT": "MIT", "f/LICENSE-APACHE": "Apache-2.0", "f/main.rs": "Apache-2.0 OR MIT",
    }
