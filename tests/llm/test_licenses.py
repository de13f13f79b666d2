"""Licence detection and inheritance on a small made-up tree of files."""

from pathlib import Path

from revtide.llm.licenses import FULL_TEXTS, TEMPLATES, license_scan, necessary_terms

APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
# Ordinary prose and code, so that common words are common.
PROSE = [
    (f"src/{k}.txt", f"If you use this file or a copy of it, it may not be the one that you can find at the end of the text {k}.\nMit der Zeit")
    for k in range(60)
]


def scan(spark, rows):
    files = spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, line int")
    out = license_scan(spark, files).collect()
    assert len(out) == len({r["path"] for r in out})
    return {r["path"]: (r["license"], r["evidence"], r["directory"]) for r in out}


def test_statements_and_inheritance(spark):
    filler = "some plain words about nothing at all\n" * 50
    rows = [
        ("LICENSE", TEMPLATES["MIT"]),
        ("a/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        ("a/b/one.py", filler + "# This work is licensed under the GNU General Public License, version 3.\n" + filler),
        ("a/b/two.py", filler),
        ("c/three.py", filler + "released by someone"),
        ("c/three.py", filler),
        ("top.py", None),
        ("ab/x.py", ""),
        (None, filler),
    ]
    assert scan(spark, rows) == {
        "LICENSE": ("MIT", "statement", None),
        "a/LICENSE.txt": ("Apache-2.0", "statement", None),
        "a/b/one.py": ("GPL-3.0", "statement", None),
        "a/b/two.py": ("Apache-2.0", "inherited", "a"),
        "c/three.py": ("MIT", "inherited", ""),
        "top.py": ("MIT", "inherited", ""),
        "ab/x.py": ("MIT", "inherited", ""),
        "": ("MIT", "inherited", ""),
    }


def test_every_template_finds_itself(spark):
    rows = [(f"x-{name}.c", f"// {text}") for name, text in TEMPLATES.items()] + [(f"{k}.c", "other text") for k in range(30)]
    found = scan(spark, rows)
    assert {name: found[f"x-{name}.c"][0] for name in TEMPLATES} == {name: name for name in TEMPLATES}
    assert all(found[f"{k}.c"] == (None, None, None) for k in range(30))


def test_empty_table_and_necessary_terms(spark):
    assert scan(spark, []) == {}
    assert necessary_terms({"x": {"a": 0.8, "b": 0.6}}, 0.7) == {"a"}
    assert necessary_terms({"x": {"a": 0.8, "b": 0.6}}, 0.5) == {"a", "b"}


def full(name):
    return (FULL_TEXTS / f"{name}.txt").read_text()


def test_licence_files_with_the_full_text(spark):
    names = sorted(p.stem for p in Path(FULL_TEXTS).glob("*.txt"))
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0"} <= set(names)
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2019 Jo Example and others\n\n{full(name)}") for name in names]
    found = scan(spark, rows + [(f"{name}/src/main.c", "int main() {}") for name in names] + PROSE)
    assert {name: found[f"{name}/LICENSE"][:2] for name in names} == {name: (name, "statement") for name in names}
    assert {name: found[f"{name}/src/main.c"] for name in names} == {name: (name, "inherited", name) for name in names}


def test_headers_tags_and_titles_in_source_files(spark):
    def commented(text):
        return "/* Copyright 2019 Jo Example\n" + "".join(f" * {line}\n" for line in text.splitlines()) + " */\nint main() { return run(1, 2); }"

    expected = {
        "Apache-2.0": [commented(APACHE), "# " + " ".join(APACHE.split("\n")[:2])],
        "GPL-3.0": [commented(GPL), "# " + GPL.replace("\n", " "), "# SPDX-License-Identifier: GPL-3.0-or-later"],
        "GPL-2.0": [commented(GPL.replace("version 3", "version 2"))],
        "MIT": [commented(full("MIT")), "MIT License", "/* SPDX-License-Identifier: MIT */", "// SPDX-License-Identifier: (Zlib OR MIT)"],
        "BSD-2-Clause": [commented(full("BSD-2-Clause"))],
        "BSD-3-Clause": [commented(full("BSD-3-Clause"))],
        None: ["# SPDX-License-Identifier: Zlib", "License", "see the license file"],
    }
    rows = {f"{name}-{k}.c": (name, text) for name, texts in expected.items() for k, text in enumerate(texts)}
    found = scan(spark, [(path, text) for path, (_, text) in rows.items()] + PROSE)
    assert {path: found[path][0] for path in rows} == {path: name for path, (name, _) in rows.items()}
    assert all(found[path] == (None, None, None) for path, _ in PROSE)
