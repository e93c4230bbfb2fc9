import re

from remitlake.llm import licenses

BSD = """ * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
 * and the following disclaimer. """
BINARY = """2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
 * disclaimer in the documentation and/or other materials provided with the distribution. """
ADVERTS = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: ... "
NAMES = "Neither the name of the owner nor the names of its contributors may be used to endorse or promote products derived from it. "
END = "THIS SOFTWARE IS PROVIDED BY THE OWNER \"AS IS\". "
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of "
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

# Texts made up for the test, with the labels expected of the rules.
CASES = [
    ("Released under the MIT License.", ["mit"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3"]),
    ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
    ("GNU Lesser General Public License v2.1 and the Apache License, Version 2.0", ["apache-2", "lgpl-2-1"]),
    ("Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.", ["cc-by-nc", "cc-by-nc"]),
    ("er ging mit der license nach hause, apache and general public", []),
    (BSD + END, ["bsd-1-clause"]), (BSD + BINARY + END, ["bsd-2-clause"]), (BSD + BINARY + NAMES + END, ["bsd-3-clause"]),
    (BSD + BINARY + ADVERTS + NAMES + END, ["bsd-4-clause"]), (BSD[:55], ["bsd"]),
    (MIT + "this software", ["mit"]), (MIT + "the Font Software", ["ofl-1"]),
    (ISC + ", provided that the above copyright notice appears.", ["isc"]), (ISC + ". THE SOFTWARE IS PROVIDED", ["bsd-0-clause"]),
    ("", []), (None, []), ("ünder thé MIT licenseé", []),
]


def test_labels_and_suppression(documents):
    table = documents([(i, text, None, None) for i, (text, _) in enumerate(CASES)] + [(0, CASES[0][0], None, None)])
    got = licenses.detect(table).collect()
    assert len(got) == len(CASES) + 1
    for row in got:
        assert sorted(d["label"] for d in row["detections"]) == CASES[row["doc_id"]][1], CASES[row["doc_id"]]


def test_phrases_equal_a_word_by_word_search(spark, documents, data_root):
    texts = [r["text"] for name in ("odd", "sf0.01") for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").collect()]
    texts += ["cc by nc cc-by-nc under\nthe  MIT license", "x under the mit license version 2", "Apache License Version 2 apache license, version 2!"] * 2
    got = {r["doc_id"]: r for r in licenses.detect(documents([(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at: at + len(phrase.split())] == phrase.split()]
        at = [p for p, _ in places]
        row = got[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(words), len(places), min(at, default=None), max(at, default=None), sorted({x for _, x in places})), text[:200]


def example(pattern):
    """A text that a rule's pattern matches: without its optional parts, and with the first of its alternatives."""
    pattern = re.sub(r"\.\{0,\d+\}\? ?", "", pattern)
    while re.search(r"\(\?:[^()]*\)", pattern):
        pattern = re.sub(r"\(\?:([^()|]*)[^()]*\)(\?)?", lambda m: "" if m[2] else m[1], pattern)
    return re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r".\?", "", pattern))


def test_every_rule_finds_its_own_example(spark, documents):
    """A longer or more telling rule may hide it, but must then give a label itself."""
    rules = licenses.rules(spark).collect()
    texts = [example(r["pattern"].removeprefix(" ").removesuffix("(?= )")) for r in rules]
    assert all(re.search(r["pattern"], f" {t} ") and (r["keyword"] in t) for r, t in zip(rules, texts)), [
        (r["pattern"], t) for r, t in zip(rules, texts) if not re.search(r["pattern"], f" {t} ") or r["keyword"] not in t]
    got = {r["doc_id"]: {d["label"] for d in r["detections"]} for r in licenses.detect(documents([(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    other = [(r["label"], texts[i], got[i]) for i, r in enumerate(rules) if r["label"] not in got[i]]
    assert all(found for *_, found in other) and len(other) < len(rules) / 20, other


def test_empty_table(documents):
    assert licenses.detect(documents([])).count() == 0
