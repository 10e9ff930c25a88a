"""Repeated passages and licence notices."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import repeats
from rivulet.llm.licences import TEMPLATES, TemplateMatcher, scan


def cut_slowly(texts, n=repeats.BYTES.length):
    """What is left of each text, and the ranges cut, by counting every string."""
    seen = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    for t in texts:
        marks = bytearray(len(t))
        for i in range(len(t) - n + 1):
            if seen[t[i : i + n]] > 1:
                marks[i : i + n] = b"\1" * n
        edges = [i for i in range(len(t) + 1) if (i and marks[i - 1]) != (i < len(t) and marks[i])]
        yield bytes(c for c, m in zip(t, marks) if not m), list(zip(edges[::2], edges[1::2]))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    invent = lambda n: "".join(rng.choice("abcdefghijklmnop éü") for _ in range(n))
    passages = [invent(n) for n in (370, 390, 400, 420, 700, 1500)]
    made = ["", None, "a" * 1000, "ab" * 450, "x" * 399, "x" * 399, "y" * 400, "y" * 400, invent(2000)]
    for _ in range(70):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(passages)
            parts += [invent(rng.choice([0, rng.randint(1, 300)])), passage[rng.choice([0, rng.randint(0, 50)]) :]]
        made.append("".join(parts))
    return made + made[20:23]


def test_exactly_the_repeated_strings_go(spark, texts):
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.row.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, (kept, ranges) in enumerate(cut_slowly([(t or "").encode() for t in texts])):
        assert b"".join(map(bytes, got[i].kept)) == kept
        assert [(r.start, r.end) for r in got[i].removed] == ranges
        assert got[i].row.kept == "k"


def test_a_passage_that_goes_on_differently_everywhere_forms_no_large_group(spark):
    rng = random.Random(11)
    invent = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)).encode()
    ends = [(i, 500, 1, b"p" * 64, invent(64)) for i in range(5000)]
    flanks = spark.createDataFrame(ends, "key long, at int, anchor long, left binary, right binary")
    different = repeats.windows(flanks, repeats.BYTES).select("middle", "window").distinct()
    assert different.groupBy("middle").count().agg({"count": "max"}).first()[0] < 1000


def test_full_shards_settle_the_same_windows(spark, monkeypatch):
    rng = random.Random(12)
    invent = lambda n: bytes(rng.choice(b"aab") for _ in range(n))
    flanks = spark.createDataFrame([(i, 500, i % 3, b"p" * 60 + invent(4), invent(5) + b"q" * 59) for i in range(60)], "key long, at int, anchor long, left binary, right binary")
    different = repeats.windows(flanks, repeats.BYTES).groupBy("depth", "middle", "window", "left", "right").agg(F.count("*").alias("n"))
    batches = different.orderBy("depth", "middle").toArrow().to_batches(max_chunksize=7)
    settled = lambda: sorted(tuple(row.values()) for b in repeats._shared_rows(iter(batches), repeats.BYTES) for row in b.to_pylist())
    at_once = settled()
    monkeypatch.setattr(repeats, "SHARD_SYMBOLS", 1)
    assert at_once and settled() == at_once


def test_every_reach_is_in_one_range():
    for flank in (0, 1, 2, 3, 16, 64, 65):
        ranges = repeats.reach_ranges(flank)
        assert [r for low, high in ranges for r in range(low, high + 1)] == list(range(flank + 1))


def test_pieces_of_a_long_text_give_the_same_anchors(monkeypatch):
    rng = random.Random(5)
    text = bytes(rng.randrange(97, 123) for _ in range(5000))
    whole = [x.tolist() for x in repeats.anchors(np.frombuffer(text, np.uint8))]
    monkeypatch.setattr(repeats, "PIECE", 700)
    assert [x.tolist() for x in repeats.anchors(np.frombuffer(text, np.uint8))] == whole


def test_exactly_the_repeated_words_go(spark):
    rng = random.Random(7)
    invent = lambda n: [rng.choice(["the", "é", "oak", "b.", "c", "Ü"]) for _ in range(n)]
    passages = [invent(n) for n in (49, 51, 52, 90, 300)]
    made = [None, "", " \n", " ".join(["a"] * 200), " ".join(invent(50)), "x" * 5000]
    for _ in range(60):
        words = [w for _ in range(rng.randint(1, 3)) for w in invent(rng.choice([0, 1, 40])) + rng.choice(passages)[rng.choice([0, 2]) :]]
        made.append("".join((w.upper() if rng.random() < 0.1 and w.isascii() else w) + rng.choice([" ", "\n", " \t"]) for w in words))
    docs = spark.createDataFrame(list(enumerate(made * 1)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeats.without_repeats(docs, repeats.WORDS).collect()}

    words = [[w.lower() if w.isascii() else w for w in re.findall("[^ \t-\r]+", t or "")] for t in made]
    seen = Counter(tuple(w[i : i + 51]) for w in words for i in range(len(w) - 50))
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 50) if seen[tuple(w[k : k + 51])] > 1 for j in range(k, k + 51)}
        left = [x for j, x in enumerate(re.findall("[^ \t-\r]+", made[i] or "")) if j not in gone]
        assert re.findall("[^ \t-\r]+", got[i] or "") == left
        if not gone:
            assert got[i] == made[i]


def test_texts_keep_whole_characters(spark):
    passage = "é" * 300 + "xyz" * 40
    docs = spark.createDataFrame([(1, "a" + passage + "end"), (1, "bb" + passage), (2, None), (None, "")], "doc_id long, text string")
    got = [tuple(r) for r in repeats.without_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, "aend"), (1, "bb"), (2, None), (None, "")], key=str)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_licence_notices(spark):
    mit = TEMPLATES[0][1]
    rows = [
        (1, "Some prose.\nReleased under the MIT License.\nMore prose."),
        (2, mit.replace("free of charge", "at no cost").replace(" ", "\n")),
        (3, "The permission of the license to use this software is hereby a subject of prose."),
        (4, None),
        (5, ""),
        (6, "MIT"),
        (7, "Licensed under the Apache License, Version 2.0. " * 2 + "x " * 5000 + "Licensed under CC BY-NC 4.0."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.licence): r for r in scan(docs).collect()}
    assert set(got) == {(1, "MIT"), (2, "MIT"), (7, "Apache-2.0"), (7, "CC-BY-NC-4.0")}
    assert got[1, "MIT"].score == 1.0 and got[1, "MIT"].word == 2
    assert 0.8 <= got[2, "MIT"].score < 1
    assert scan(docs, templates=[("X", "one")]).count() == 0


@pytest.mark.parametrize(
    "licence, notice",
    [
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
        ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"),
        ("CC-BY-NC-ND-3.0", "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License"),
        ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
        ("CC-BY-SA-3.0", "Available under the CC BY-SA 3.0 licence"),
        ("CC-BY", "distributed under the terms of the Creative Commons Attribution License, which permits unrestricted use"),
        ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
        ("CC0-1.0", "Released under CC0."),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
        ("GPL", "This work is licensed under the GNU General Public License."),
        ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
        ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
        ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
        ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
        ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
        ("LGPL-3.0", "Licensed under the LGPLv3"),
        ("BSD", "Released under the BSD License"),
        ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
        ("MIT", "Distributed under the terms of the MIT licence"),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("Unlicense", "Released under the Unlicense"),
        ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
        ("MPL-1.1", "Licensed under the Mozilla Public License, Version 1.1"),
    ],
)
def test_a_notice_names_its_own_licence_only(licence, notice):
    matcher = TemplateMatcher(TEMPLATES, 0.8)
    assert [name for name, *_ in matcher.matches(f"Some prose before. {notice} More prose follows it.")] == [licence]


def test_every_template_is_nearest_to_its_own_licence():
    matcher = TemplateMatcher(TEMPLATES, 0.8)
    assert [(licence, t) for licence, t in TEMPLATES if [m[0] for m in matcher.matches(t)] != [licence]] == []
