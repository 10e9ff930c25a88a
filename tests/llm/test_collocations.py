"""Collocations, held against counting every phrase."""

import os
import re
from collections import Counter

import numpy as np
import pytest

from rivulet.llm.collocations import collocations, filter_blocks, merged_block, restored

LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "lang string, text string, id int, f long, n long"


def every_phrase(docs, least, most):
    counts, n = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    dropped = set()
    for (lang, *words), a in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i : i + size])
                if a >= counts[part]:
                    dropped.add(part)
    rows = {}
    for phrase in found.keys() - dropped:
        lang, *words = phrase
        a, cuts = found[phrase], []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000 * a * n[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
        for lang, of_lang in rows.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(of_lang)[:most], 1)
    }


@pytest.mark.parametrize("folder, least, most", [("sf0.01", 100, 2000), ("odd", 20, 300)])
def test_equals_counting_every_phrase(spark, data_root, folder, least, most):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    want = every_phrase([(r.lang, r.text) for r in docs.select("lang", "text").collect()], least, most)
    rows = [tuple(r) for r in collocations(docs, least, most).collect()]
    assert len(want) > 50 and len(rows) == len(want)
    assert set(rows) == want


def test_odd_rows(spark):
    # Made-up rows: repeats, no language, pieces, odd spaces, other alphabets and a long text.
    docs = [("en", "New York, new\tYORK  city. york\nnew")] * 3 + [(None, "a b a b a b"), ("und", "a b"), ("en", None), ("en", ""), ("en", " .,! ")]
    docs += [("ru", "Это было. это было   x"), ("ru", "Это было"), ("en", "x y z " * 100_000)]
    got = {tuple(r) for r in collocations(spark.createDataFrame([(*d, 0, 0, 0) for d in docs], DOCS), 2, 50).collect()}
    assert got == every_phrase(docs, 2, 50)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_filters_give_back_what_was_counted():
    rng = np.random.default_rng(5)
    for bits in (0, 3, 9):
        shards = [rng.integers(0, 2**64, 50, dtype=np.uint64)[rng.integers(0, 50, n)] for n in (400, 1, 0, 90)]
        blocks = {}
        for shard in shards:
            for quotient, remainders, counts in filter_blocks(shard, bits):
                blocks.setdefault(quotient, []).append((remainders, counts))
        got = {}
        for quotient, parts in blocks.items():
            remainders, counts = merged_block(*map(list, zip(*parts)))
            pairs = restored(remainders | np.uint64(quotient << (64 - bits) if bits else 0))
            got |= dict(zip(pairs.tolist(), counts.tolist()))
        assert got == Counter(np.concatenate(shards).tolist())
