"""Quality and language: accuracy on documents held out from learning, and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import language, quality
from rivulet.llm.support import held_out
from rivulet.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.1")


def test_held_out_quality(spark, tables):
    found = quality.document_quality(spark, tables).where("held_out")
    rows = found.join(read_table(spark, tables, "labels"), "doc_id").groupBy("quality", "predicted").count().collect()
    n = {(r.quality, r.predicted): r["count"] for r in rows}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.98
    assert n[0, 0] / (n[0, 0] + n.get((0, 1), 0)) > 0.85


def test_held_out_language(spark, tables):
    found = language.document_language(spark, tables).where("held_out")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert found.join(read_table(spark, tables, "documents").select("doc_id", "lang"), "doc_id").select(right).first()[0] > 0.99


def test_pieces_of_a_long_text_score_alike(monkeypatch):
    rng = np.random.default_rng(2)
    texts = [rng.integers(32, 120, n).astype(np.uint8).tobytes() for n in (0, 3, 16, 17, 40_000)]
    network = quality.train([b"good words", b"### bad ###"] * 10, np.array([1, 0] * 10), steps=30)
    whole = network.score(texts)
    monkeypatch.setattr(quality, "PIECE_BLOCKS", 16)
    assert np.allclose(network.score(texts), whole)
    assert ((whole >= 0) & (whole <= 1)).all()


def test_quality_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (2, "text", 7), (None, "text", 8)], "doc_id long, text string, quality_score int")
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    kept = quality.without_poor_documents(docs, none)
    assert kept.columns == docs.columns and kept.count() == 4
    assert quality.without_poor_documents(docs.limit(0), none).count() == 0


def test_language_of_odd_tables(spark):
    texts = ["the cat and the dog", "der Hund und die Katze"]
    rows = [(i, texts[i % 2] * (1 + i % 3), ["en", "de"][i % 2]) for i in range(40)]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 + !!", None), (92, "", None), (93, "die Katze", None)], "doc_id long, text string, lang string")
    model = language.learn(docs, ~held_out(F.col("doc_id"), 5, 0))
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in (90, 91, 92, 93, 0, 1)] == ["und", "und", "und", "de", "en", "de"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.learn(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_scores_equal_a_plain_convolution():
    """Every filter slides over every pair of neighbouring blocks, one at a time."""
    network = quality.train([b"good words", b"### bad ###"] * 10, np.array([1, 0] * 10), steps=30)
    texts = [b"", b"x", "é good ### words".encode() * 7, bytes(range(256)) * 3]
    for text, score in zip(texts, network.score(texts)):
        padded = text + b"\0" * (max(16, -(-len(text) // 8) * 8) - len(text))
        best = [-np.inf] * len(network.bias)
        for start in range(0, len(padded) - 8, 8):
            for f in range(len(best)):
                found = 0.0
                for i, byte in enumerate(padded[start : start + 16]):
                    weights = network.filters[i // 8].reshape(8, -1, len(best))[i % 8, :, f]
                    found += float(network.embed[byte] @ weights)
                best[f] = max(best[f], found)
        total = sum(np.tanh(b + a) * w for b, a, w in zip(best, network.bias, network.out)) + network.prior
        assert abs(1 / (1 + np.exp(-total)) - score) < 1e-4


def test_languages_equal_a_plain_average_of_subwords():
    model = language.train([b"the cat", b"der hund", b"the dog", b"die katze"] * 5, ["en", "de"] * 10, epochs=2)

    def row(subword):
        value = 0
        for byte in subword:
            value = (value * 0x01000193 ^ byte) % 2**32
        return (value * 0x9E3779B1) % 2**32 >> 16

    for text in (b"The cat, the hat!", "Größe 12 o".encode(), b"a", b"."):
        folded = [b for b in b" " + text + b" "]
        folded = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in folded)
        found = []
        for size in (2, 3, 4):
            for i in range(len(folded) - size + 1):
                subword = folded[i : i + size]
                # A space may stand at one end only, or at both ends of a short word.
                if b" " in subword[1:-1] or not subword.strip():
                    continue
                found.append(row(subword))
        want = np.mean([model.table[r, :-1] for r in found], axis=0) + model.bias if found else model.bias
        assert np.allclose(model.logits([text])[0], want, atol=1e-5)
