"""All stages of the corpus pipeline, one after another, over odd rows."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, ids string, `row` int"


def _run(spark, folder, docs, labels=()):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_odd_documents_go_through_all_stages(spark, workdir):
    # Made-up texts: copies, near copies, a shared passage, and rows that lack things.
    rng = random.Random(2)
    invent = lambda n: " ".join("".join(rng.choices("abdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(n))
    passage, copied = invent(55), invent(400)
    texts = {1: copied, 2: copied, 3: copied.replace(" ", "  "), 10: f"{invent(200)} {passage} {invent(150)}", 11: f"{invent(180)} {passage}"}
    texts |= {20 + i: invent(rng.randint(50, 300)) for i in range(20)} | {50: "", 51: None, 52: " \n", 53: "short"}
    rows = [(i, t, "en", f"s{i % 3}", 0, "clash", 1) for i, t in texts.items()]
    rows += [(None, invent(60), None, None, None, None, None), (60, invent(60), None, None, None, None, None)]
    got = _run(spark, workdir, rows)
    decoded = {}
    for r in got:
        decoded.setdefault(r.doc_id, r.decoded)
    assert {1, 2, 3} & decoded.keys() == {1}
    # Decoding puts spaces and word ends between the parts of a word.
    whole = lambda text: "".join(text.replace("</w>", "").split())
    assert all(whole(passage) not in whole(d) for d in decoded.values())
    # Nothing else is cut: what is left is the text itself.
    assert all(whole(decoded[i]) == whole(texts[i]) for i in decoded.keys() & set(range(20, 40)))
    assert len(decoded.keys() & set(range(20, 40))) > 10


def test_no_documents(spark, workdir):
    assert _run(spark, workdir, []) == []
