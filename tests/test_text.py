from pyspark.sql import functions as F

from rivulet.functions.text import space_fields, strict_int, word_tokens
from rivulet.plans.line_jobs import socket_word_count_batch, tokens


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_word_tokens_edges(spark):
    got = _apply(spark, word_tokens, ["To be, to", "", "...", ",abc,", "café Ünï 42_x", "a  b   "])
    assert got == [
        ["to", "be", "to"],
        [""],
        [],
        ["", "abc"],
        ["caf", "n", "42_x"],
        ["a", "b"],
    ]


def test_space_fields_edges(spark):
    got = _apply(spark, space_fields, ["812 add t91", "1  x", "a b  ", "", "   ", " lead"])
    assert got == [["812", "add", "t91"], ["1", "", "x"], ["a", "b"], [""], [], ["", "lead"]]


def test_strict_int(spark):
    got = _apply(spark, strict_int, ["12", "-7", "+7", " 7", "7.0", "2147483647", "2147483648", "", "x"])
    assert got == [12, -7, None, None, None, 2147483647, None, None, None]


def test_running_word_count_example(spark):
    lines = spark.createDataFrame([(1, "To be, to"), (2, "TO")], "line_id bigint, line string")
    toks = tokens(lines)
    from rivulet.operators.running import running_count

    out = running_count(toks, ["word"], ["line_id", "pos"], [F.col("line_id")])
    rows = sorted((r.line_id, r.pos, r.word, r.running_count) for r in out.collect())
    assert rows == [(1, 0, "to", 1), (1, 1, "be", 1), (1, 2, "to", 2), (2, 0, "to", 3)]


def test_batch_word_count_runs(spark, sf_dir):
    assert socket_word_count_batch(spark, sf_dir).filter("running_count < 1").count() == 0


def test_sequences(spark):
    from rivulet.sources.sequences import sequence_table

    assert [r.line for r in sequence_table(spark, 8, cycle=6).orderBy("seq").collect()] == ["1", "2", "3", "4", "5", "6", "1", "2"]
    assert sequence_table(spark, 10000).agg(F.max(F.col("line").cast("int"))).first()[0] == 10000


def test_stamp_epoch_seconds(spark):
    from rivulet.functions.time import stamp_epoch_seconds

    got = _apply(spark, stamp_epoch_seconds, ["20200804102400", "20200230000000", "2020080410240", "2020080410240x",
                                              "20201301000000", "19700101000000", ""])
    assert got == [1596536640, None, None, None, None, 0, None]
