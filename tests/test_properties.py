"""Round-trip properties over generated rows with nulls, quotes, separators
and non-ASCII text (each example is one DataFrame of many rows)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.formats import word_rows
from rivulet.formats.json_rows import to_json_keep_nulls
from tests.helpers import collect

TEXT = st.one_of(st.just("null"), st.text(alphabet=st.sampled_from(list('aZ ,"|;\\üé€\t')), max_size=8))
WORD = st.one_of(st.none(), TEXT)
ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.tuples(WORD, WORD)), st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))),
    min_size=1,
    max_size=40,
)
SCHEMA = "path string, line_no bigint, c1 struct<word:string,upper_word:string>, word_len int"
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [("/p", i, None if c1 is None else {"word": c1[0], "upper_word": c1[1]}, n) for i, (c1, n) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


@SETTINGS
@given(rows=ROWS)
def test_nested_csv_round_trip(spark, rows):
    df = _frame(spark, rows)
    encoded = word_rows.encode_word_csv(df)
    fits = encoded.filter(F.col("reason").isNull())
    back = word_rows.decode_word_csv(fits.select("path", "line_no", "line"))
    assert back.filter(F.col("reason").isNotNull()).count() == 0
    # The format cannot tell an empty child from a null one.
    expected = fits.select(
        "path",
        "line_no",
        F.when(
            F.col("c1").isNotNull(),
            F.struct(F.nullif("c1.word", F.lit("")).alias("word"), F.nullif("c1.upper_word", F.lit("")).alias("upper_word")),
        ).alias("c1"),
        "word_len",
    )
    assert collect(back.drop("reason")) == collect(expected)


@SETTINGS
@given(rows=ROWS)
def test_json_round_trip(spark, rows):
    df = _frame(spark, rows)
    lines = df.select("path", "line_no", to_json_keep_nulls(F.struct("c1", "word_len")).alias("line"))
    back = word_rows.decode_word_json(lines)
    assert back.filter(F.col("reason").isNotNull()).count() == 0
    assert collect(back.drop("reason")) == collect(df)
