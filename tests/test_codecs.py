import random

from pyspark.sql import functions as F

from rivulet.formats import word_rows
from tests.helpers import collect


def _lines(spark, lines):
    return spark.createDataFrame(
        [("/landing/x/part-0", i + 1, line) for i, line in enumerate(lines)], "path string, line_no bigint, line string"
    )


def test_accounts_csv(spark):
    lines = ['1,ann', '2,"b,c"', '3,x,y', '4', 'z,5', '7,', '8," sp "', '-9,"q""t"', '2147483648,big', '']
    out = {r.line_no: (r.id, r.name, r.reason) for r in word_rows.decode_accounts(_lines(spark, lines)).collect()}
    assert out[1] == (1, "ann", None)
    assert out[2] == (2, "b,c", None)
    assert out[3][2] == "cell_count"
    assert out[4][2] == "cell_count"
    assert out[5][2] == "id_not_int"
    assert out[6] == (7, None, None)
    assert out[7] == (8, " sp ", None)
    assert out[8] == (-9, 'q"t', None)
    assert out[9][2] == "id_not_int"
    assert out[10][2] == "cell_count"


def test_flat_pipe_decode(spark):
    lines = [
        '2|1.1|"""sf"""|false|10',
        'null|null|null|null|null',
        '1|2|"a|b"|TRUE|3',
        '1|2|x|yes|3',
        '1|2|x|true|3|extra',
        '1|x|y|true|3',
        '"null"|1e3|"null"|False|-5',
    ]
    out = {r.line_no: (r.a, r.b, r.c, r.d, r.e, r.reason) for r in word_rows.decode_flat_pipe(_lines(spark, lines)).collect()}
    assert out[1] == (2, 1.1, '"sf"', False, 10, None)
    assert out[2] == (None, None, None, None, None, None)
    assert out[3] == (1, 2.0, "a|b", True, 3, None)
    assert out[4][5] == "d_not_boolean"
    assert out[5][5] == "cell_count"
    assert out[6][5] == "b_not_double"
    assert out[7] == (None, 1000.0, None, False, -5, None)


def test_flat_pipe_round_trip(spark):
    rnd = random.Random(7)
    alphabet = ['a', 'Z', ' ', '|', '"', ',', 'ü', '€', ';', 'n', 'u', 'l']
    rows = []
    for i in range(300):
        text = None if i % 17 == 0 else "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8)))
        rows.append((
            "/p", i,
            None if i % 11 == 0 else rnd.randint(-2**31, 2**31 - 1),
            None if i % 13 == 0 else rnd.choice([0.0, -1.5, 1e-7, 123456.789, 3.0e15, rnd.uniform(-1e6, 1e6)]),
            text,
            None if i % 7 == 0 else rnd.random() < 0.5,
            None if i % 5 == 0 else rnd.randint(-2**63, 2**63 - 1),
        ))
    df = spark.createDataFrame(rows, "path string, line_no bigint, a int, b double, c string, d boolean, e bigint")
    decoded = word_rows.decode_flat_pipe(word_rows.encode_flat_pipe(df))
    assert decoded.filter(F.col("reason").isNotNull()).count() == 0
    expected = df.withColumn("c", F.when(F.col("c") != "null", F.col("c")))
    assert collect(decoded.drop("reason")) == collect(expected)


def test_nested_csv_decode(spark):
    lines = ["mer;MER,3", ",5", '"a,b;A,B",2', "x;,1", "x,1", "a;b;c,1", "a;b,x", "a;b,", ""]
    out = {r.line_no: (r.c1, r.word_len, r.reason) for r in word_rows.decode_word_csv(_lines(spark, lines)).collect()}
    assert out[1][0].asDict() == {"word": "mer", "upper_word": "MER"} and out[1][1] == 3
    assert out[2] == (None, 5, None)
    assert out[3][0].asDict() == {"word": "a,b", "upper_word": "A,B"}
    assert out[4][0].asDict() == {"word": "x", "upper_word": None}
    assert out[5][2] == "struct_children"
    assert out[6][2] == "struct_children"
    assert out[7][2] == "word_len_not_int"
    assert out[8][1] is None and out[8][2] is None
    assert 9 not in out


def test_nested_csv_round_trip(spark):
    rows = [
        ("/p", 1, {"word": "hello", "upper_word": "world"}, 5),
        ("/p", 2, None, 123),
        ("/p", 3, {"word": 'q"u,o', "upper_word": None}, None),
        ("/p", 4, {"word": "wüyco", "upper_word": " WÜ "}, 5),
        ("/p", 5, {"word": "semi;colon", "upper_word": "X"}, 1),
    ]
    df = spark.createDataFrame(rows, "path string, line_no bigint, c1 struct<word:string,upper_word:string>, word_len int")
    encoded = word_rows.encode_word_csv(df)
    lines = {r.line_no: (r.line, r.reason) for r in encoded.collect()}
    assert lines[1] == ("hello;world,5", None)
    assert lines[2] == (",123", None)
    assert lines[5][1] == "child_holds_separator"
    good = encoded.filter(F.col("reason").isNull()).select("path", "line_no", "line")
    back = word_rows.decode_word_csv(good)
    assert back.filter(F.col("reason").isNotNull()).count() == 0
    assert collect(back.drop("reason")) == collect(df.filter("line_no < 5"))


def test_tags_and_maps(spark):
    lines = [",123", "a;b;;c,4", "x,", "x,y", "a,1,2"]
    out = {r.line_no: (r.c1, r.c2, r.reason) for r in word_rows.decode_tags(_lines(spark, lines)).collect()}
    assert out[1] == ([], 123, None)
    assert out[2] == (["a", "b", "", "c"], 4, None)
    assert out[3] == (["x"], None, None)
    assert out[4][2] == "c2_not_int"
    assert out[5][2] == "cell_count"
    people = ["Ana,Umbel,42", 'Jo,"Q, R"', "A,B,71.5", "A,B,C,D", "", "Solo"]
    maps = {r.line_no: (r.record, r.reason) for r in
            word_rows.decode_to_map(_lines(spark, people), ["firstName", "lastName", "age"]).collect()}
    assert maps[1][0] == {"firstName": "Ana", "lastName": "Umbel", "age": "42"}
    assert maps[2][0] == {"firstName": "Jo", "lastName": "Q, R"}
    assert maps[3][0]["age"] == "71.5"
    assert maps[4][1] == "too_many_cells"
    assert 5 not in maps
    assert maps[6][0] == {"firstName": "Solo"}


def test_word_json_decode(spark):
    lines = [
        '{"c1":{"word":"a","upper_word":"A"},"word_len":1}',
        '{"word_len":2,"c1":null}',
        '{"c1":{"word":"b"},"zz":1}',
        '{"word_len":"3"}',
        '{"c1":"x"}',
        '{"c1":{"word":5}}',
        '{bad',
        '',
        '[1]',
    ]
    out = {r.line_no: (r.c1, r.word_len, r.reason) for r in word_rows.decode_word_json(_lines(spark, lines)).collect()}
    assert out[1][0].asDict() == {"word": "a", "upper_word": "A"} and out[1][1] == 1
    assert out[2] == (None, 2, None)
    assert out[3][0].asDict() == {"word": "b", "upper_word": None}
    assert out[4][2] == "word_len_not_int"
    assert out[5][2] == "c1_not_object"
    assert out[6][2] == "word_not_text"
    assert out[7][2] == "not_json_object"
    assert 8 not in out
    assert out[9][2] == "not_json_object"


def test_flat_pipe_plain_numbers(spark):
    rows = [("/p", 1, 1, 1e-7, "x", True, 1), ("/p", 2, 1, 3.5e25, "null", False, 1), ("/p", 3, 1, -2.5e-12, " a", None, 1)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, a int, b double, c string, d boolean, e bigint")
    lines = {r.line_no: r.line for r in word_rows.encode_flat_pipe(df).collect()}
    assert lines[1] == "1|0.0000001|x|true|1"
    assert "E" not in lines[2] and "e" not in lines[2].split("|")[1]
    assert lines[3].split("|")[2] == '" a"' and lines[3].split("|")[3] == "null"
    back = {r.line_no: (r.b, r.c) for r in word_rows.decode_flat_pipe(word_rows.encode_flat_pipe(df)).collect()}
    assert back == {1: (1e-7, "x"), 2: (3.5e25, None), 3: (-2.5e-12, " a")}


def test_quarantine_and_good_lines_cover_each_folder(spark, sf_dir):
    from rivulet.plans import file_jobs

    scans = {
        "words_json": file_jobs.json_table_scan,
        "accounts_csv": file_jobs.csv_table_scan,
        "flat_pipe": file_jobs.flat_csv_decode,
        "words_csv": file_jobs.nested_csv_decode,
        "tags_csv": file_jobs.csv_array_read,
        "people_csv": file_jobs.csv_to_map,
    }
    for folder, scan in scans.items():
        lines = file_jobs.folder_lines(spark, sf_dir, folder)
        non_empty = lines.filter("line != ''").count()
        good = scan(spark, sf_dir).count()
        bad = file_jobs.quarantined_lines(spark, sf_dir, folder).count()
        skipped_empty = folder in ("words_json", "words_csv", "people_csv")
        assert good + bad == (non_empty if skipped_empty else lines.count()), folder


def test_json_to_csv_copy_as_stream_equals_batch(spark, sf_dir):
    from rivulet.plans import file_jobs

    assert collect(file_jobs.json_to_csv_table(spark, sf_dir, streaming=True)) == collect(
        file_jobs.json_to_csv_table(spark, sf_dir)
    )
