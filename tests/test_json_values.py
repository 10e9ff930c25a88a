from pyspark.sql import functions as F

from rivulet.functions.json_values import lenient_long, object_fields, utf8_json_object
from rivulet.operators.broker import decode_records


def test_lenient_weight_rules(spark):
    cases = {
        '{"weight":5}': 5,
        '{"weight":12.9}': 12,
        '{"weight":-12.7}': -12,
        '{"weight":"7"}': 7,
        '{"weight":"-7"}': -7,
        '{"weight":"+7"}': 7,
        '{"weight":"7.5"}': 0,
        '{"weight":"x"}': 0,
        '{"weight":true}': 1,
        '{"weight":false}': 0,
        '{"weight":null}': 0,
        '{"other":1}': 0,
        '{"weight":[1]}': 0,
        '{"weight":{"a":1}}': 0,
        '{"weight":99999999999}': 99999999999,
        '{"weight":123456789012345678901234567890}': None,
        '{"weight":1e40}': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    fields = object_fields(F.col("s"), ["weight"])
    got = {r[0]: r[1] for r in df.select("s", lenient_long(fields["weight"])).collect()}
    assert got == cases


def test_json_object_payloads(spark):
    payloads = [b'{"a":1}', b"[1]", b"3", b'{"a":', b"\xff\xfe", None]
    df = spark.createDataFrame([(p,) for p in payloads], "b binary")
    got = [r[0] is not None for r in df.select(utf8_json_object(F.col("b"))).collect()]
    assert got == [True, False, False, False, False, False]


def test_decode_reasons(spark):
    # Made-up broker records covering each quarantine reason.
    rows = [
        ("t", 0, 1, b'{"station":"k"}', b'{"weight":3,"station":"s","unit":"g","seq":9}'),
        ("t", 0, 2, None, None),
        ("t", 0, 3, b"not json", b'{"weight":'),
        ("t", 0, 4, None, b'{"weight":3000000000}'),
        ("t", 0, 5, None, b'{"weight":"-2147483648","seq":1.5,"unit":7}'),
    ]
    df = spark.createDataFrame(
        [(*r, None, 1) for r in rows],
        "topic string, partition int, offset bigint, key binary, value binary, ts timestamp, ts_type int",
    )
    got = {r.offset: (r.reason, r.weight, r.key_station, r.station, r.unit, r.seq)
           for r in decode_records(df).collect()}
    assert got == {
        1: (None, 3, "k", "s", "g", 9),
        2: ("null_value", None, None, None, None, None),
        3: ("bad_json", None, None, None, None, None),
        4: ("weight_range", None, None, None, None, None),
        5: (None, -2147483648, None, None, None, None),
    }
