import base64
import datetime as dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changelake.functions.codecs import encode_wire_decimal, epoch_date, is_json_object, wire_decimal
from changelake.functions.text import label_key, label_key_py

# Amounts and their wire form (base64 of the shortest big-endian two's complement of amount x 100).
WIRE_VECTORS = [
    ("0.00", "AA=="),
    ("0.01", "AQ=="),
    ("-0.01", "/w=="),
    ("1.27", "fw=="),
    ("1.28", "AIA="),
    ("-1.28", "gA=="),
    ("-1.29", "/38="),
    ("2.55", "AP8="),
    ("2.56", "AQA="),
    ("348061.73", "AhMZnQ=="),
    ("-348061.73", "/ezmYw=="),
    ("9999999999999.99", "A41+pMZ//w=="),
    ("-9999999999999.99", "/HKBWzmAAQ=="),
]


def _decode(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(wire_decimal("t")).collect()]


def test_wire_vectors_decode(spark):
    got = _decode(spark, [w for _, w in WIRE_VECTORS])
    assert got == [decimal.Decimal(a) for a, _ in WIRE_VECTORS]


def test_wire_vectors_encode(spark):
    df = spark.createDataFrame([(decimal.Decimal(a),) for a, _ in WIRE_VECTORS], "a decimal(15,2)")
    got = [r[0] for r in df.select(encode_wire_decimal("a")).collect()]
    assert got == [w for _, w in WIRE_VECTORS]


def test_invalid_amounts_are_null(spark):
    nine_bytes = base64.b64encode(b"\x01" * 9).decode()
    out_of_range = base64.b64encode((10**15).to_bytes(8, "big", signed=True)).decode()
    texts = [None, "", "A=hM", "AhMZnQ", "Ah MZ nQ==", nine_bytes, out_of_range, "====", "A==="]
    assert _decode(spark, texts) == [None] * len(texts)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(10**15) + 1, max_value=10**15 - 1), min_size=1, max_size=40))
def test_decode_matches_int_from_bytes(spark, values):
    texts = []
    for v in values:
        n = (v if v >= 0 else ~v).bit_length() // 8 + 1
        texts.append(base64.b64encode(v.to_bytes(n, "big", signed=True)).decode())
    expected = [decimal.Decimal(int.from_bytes(base64.b64decode(t), "big", signed=True)).scaleb(-2) for t in texts]
    assert _decode(spark, texts) == expected


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-(10**15) + 1, max_value=10**15 - 1), min_size=1, max_size=40))
def test_encode_decode_round_trip(spark, values):
    amounts = [decimal.Decimal(v).scaleb(-2) for v in values]
    df = spark.createDataFrame([(a,) for a in amounts], "a decimal(15,2)")
    back = [r[0] for r in df.select(wire_decimal(encode_wire_decimal("a"))).collect()]
    assert back == amounts


def test_epoch_dates(spark):
    df = spark.createDataFrame([(t,) for t in ["19939", "-1", "0", "x", "", " 12", "1.5", None, "99999999999"]], "t string")
    got = [r[0] for r in df.select(epoch_date("t")).collect()]
    assert got == [dt.date(2024, 8, 4), dt.date(1969, 12, 31), dt.date(1970, 1, 1), None, None, None, None, None, None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ('{"a":1}', True),
        (' {"a":[1,{"b":2}]} \n', True),
        ('{"a":"{"}', True),
        ('{"a":"x}"}', True),
        ("{}", True),
        ("{}}", False),
        ('{"a":', False),
        ("", False),
        ("[1,2,3]", False),
        ("não é json", False),
        ('{"a":1}x', False),
        ('{"a":1, "a":2}', False),
        (None, False),
    ],
)
def test_is_json_object(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_json_object("t")).first()[0] is expected


def test_label_key_laws(spark):
    # Made-up spellings: case, blanks and decomposed accents must not matter.
    variants = ["Sala Comercial", "  sala   COMERCIAL ", "SALA\tcomercial", "Sala Comércial", "Sala Comércial"]
    df = spark.createDataFrame([(v,) for v in variants + [None]], "v string")
    got = [r[0] for r in df.select(label_key("v")).collect()]
    assert got[:3] == ["sala comercial"] * 3
    assert got[3] == got[4] == "sala comércial"
    assert got[5] is None
    assert label_key_py("Sala Comércial") == "sala comércial"
