"""Stream-record decoding and CSV line parsing against plain-Python
decoders written directly from the rules, over the odd tables and hand-made
edge cases."""

from __future__ import annotations

import csv
import io
import json
import math

import pytest
from conftest import tables_dir

from tickscope.plans import csv_files
from tickscope.sources import csv_history, messages


def py_decode(raw):
    """Strict JSON decoding of one record value, as the decoder promises."""
    if raw is None:
        return None, None, None, "not_json"
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None, None, None, "not_json"
    if not isinstance(obj, dict):
        return None, None, None, "not_json"
    stock = obj.get("stock")
    if isinstance(stock, bool) or not isinstance(stock, (str, int, float)):
        stock = None
    elif not isinstance(stock, str):
        stock = str(stock)

    def num(x):
        return None if isinstance(x, bool) or not isinstance(x, (int, float)) else float(x)

    price, ts = num(obj.get("price")), num(obj.get("timestamp"))
    if stock is None:
        reason = "missing_stock"
    elif price is None:
        reason = "missing_price"
    elif ts is None:
        reason = "missing_timestamp"
    elif not (math.isfinite(price) and math.isfinite(ts)):
        reason = "bad_number"
    else:
        reason = None
    return stock, price, ts, reason


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


# Made-up record values covering well-formed, malformed and borderline JSON.
EDGE_VALUES = [
    b'{"stock":"A","price":1,"timestamp":2}',
    b'{"stock":7,"price":1,"timestamp":2,"extra":0}',
    b'{"stock":"A","price":"1.5","timestamp":2}',
    b'{"stock":"A"}',
    b"junk",
    b"{}",
    b"[]",
    b"null",
    b"42",
    b"",
    b'{"stock":"A","price":1.5',
    b"{'stock':'A','price':1,'timestamp':2}",
    b'{"stock":"A","price":NaN,"timestamp":2}',
    b'{"stock":"A","price":-Infinity,"timestamp":2}',
    b'{"stock":{"x":1},"price":1,"timestamp":2}',
    b'{"stock":true,"price":1,"timestamp":2}',
    b'{"stock":"A","price":{"v":1},"timestamp":2}',
    b'[{"stock":"A","price":1,"timestamp":2}]',
    b'{"stock":"\\u00d6RN","price":1,"timestamp":2}\n',
    b'{"stock":"A\xff","price":1,"timestamp":2}',
    b'  {"stock":"A","price":1,"timestamp":"2026-03-02T00:00:00"}',
    b'{"stock":null,"price":1,"timestamp":2}',
    b'{"stock":"A","price":"NaN","timestamp":2}',
    b'{"stock":"A","price":1,"timestamp":"Infinity"}',
    b'{"stock":"A","price":1,"timestamp":2} x',
    b'{"stock":"A","price":1,"timestamp":2}{"stock":"B","price":1,"timestamp":2}',
    b'{"x":NaN}',
]


def edge_records(spark):
    rows = [(0, i, None, v) for i, v in enumerate(EDGE_VALUES)] + [(0, len(EDGE_VALUES), None, None)]
    return spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value binary")


def test_numeric_symbols_keep_their_text(spark):
    # made-up symbols sent as JSON numbers
    texts = ["12.50", "1e3", "7", "-0.0"]
    rows = [(0, i, f'{{"stock":{t},"price":1,"timestamp":2}}'.encode()) for i, t in enumerate(texts)]
    decoded = messages.decode(spark.createDataFrame(rows, "partition int, offset bigint, value binary"))
    assert [r["stock"] for r in decoded.orderBy("offset").collect()] == texts


def test_encode_round_trips(spark):
    ticks = spark.createDataFrame(
        # made-up ticks with awkward symbols and prices
        [(1, "ÖRN", 12.345, 1772409603.1836), (2, " a\"b ", 7.0, 1.5), (3, "X", float("nan"), 1.0), (4, None, 1.0, 1.0)],
        "seq bigint, stock string, price double, timestamp double",
    )
    out = {r["seq"]: json.loads(bytes(r["value"]).decode("utf-8")) for r in messages.encode(ticks).collect()}
    assert set(out) == {1, 2}
    assert out[1] == {"stock": "ÖRN", "price": 12.35, "timestamp": 1772409603.1836}
    assert out[2]["stock"] == ' a"b ' and out[2]["price"] == 7.0


def py_parse_line(line):
    """Reference classification of one archived CSV line."""
    text = line[:-1] if line.endswith("\r") else line
    if text.startswith("\ufeff"):
        text = text[1:]
    if text == "" or text == "stock,price,timestamp":
        return "skip", None
    fields = next(csv.reader(io.StringIO(text), quotechar='"', doublequote=True))
    if len(fields) != 3:
        return "bad", "field_count"
    if fields[0] == "":
        return "bad", "empty_stock"

    def num(s):
        import re

        s = s.strip()
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
            return None
        v = float(s)
        return v if math.isfinite(v) else None

    if num(fields[1]) is None:
        return "bad", "bad_price"
    if num(fields[2]) is None:
        return "bad", "bad_timestamp"
    return "good", (fields[0], num(fields[1]), num(fields[2]))


def test_csv_lines_match_python(spark):
    d = tables_dir("odd")
    lines = csv_files.history_csv(spark, d)
    parsed = {(r["file"], r["line_no"]): r for r in csv_history.parse_lines(lines).collect()}
    for (f, n), r in parsed.items():
        kind, detail = py_parse_line(r["line"])
        assert r["kind"] == kind, (r["line"], r["kind"], kind)
        if kind == "bad":
            assert r["reason"] == detail, (r["line"], r["reason"], detail)
        if kind == "good":
            assert (r["stock"], r["price"], r["timestamp"]) == detail, (r["line"], detail)


def test_csv_edge_lines(spark):
    # made-up archive lines covering quoting, spacing and malformed forms
    lines = [
        "\ufeffstock,price,timestamp\r",
        '"AB,C",1.5,1.7724e+09',
        " XYZ , 2.0 ,3",
        "A,nan,3",
        "A,1,2,3",
        ",1,2",
        "A,1",
        "",
        "stock,price,timestamp",
        'Q"R,1,2',
        "A,1.5d,2",
        '"abc,1,2',
        'A "b,c" d,1,2',
        '"a""b,c",1,2',
    ]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file string, line_no bigint, line string")
    got = {r["line_no"]: (r["kind"], r["reason"], r["stock"]) for r in csv_history.parse_lines(df).collect()}
    for i, t in enumerate(lines):
        kind, detail = py_parse_line(t)
        assert got[i + 1][0] == kind, (t, got[i + 1], kind)
        assert kind != "bad" or got[i + 1][1] == detail, (t, got[i + 1], detail)
    assert got[2][2] == "AB,C" and got[3][2] == " XYZ "


def test_csv_descriptive_stats_match_python_parse(spark):
    import duckdb
    import pandas as pd
    from conftest import assert_same

    from tickscope.operators import descriptive

    d = tables_dir("odd")
    lines = csv_files.history_csv(spark, d).toPandas()
    good = []
    for line in lines["line"]:
        kind, detail = py_parse_line(line)
        if kind == "good":
            good.append(detail)
    frame = pd.DataFrame(good, columns=["stock", "price", "timestamp"])
    con = duckdb.connect()
    con.register("good_lines", frame)
    expected = con.execute(descriptive.descriptive_stats_sql("SELECT 0 AS seq, stock, price, timestamp FROM good_lines")).df()
    got = csv_files.csv_descriptive_stats(spark, d).toPandas()
    assert_same(got, expected, ["stock"])
