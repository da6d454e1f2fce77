"""Every record is accepted or gets the first failing reason (bodies below are made up)."""

import json

from messages import DROP, encode, payload, records
from pyspark.sql import functions as F

from skyledger.operators.observations import is_usual, read_usual
from skyledger.operators.validate import enforce_not_null, inspect, require_fields, validate_messages


def reasons(spark, bodies):
    rows = validate_messages(records(spark, bodies)).orderBy("offset").collect()
    return [r["reason"] for r in rows]


def test_reasons_in_order(spark):
    good = encode(payload())
    cases = [
        (good, None),
        (None, "bad_encoding"),
        (b'{"coord": \xff}', "bad_encoding"),
        (good[:-10], "malformed_json"),
        (good + b"}garbage", "malformed_json"),
        (good.replace(b'"', b"'"), "malformed_json"),
        (b"", "malformed_json"),
        (good + b",0]", "malformed_json"),
        (good + b"]", "malformed_json"),
        (b"null", "missing_field"),
        (b"42", "missing_field"),
        (b"[1, 2]", "missing_field"),
        (b'"text"', "missing_field"),
        (encode(payload(visibility=DROP)), "missing_field"),
        (encode(payload(**{"sys.type": DROP})), "invalid_value"),
        (encode(payload(**{"main.pressure": 1012.5})), "invalid_value"),
        (encode(payload(weather=[])), "invalid_value"),
        (encode(payload(**{"main.temp": None})), "invalid_value"),
        (encode(payload(**{"sys.country": DROP})), "invalid_value"),
        (encode(payload(timezone=3_000_000_000)), "invalid_value"),
        (encode(payload(name=7)), "invalid_value"),
        (encode(payload(base=None)), None),
        (encode(payload(**{"clouds.all": "75"})), None),
        (encode(payload(dt=2147483648)), None),
        (encode(payload(rain={"1h": 0.5}, **{"wind.gust": 7.1})), None),
        (b"  " + good + b"\n", None),
        (json.dumps(payload(), separators=(",", ":")).encode(), None),
    ]
    assert reasons(spark, [b for b, _ in cases]) == [r for _, r in cases]


def test_missing_and_bad_leaf_lists(spark):
    bodies = [
        encode(payload(visibility=DROP, name=DROP)),
        encode(payload(**{"main.pressure": 1012.5, "sys.country": DROP, "weather": [{"id": 1, "main": "x"}]})),
        encode(payload(base=None)),
    ]
    df = records(spark, bodies)
    missing = {r["offset"]: r["missing"] for r in require_fields(df).collect()}
    assert missing == {0: ["visibility", "name"]}
    bad = {r["offset"]: r["bad"] for r in enforce_not_null(df).collect()}
    assert bad == {1: ["main.pressure", "sys.country", "weather"]}


def test_typed_values(spark):
    body = encode(payload(weather=[{"id": "801", "main": "Clouds", "description": "few clouds"},
                                   {"id": 701, "main": "Mist", "description": "mist"}],
                          **{"clouds.all": "75", "wind.speed": 3.6}))
    r = inspect(records(spark, [body])).first()
    assert r["reason"] is None
    assert r["clouds_all"] == 75 and r["wind_speed"] == 3.6 and r["dt"] == 1735462800
    assert [(c["id"], c["main"]) for c in r["conditions"]] == [(801, "Clouds"), (701, "Mist")]


def test_values_that_only_look_right(spark):
    """Each made-up value has the wrong type, or the right one in an unusual form."""
    cases = [
        ("name", "7", None), ("name", "true", None), ("name", "{}", None), ("name", "[]", None), ("name", "1e999", None),
        ("name", '"7"', "7"), ("name", '"true"', "true"), ("name", '"{x"', "{x"), ("name", '""', ""),
        ("main.temp", '"NaN"', None), ("main.temp", '"Infinity"', None), ("main.temp", '"1.5"', None), ("main.temp", "15e-1", 1.5),
        ("dt", "1.0", None), ("dt", '"12"', 12), ("dt", "9223372036854775808", None), ("visibility", "2147483648", None),
    ]
    bodies = [encode(payload(**{path: "@"})).replace(b'"@"', text.encode()) for path, text, _ in cases]
    rows = inspect(records(spark, bodies)).orderBy("offset").collect()
    for (path, text, value), row in zip(cases, rows, strict=True):
        assert row[path.replace(".", "_")] == value, (path, text)
        assert row["bad"] == ([path] if value is None else []), (path, text)


def test_usual_messages_are_read_in_one_pass(spark):
    """Only unusual messages need every value judged on its own."""
    bodies = [encode(payload()), encode(payload(rain={"1h": 0.5})), encode(payload(**{"clouds.all": "75"})), encode(payload(base=None))]
    seen = records(spark, bodies).select("offset", read_usual(F.col("value").cast("string")).alias("seen"))
    assert [r[0] for r in seen.orderBy("offset").select(is_usual(F.col("seen"))).collect()] == [True, True, False, False]
