"""Strict parsing of bodies: odd and damaged ones, made up for this test, give exactly their own records."""

import pytest

from tidewater.plans import bronze
from tidewater.plans.inputs import Inputs
from tidewater.sources.envelopes import explode_records, parse_envelopes

BODIES = [
    ('{"carts":[{"id":1},{"id":2}],"total":2}', True, 2, [1, 2]),
    ('{"carts":[{"id":1},5,{"id":2}],"total":3}', True, 3, [1, None, 2]),
    ('{"carts":[null,{"id":2}]}', True, None, [None, 2]),
    ('{"carts":{"id":1},"total":4}', True, 4, []),
    ('{"carts":[]}', True, None, []),
    ('[1, 2]', True, None, []),
    ('{"carts":[{"id":1}]} <html>oops</html>', False, None, []),
    ('{"carts":[{"id":1}]}, {"carts":[{"id":2}]}', False, None, []),
    ("{'carts':[{'id':1}]}", False, None, []),
    ('{"carts":[{"id":1}', False, None, []),
    ("", False, None, []),
    ("  \n", False, None, []),
    (None, False, None, []),
]


@pytest.mark.parametrize("maps", [False, True])
def test_bodies(spark, small, maps):
    specs = Inputs(spark, small).specs
    rows = spark.createDataFrame([(i, "orders", b) for i, (b, *_) in enumerate(BODIES)], "response_id long, dataset string, body string")
    parsed = parse_envelopes(rows, specs, records_as_maps=maps)
    got = {r["response_id"]: (r["parsed"], r["total"]) for r in parsed.select("response_id", "parsed", "total").collect()}
    assert got == {i: (ok, total) for i, (_, ok, total, _) in enumerate(BODIES)}
    ids = {i: [] for i in range(len(BODIES))}
    for r in explode_records(parsed).selectExpr("response_id", "pos", "try_variant_get(rec['id'], '$', 'bigint') id" if maps else "try_variant_get(rec.id, '$', 'bigint') id").orderBy("response_id", "pos").collect():
        ids[r["response_id"]].append(r["id"])
    assert ids == {i: want for i, (*_, want) in enumerate(BODIES)}


def test_fractions_without_places_are_doubles(spark):
    values = {"10.0": "double", "10": "bigint", "1.5": "double", "9223372036854775808": "bigint", "null": "null", '"x"': "string"}
    rows = spark.createDataFrame([(v,) for v in values], "text string").selectExpr("text", "parse_json(text) v")
    assert {r[0]: r[1] for r in rows.select("text", bronze._kind_of(rows.v)).collect()} == values


def test_a_repeated_key_inside_a_record_costs_nothing(spark, small):
    specs = Inputs(spark, small).specs
    body = '{"carts": [{"id": 1, "note": {"a": 1, "a": 2}, "note": 3}], "total": 1}'
    rows = spark.createDataFrame([("r", "a", "orders", 0, 1, "2026", 200, body)],
                                 "run_id string, source string, dataset string, page long, response_id long, requested_at string, http_status int, body string")
    assert {r["field"]: r["inferred_type"] for r in bronze.inferred_fields(rows, specs).collect()} == {"id": "bigint", "note": "bigint"}
