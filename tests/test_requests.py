"""Request validation against a plain-Python reading of the same JSON bodies."""

from __future__ import annotations

import json
import re

import pytest
from tripcast.plans.features import BASE_FEATURES
from tripcast.plans.models import validate_requests_report
from tripcast.sources.tables import read_table

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\Z")


def _reject(constant):
    raise ValueError(constant)


def expected(body: str | None):
    """(reason, values) by the rules, with Python's strict JSON parser."""
    if body is None:
        return "malformed", None
    try:
        obj = json.loads(body, parse_constant=_reject)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    values = []
    for f in BASE_FEATURES:
        if f not in obj:
            return f"missing:{f}", None
        v = obj[f]
        if isinstance(v, bool) or v is None:
            return f"not_numeric:{f}", None
        if isinstance(v, (int, float)):
            values.append(float(v))
        elif isinstance(v, str) and v.isascii() and NUMBER.match(v):
            values.append(float(v))
        else:
            return f"not_numeric:{f}", None
    return None, values


def _check(rows, bodies):
    assert len(rows) == len(bodies)
    for row, body in zip(rows, bodies):
        reason, values = expected(body)
        assert row.reason == reason, body
        assert row.valid == (reason is None)
        got = [row[f] for f in BASE_FEATURES]
        assert got == (values if values is not None else [None] * len(BASE_FEATURES)), body


def _body(**overrides) -> str:
    fields = {f: float(i) for i, f in enumerate(BASE_FEATURES)}
    fields.update(overrides)
    return json.dumps(fields)


# Made-up request bodies for the test, one per rule.
CASES = [
    _body(),
    _body() + ',"x":1',
    _body() + ',"x":{"a":1}',
    _body() + ',"body":{"a":1}',
    _body() + '] [',
    _body(pickup_hour="20"),
    _body(pickup_hour="40.7e-1"),
    _body(pickup_hour=""),
    _body(pickup_hour="NaN"),
    _body(pickup_hour="1,5"),
    _body(pickup_hour=" 7"),
    _body(pickup_hour="٣"),
    _body(pickup_hour="true"),
    _body(pickup_hour="12e"),
    _body(pickup_hour=True),
    _body(pickup_hour=None),
    _body(pickup_hour=[3]),
    _body(pickup_hour={"v": 3}),
    _body(note="x" * 5000),
    json.dumps({f: 1 for f in reversed(BASE_FEATURES)}, indent=2),
    json.dumps({f: 1 for f in BASE_FEATURES if f != "vendor_id"}),
    json.dumps({f: 1 for f in BASE_FEATURES if f != "dropoff_cluster"}),
    json.dumps({("Pickup_hour" if f == "pickup_hour" else f): 1 for f in BASE_FEATURES}),
    '{"pickup_hour": "abc", ' + _body()[1:],
    _body(pickup_hour="abc") + "",
    _body()[:-10],
    _body(pickup_hour="40.7\u2028"),
    _body(pickup_hour="40.7\u2028").replace("\\u2028", "\u2028"),
    _body(pickup_hour="40.7\u0085"),
    _body(pickup_hour="40.7\n"),
    _body(pickup_hour='"Infinity"'),
    _body(pickup_hour="Infinity"),
    _body().replace("0.0", "1e999", 1),
    _body().replace("0.0", "-1e999", 1),
    _body().replace("0.0", "NaN", 1),
    _body().replace("0.0", "007", 1),
    _body(vendor_id="a\tb").replace("\\t", "\t"),
    _body().replace('"', "'"),
    _body() + " x",
    _body() + _body(),
    _body() + "," + _body(),
    _body() + "}",
    " \n" + _body() + "\n ",
    _body() + ',"after_request_body":"reached"',
    "{}",
    "null",
    "[1, 2]",
    "[" + _body() + "]",
    "7",
    "",
    None,
]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_whole_request_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    raw = read_table(spark, tables, "score_requests").collect()
    rows = validate_requests_report(spark, tables).collect()
    assert [r.request_id for r in rows] == [r.request_id for r in raw]
    _check(rows, [r.body for r in raw])
