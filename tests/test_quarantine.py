"""Loads that set damaged lines aside, against Python's JSON parser (damaged lines are made up)."""

import json
from decimal import Decimal
from re import fullmatch

import pytest
from pyspark.sql import types as T

from golden import JSONPATHS
from starforge.plans.warehouse import Warehouse
from starforge.sources.json_load import load_json_paths
from starforge.tables import STAGING_EVENTS

LINES = [
    '{"ts":2.0099999999999999999E2}', '{"length":2.0099999999999999999E2,"song":"a: 5, \\" 6"}', '{"length":8.41E17,"registration":1.540919166796E12}',
    '{"length":1e18}', '{"userId":"1e-400"}', '{"userId":3E0,"sessionId":"3.000","status":-0}', "{}", " { } ", '{5:1,"length":1.00000000000000000001}',
    '{"length":"-0.99999999999999999999","userId":"05"}', '{"userId":true}', '{"userId":"2147483648"}', '{"userId":"-2147483648","ts":-9223372036854775808}',
    '{"ts":9223372036854775808}', '{"userId":[1]}', '{"userId":0.0000000000000000000001E22}', '{"userId":1}{"a":2}', '{"userId":1},{"a":2}', '{"userId":" 7"}',
    '{"userId":"+7"}', '{"userId":7,}', "{'userId':7}", '{"userId":NaN}', '{"userId":07}', '{"userId":.5}', '{"userId":7', '[{"userId":7}]', "7", "null", '{"userId":7} x}',
    '{"a":{"b":[1,{"userId":"x"}]},"userId":7}', '{"userId":"x","ts":"y"}', '{"ts":"y","userId":"x"}', '{"page":"Home"}\t', "　", "", '{"level":"\\ud83d\\ude00 \\u00e9"}',
    '{"userId":1E' + "9" * 30 + "}", '{"userId":0E' + "9" * 30 + "}", '{"length":1E-' + "9" * 30 + "}", '{"userId":1,"userId":2}', '{"song":"\\q"}', '{"song":"tab\there"}',
]


def expected(line):
    """('malformed', None), ('unconvertible', column) or (None, the numbers of the row)."""
    def constant(name):
        raise ValueError(name)

    class Number(str):
        pass

    try:
        found = json.loads(line.strip(" \t\r\n"), parse_constant=constant, parse_float=Number, parse_int=Number)
    except ValueError:
        return "malformed", None
    if not isinstance(found, dict):
        return "malformed", None
    values = {}
    for path, field in zip(JSONPATHS, STAGING_EVENTS.fields):
        value = found.get(path[2:])
        if isinstance(field.dataType, T.StringType) or value in (None, ""):
            continue
        if not isinstance(value, str) or not fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value):
            return "unconvertible", field.name
        mantissa, _, exponent = value.lower().partition("e")
        exponent = max(-500, min(500, int(exponent or 0)))
        digits = Decimal(mantissa).as_tuple()
        whole = int("".join(map(str, digits.digits))) * 10 ** max(exponent + digits.exponent, 0)
        down = 10 ** max(-exponent - digits.exponent, 0)
        exact, number = whole % down == 0, (-1 if digits.sign else 1) * (whole // down)
        limit = {"int": 2**31, "bigint": 2**63}.get(field.dataType.simpleString())
        if (limit and not (exact and -limit <= number < limit)) or (not limit and abs(number) >= 10**18):
            return "unconvertible", field.name
        values[field.name] = number
    return None, values


@pytest.fixture()
def warehouse(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", "case_" + scratch.rsplit("-", 1)[-1].lower(), 4)
    wh.create_database()
    return wh


def test_lines_are_staged_or_set_aside(spark, warehouse, data_dir):
    held = spark.read.parquet(f"{data_dir}/sf0.001/held_log_lines.parquet").collect()
    rows = [(r.file_path, r.line_no, r.line) for r in held] + [("made-up", i, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    damaged = {(r.file_path, r.line_no): (r.reason, r.column_name) for r in warehouse.load_with_quarantine(lines, JSONPATHS).collect()}
    want = {(path, n): expected(line) for path, n, line in rows if line.strip()}
    assert damaged == {place: found for place, found in want.items() if found[0]}
    stored = warehouse.table("quarantined_lines").collect()
    assert len(stored) == len(damaged) and {(r.file_path, r.line_no, r.line) for r in stored} <= set(rows)
    numbers = [f.name for f in STAGING_EVENTS.fields if not isinstance(f.dataType, T.StringType)]
    staged = sorted(str({n: int(r[n]) for n in numbers if r[n] is not None}) for r in warehouse.table("staging_events").collect())
    assert staged == sorted(str({n: v[n] for n in numbers if n in v}) for reason, v in want.values() if reason is None)


def test_strict_load_reads_the_same_numbers(spark):
    lines = spark.createDataFrame([("f", 1, '{"length":2.0099999999999999999E2,"userId":" 7 "}')], "file_path string, line_no int, line string")
    [row] = load_json_paths(lines, JSONPATHS).collect()
    assert (int(row.length), row.userid) == (200, 7)
    for bad in ('{"ts":2.0099999999999999999E2}', '{"ts":1}}'):
        with pytest.raises(Exception):
            load_json_paths(lines.selectExpr("file_path", "line_no", f"'{bad}' as line"), JSONPATHS).collect()


def test_nested_paths(spark):
    paths = ["$.a.b[1]", "$['auth']", *JSONPATHS[2:]]
    lines = spark.createDataFrame([("f", 1, '{"a":{"b":["x","y"]},"auth":"in"}')], "file_path string, line_no int, line string")
    [row] = load_json_paths(lines, paths).collect()
    assert (row.artist, row.auth) == ("y", "in")
