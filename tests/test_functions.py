"""Tests for the cleaning rules against hand-computed results. All malformed input is synthetic."""

import json as python_json
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsync.functions import json, numbers, text, times
from shelfsync.functions.sql import BOOLEAN, INTEGER, NUMBER, TEXT, literal
from shelfsync.operators.frames import literal_frame, project
from shelfsync.plans.mappings import listed_stock
from tests.support import rows_of


def evaluate(spark, expression, inputs, column="x"):
    input_df = project(
        literal_frame(spark, ["given"], zip(inputs)), **{column: "string(given)"}
    )
    return [row["result"] for row in rows_of(project(input_df, result=expression))]


def json_field_expr(sql_type):
    return json.cast_value(json.get_field(json.try_to_document("x"), "a"), sql_type)


RULE_CASES = {
    "amounts": (
        numbers.parse_amount("x"),
        {
            "9999999.99": Fraction("9999999.99"),
            "10000000": 0,
            "-10000000": -10000000,
            "2.675": Fraction("2.68"),
            "2.665": Fraction("2.66"),
            **dict.fromkeys(["1e-05", "12,50", " 1", "1\n", "", None], 0),
        },
    ),
    "whole numbers": (
        numbers.integer("x"),
        {
            "12.0": 12,
            "-007": -7,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
            "2.5": None,
        },
    ),
    "net prices": (
        numbers.net_price("125.0", numbers.number("x")),
        {"25": 100, "0": 125, "-100": 125, None: 125, "12": Fraction("111.61")},
    ),
    "lead days": (
        numbers.lead_time_days(numbers.number("x"), "NULL"),
        {"0": None, "-24": None, "12": 0, "36": 2, "60": 2, "60.000001": 3},
    ),
    "times": (
        times.format_timestamp(times.instant("x")),
        {
            "2026-01-05T10:00:00.5+01:00": "2026-01-05T09:00:00Z",
            "2025-03-09T02:30:00": "2025-03-09T02:30:00Z",
            "1969-12-31T23:59:59.9Z": "1969-12-31T23:59:59Z",
            **dict.fromkeys(
                ["2026-02-30T00:00:00", "2026", "2026-01-05 10:00:00", None]
            ),
        },
    ),
    "days": (
        f"string({times.utc_date(times.instant('x'))})",
        {
            "2025-01-01T00:00:00Z": "2025-01-01",
            "2025-01-01T00:30:00+01:00": "2024-12-31",
        },
    ),
    "names": (
        text.clean_name("x"),
        {"a\r\nb": "a\nb", "\r": None, " ": " ", "🌿" * 300: "🌿" * 255},
    ),
    "codes": (text.clean_code("x", 4), {"\t": None, " 007": " 007", "123456": "1234"}),
    "loose flags": (
        text.loose_flag("x"),
        {"YES": True, "1": True, "y": False, None: False},
    ),
    "keys": (
        text.is_valid_key("x"),
        {"0": True, "NaN": True, "nan": False, "": False, None: False},
    ),
    "valid JSON": (
        json.is_valid("x"),
        {
            **dict.fromkeys(["null", " 7 ", '{"a":1,"a":2}'], True),
            **dict.fromkeys(
                ["", "[1]]", "{} {}", "{'a':1}", '{"a":NaN}', '{"a":1', None], False
            ),
            **dict.fromkeys(['{"list":[]},"more":{}', '[{"a":5}],"x":1', "1,2"], False),
            '1,"whole":true}': False,
        },
    ),
    "strict JSON": (
        json.text(
            f"get({json.parse_strict(json.to_document('x'), {'a': [{'b': TEXT}]})}.a, 0).b"
        ),
        {
            ' {"c":[],"a":[{"b":1.10}]}\n': "1.10",
            '{"a":[{"b":"#end"}]}': "#end",
            **dict.fromkeys(
                ["", "null", "[]", '{"a":[{"b":1},2]}', '{"a":[{"b":01}]}', None]
            ),
            **dict.fromkeys(
                '{"a":[{"b":1}]}' + suffix
                for suffix in (
                    " x",
                    "]",
                    "{}",
                    ',"c":1',
                    ',{"a":[{"b":"#end"}]}]}',
                    '],"c":[1',
                )
            ),
        },
    ),
    "JSON text": (
        json_field_expr(TEXT),
        {
            '{"a":1.10}': "1.10",
            '{"a":"#1"}': "#1",
            '{"a": [1e5, true]}': "[1e5,true]",
            "[]": None,
        },
    ),
    "JSON numbers": (
        json_field_expr(NUMBER),
        {'{"a":12000000.5}': Fraction("12000000.5"), '{"a":"2"}': 2, '{"a":1e2}': None},
    ),
    "JSON flags": (
        json_field_expr(BOOLEAN),
        {'{"a":false}': False, '{"a":"true"}': None, '{"a":1}': None},
    ),
    "JSON lists": (
        f"{json.items('x', {'a': INTEGER})}.a",
        {
            ' {"a":1}': [1],
            r'[{"a":1},3,null,"{\"a\":2}",{}]': [1, None],
            "junk": [],
            None: [],
        },
    ),
    "malformed JSON lists": (
        f"{json.items('x', {'a': INTEGER})}.a",
        dict.fromkeys(
            r"""[{"a":1}],"x":1  [{"a":1}],[{"a":2}]  [{"a":1}]]  [{"a":01}]  [{"a":1,"b":tru}]
            {"a":1},{"a":2}  [{"a":1,2:3}]  [{"a":1,"b":"\q"}]  [{"a":1}],[]],"#end":true}
            [{"a":1}],[]],"x":[1  [{"a":1},]  [{"a":1.}]""".split(),
            [],
        ),
    ),
}


@pytest.mark.parametrize("rule", RULE_CASES)
def test_rule_returns_expected_values(spark, rule):
    expression, cases = RULE_CASES[rule]
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


@pytest.mark.parametrize(
    ("balances", "warehouses", "stock"),
    [
        ([("A", 2.9), ("A", 2.9), ("B", -1.9), ("AB", 50)], ["A", "B"], 3),
        ([("A", -5), ("A", 2)], ["A"], 0),
        ([("A", 1), (None, 2), ("B", None)], [], 3),
    ],
)
def test_stock_truncates_each_balance_and_clamps_total_at_zero(
    spark, balances, warehouses, stock
):
    balances_json = python_json.dumps(
        [{"warehouse": w, "availableBalance": b} for w, b in balances]
    )
    assert evaluate(
        spark, listed_stock(warehouses), [balances_json], "warehouse_stock"
    ) == [stock]


def test_literal_prevents_sql_injection_and_variable_substitution(spark):
    unsafe_value = "x' OR '\\' ${env:HOME}"
    assert evaluate(spark, literal(unsafe_value), [""]) == [unsafe_value]


_STRINGS = st.text(alphabet='#{["\\:,1.te é🌿\n', max_size=6) | st.sampled_from(
    ["true", "null"]
)
_DOCUMENTS = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e20, 1e20) | _STRINGS,
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(_STRINGS, children, max_size=4),
    max_leaves=8,
)


@settings(max_examples=25, deadline=None, database=None)
@given(values=st.lists(_DOCUMENTS, min_size=5, max_size=20))
def test_json_values_round_trip(spark, values):
    results = evaluate(
        spark,
        json_field_expr(TEXT),
        [python_json.dumps({"a": value}) for value in values],
    )
    for value, result in zip(values, results, strict=True):
        is_null_or_string = value is None or isinstance(value, str)
        assert repr(result if is_null_or_string else python_json.loads(result)) == repr(
            value
        )


def test_large_documents_are_parsed_without_truncation(spark):
    element = literal(r'{"note":"a \"quoted\" word","other":null},')
    body = f"""concat('[', repeat({element}, 200000), '{{"a":7}}]')"""
    items = json.items("x", {"a": INTEGER})
    summary_df = project(project(spark.range(1), x=body), items=items).selectExpr(
        "size(items)", "array_max(items.a)"
    )
    assert tuple(summary_df.first()) == (200001, 7)
