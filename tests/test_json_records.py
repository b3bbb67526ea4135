"""Test JSON validation and pricing against Python's decoder. All bodies are synthetic, many deliberately malformed."""

import json
import random
import re
from decimal import Decimal

import pytest

from pricewright.operators.pricing import price_json_requests
from pricewright.operators.records import count_violations, validate_records
from tests.support import assert_rows, collect_column, make_df

VALUES = [
    "2",
    "0",
    "-0",
    "-3",
    "2.0",
    "2.50",
    "1e2",
    "1E+2",
    "100e-2",
    "150e-2",
    "1e-30",
    "0.0e999",
    "1e999",
    "0.001e3",
    "1e99999999999",
    "-0.0",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "9007199254740993.0",
    "9.223372036854775807e18",
    "2.000000000000000000000000001",
    "1" + "0" * 45,
    "true",
    "false",
    "null",
    '"2"',
    '" +2.0 "',
    '"2."',
    '"2.5"',
    '"1e2"',
    '"007"',
    '""',
    '"true"',
    '"2 "',
    '"null"',
    '"\\u0032"',
    '"٢"',
    '"2\\n"',
    '"a \\"1\\", 2]"',
    '"\\\\"',
    "[]",
    "[2]",
    "{}",
    '{"quantity":1,"quantity":2}',
    "01",
    "+1",
    "1.",
    ".5",
    "NaN",
    "Infinity",
    "'2'",
    "tru",
    '"\\q"',
    '"\t"',
]
KEYS = [
    "product_id",
    "quantity",
    "quantity",
    "Quantity",
    "\\u0071uantity",
    "end",
    " quantity",
    "null",
    'a\\"b',
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"{}"',
    "[]",
    "{}",
    " {\n} ",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]}",
    '{},{"end":"end"}]}',
    "[{}]",
    '{"a":1,}',
    "{a:1}",
    "{1:2}",
    '{"a":1 /* note */}',
    '{"a":[1',
    '{"a":"b',
    '{"product_id":1,"quantity":2,"note":"' + 'long \\" text ' * 20_000 + '"}',
]


def generate_request_bodies() -> list[str | None]:
    rng = random.Random(1)
    simple_bodies = [f'{{"product_id":5,"quantity":{value}}}' for value in VALUES]
    simple_bodies += [
        f'{{ "quantity" : 1 ,\n"product_id" : {value} }}' for value in VALUES
    ]
    random_bodies, corrupted_bodies = [], []
    for _ in range(1500):
        members = [
            f'"{rng.choice(KEYS)}":{rng.choice(VALUES)}'
            for _ in range(rng.randint(1, 3))
        ]
        random_bodies.append('{"product_id":1,' + ",".join(members) + "}")
    for body in random_bodies * 2:
        offset = rng.randrange(len(body) + 1)
        inserted_char = rng.choice(["", '"', ",", ":", "}", "]", "{", "\\", " ", "1"])
        corrupted_bodies.append(
            body[:offset] + inserted_char + body[offset + rng.randint(0, 1) :]
        )
    return [*EDGE_CASE_BODIES, *simple_bodies, *random_bodies, *corrupted_bodies]


def decode(body: str | None, parse_float=float):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant, parse_float=parse_float)
    except (TypeError, ValueError):
        return None


def parse_whole_number(value) -> int | None:
    if isinstance(value, str) and re.fullmatch(r" *[+-]?[0-9]+(\.0+)? *", value):
        value = Decimal(value)
    if (
        isinstance(value, (int, Decimal))
        and -(2**63) <= value < 2**63
        and value == int(value)
    ):
        return int(value)
    return None


def expected_response(body: str | None) -> tuple:
    record = decode(body, Decimal)
    fields = record if isinstance(record, dict) else {}
    product_id = parse_whole_number(fields.get("product_id"))
    quantity = parse_whole_number(fields.get("quantity"))
    if product_id is None or quantity is None:
        return "invalid_type", None, None, body
    return (
        ("ok", product_id, 10.0 * quantity, None)
        if quantity > 0
        else ("invalid_quantity", None, None, body)
    )


@pytest.fixture(scope="module")
def log(spark):
    return make_df(
        spark, "request_id bigint, body string", enumerate(generate_request_bodies())
    )


def test_responses_match_python_reference(log):
    responses_df = price_json_requests(log).select(
        "request_id", "status", "product_id", "total_price", "body"
    )
    assert_rows(
        responses_df,
        [
            (index, *expected_response(body))
            for index, body in enumerate(generate_request_bodies())
        ],
    )


@pytest.mark.parametrize(
    "schema",
    [
        {},
        {"quantity": int},
        {"quantity": float},
        {"quantity": bool},
        {"quantity": (str, type(None))},
        {"quantity": (list, dict), "product_id": object},
        {"quantity": object, "Quantity": object},
        {"end": int},
        {'a"b': int},
        {"quantity": bytes},
    ],
    ids=str,
)
def test_schema_validation_matches_isinstance(log, schema):
    def is_valid(record) -> bool:
        if not isinstance(record, dict):
            return False
        return all(
            key in record and isinstance(record[key], expected_type)
            for key, expected_type in schema.items()
        )

    expected = [
        (index, body, is_valid(decode(body)))
        for index, body in enumerate(generate_request_bodies())
    ]
    assert_rows(validate_records(log, "body", schema), expected)


def test_count_violations_deduplicates_records(spark):
    rows = [
        (1, '{"a":1}'),
        (1, '{"a":1}'),
        (2, '{"a":null}'),
        (3, "[]"),
        (4, '{"a":1,"b":""}'),
    ]
    counts_df = count_violations(
        make_df(spark, "id bigint, body string", rows),
        "body",
        {"a": int, "b": str},
        key="id",
    )
    assert_rows(
        counts_df,
        [
            ("b", "missing_key", 2, 1),
            ("a", "wrong_type", 1, 2),
            ("body", "not_object", 1, 3),
        ],
    )


def test_unit_price_is_configurable(spark):
    requests_df = make_df(
        spark, "request_id bigint, body string", [(1, '{"product_id":1,"quantity":4}')]
    )
    assert collect_column(
        price_json_requests(requests_df, unit_price=2.5), "total_price", "request_id"
    ) == [10.0]
