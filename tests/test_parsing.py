"""Tests that JSON response and CSV parsing conform to their formats. All malformed inputs are synthetic."""

import json
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import DAY, NOON, create_df, collect_sorted_rows
from wattlake import schemas
from wattlake.functions import parsing
from wattlake.operators import processed_files, responses

DATETIME_FIELD = '"datetime":"2024-10-27T05:00:00Z"'


def make_body(*elements: str) -> str:
    return f'{{"indicator":{{"values":[{",".join(elements)}]}}}}'


def priced(value: str, other: str = "") -> str:
    return f'{{"value":{value},{DATETIME_FIELD}{other}}}'


VALID_BODY = make_body(priced("1"))
CASES = {
    VALID_BODY: ("ok", [1]),
    VALID_BODY + '],"x":[1': ("bad_json", []),
    VALID_BODY + '],"complete":true} junk': ("bad_json", []),
    f"{VALID_BODY},{VALID_BODY}": ("bad_json", []),
    make_body(priced("1", ",2:3")): ("bad_json", []),
    make_body(priced("01")): ("bad_json", []),
    f"[{VALID_BODY}]": ("no_indicator", []),
    json.dumps(VALID_BODY): ("no_indicator", []),
    VALID_BODY[:-1] + ',"indicator":null}': ("no_indicator", []),
    json.dumps({"indicator": {"values": f"[{priced('1')}]"}}): ("no_values", []),
    make_body(json.dumps(priced("1"))): ("no_datetime", []),
    make_body(priced('{"a":1,"a":2}'), priced("3")): ("ok", [None, 3]),
    make_body("7", priced('{"a":1,"a":2}'), priced('"3"'), priced("1", ',"value":4')): (
        "ok",
        [None, None, 4],
    ),
    make_body(priced("1", ',"geo_id":null,"a":1,"a":2')): ("ok", []),
    make_body(
        priced("1", ',"note":"' + '\\" 12 null ' * 50_000 + '"'), priced("1e999")
    ): ("ok", [1, None]),
}


def range_responses(spark, bodies):
    rows = [
        (request_id, "s", "8741", DAY, DAY, NOON, 200, body)
        for request_id, body in enumerate(bodies)
    ]
    return create_df(spark, schemas.RANGE_RESPONSES, rows).repartition(2)


def get_expected_status(body: str) -> str:
    try:
        root = json.loads(body, parse_constant=int)
    except ValueError:
        return "bad_json"
    if not isinstance(root, dict) or not isinstance(root.get("indicator"), dict):
        return "no_indicator"
    if not isinstance(values := root["indicator"].get("values"), list) or not values:
        return "no_values"
    keys = {key for element in values if isinstance(element, dict) for key in element}
    return (
        "no_datetime"
        if "datetime" not in keys
        else "ok" if keys & {"value", "price"} else "no_price"
    )


def test_parses_edge_case_response_bodies(spark):
    extracted_rows = (
        responses.extract_ranges(range_responses(spark, CASES)).orderBy("seq").collect()
    )
    statuses = collect_sorted_rows(
        responses.validate_ranges(range_responses(spark, CASES)),
        "request_id",
        "verdict",
    )
    actual = [
        (
            status,
            [
                row.price
                for row in extracted_rows
                if (row.request_id, row.verdict) == (request_id, "ok")
            ],
        )
        for request_id, status in statuses
    ]
    assert actual == list(CASES.values())


def test_validation_of_fuzzed_bodies_matches_reference_json_parser(spark):
    rng = random.Random(1)
    seed_bodies = [body for body in CASES if len(body) < 1000]
    fuzz_tokens = [*"{}[]\",:\\ \n-+.e0'/", "", "null", "true", "NaN", "12", "{}", "[]"]
    fuzz_tokens += ['"a":', '"value":', '"indicator":']

    def mutate(body: str) -> str:
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fuzz_tokens)
                + body[offset + rng.choice([0, 0, 1, 9]) :]
            )
        return body

    bodies = [mutate(rng.choice(seed_bodies)) for _ in range(6000)]
    statuses = collect_sorted_rows(
        responses.validate_ranges(range_responses(spark, bodies)),
        "request_id",
        "verdict",
    )
    assert [
        (bodies[i], status)
        for i, status in statuses
        if status != get_expected_status(bodies[i])
    ] == []


def test_prices_round_half_up_without_double_rounding(spark):
    rng = random.Random(2)
    raw_prices = [
        "1.0000049999999999999e0",
        "0e99",
        "1e-1000",
        "-0.000005",
        "99999.999995",
    ]
    for _ in range(2000):
        fraction_digits = rng.choice(
            ["5", "4" + "9" * rng.randrange(50), "5" + "0" * rng.randrange(50) + "1"]
        )
        raw_prices.append(
            f"{rng.randrange(-(10**11), 10**11)}.{fraction_digits}{rng.choice(['e-5', 'E-05', 'e-9', ''])}"
        )
    responses_df = create_df(
        spark,
        schemas.DAY_RESPONSES,
        [(1, "1", DAY, NOON, 200, make_body(*map(priced, raw_prices)))],
    )
    extracted_df = responses.extract_days(responses_df)
    actual = collect_sorted_rows(
        extracted_df.withColumn(
            "price", parsing.round_to_curated_price(F.col("price"))
        ),
        "seq",
        "price",
    )
    expected = [
        Decimal(raw_price).quantize(Decimal("0.00001"), ROUND_HALF_UP)
        for raw_price in raw_prices
    ]
    assert [price for _, price in actual] == [
        price if abs(price) < 10**5 else None for price in expected
    ]


@pytest.mark.parametrize(
    "price, unit, expected",
    [
        ("0e99", "\0a\0", [(0, "\0a\0")]),
        ("1e-9999999999", '"', [(0, '"')]),
        ("", "", [(None, None)]),
        ("1e5", "u", []),
    ],
)
def test_csv_fields_are_parsed_literally(spark, price, unit, expected):
    files_df = create_df(
        spark,
        schemas.PROCESSED_FILES,
        [(1, "s", DAY, f"fecha,hora,precio_kwh,unidad\n#,1,{price},{unit}")],
    )
    assert (
        collect_sorted_rows(
            processed_files.get_staging_rows(processed_files.parse_files(files_df)),
            "price",
            "unit",
        )
        == expected
    )
