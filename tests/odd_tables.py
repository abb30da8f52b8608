"""Generate a small dataset of edge cases. All data is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.building import DAY, body, date_range, make_element, write_tables

AS_OF = date(2024, 10, 28)
EDGE_CASE_IDS = ["a", "A", "a ", "", 'é,"q"\n\\', "\U0001f50c", "Ａ"]
PLAIN_IDS = ["1:8741", "1:8742", "1:8743", "1:8744", "2:8741", "2:9", "3:8741"]
REGISTERED_SERIES_IDS = [*PLAIN_IDS, *EDGE_CASE_IDS[:5], "never loaded"]

INVALID_DATETIMES = [
    *[
        None,
        7,
        {"at": 1},
        "",
        "junk",
        "2024-10-27",
        "2024-10-27T05",
        "2024-10-27T05:00",
        "2024-10-27 05:00:00",
    ],
    *[
        "2024-02-30T05:00:00",
        "2024-10-27T24:00:00",
        "2024-10-27T05:60:00",
        " 2024-10-27T05:00:00",
    ],
    *[
        "2024-10-27T05:00:00\n",
        "2024-10-27T05:00:00+0200",
        "2024-10-27T05:00:00.",
        '2024-10-27T"é:00',
    ],
]
VALID_DATETIMES = [
    *[
        "2024-10-27T02:00:00+02:00",
        "2024-10-27T02:00:00.000+01:00",
        "2024-03-31T02:30:00",
        "2024-10-27T23:00:00Z",
    ],
    *["2024-10-27T23:15:00.123456-03:30", "2024-10-28T00:00:00.5Z"],
]
EDGE_CASE_VALUES = [
    *[None, "1.5", "NaN", True, [1], {"a": 1}],
    *[0, -3, 1.000005, -1.000005, 1.0000049999, 99999.999995, 1e5, 1e30],
]
MALFORMED_BODIES = [
    *[
        None,
        "",
        " ",
        "null",
        "12",
        "[]",
        "{}",
        "<html>\r\n</html>",
        "{},{}",
        '{"indicator":[]}',
        '{"indicator":{}}',
    ],
    *[
        '{"indicator":{"values":{}}}',
        '{"indicator":{"values":null}}',
        '{"Indicator":{"values":[{"value":1}]}}',
    ],
    *[body(), body({}), body(1, None), body({"value": 1}), body({"datetime": None})],
    body({"value": 1, "datetime": None}),
    body({"Value": 1, "datetime": VALID_DATETIMES[0]}),
    body(make_element(DAY, 1, 5))[:-1],
    body(make_element(DAY, 1, 5)) + " x",
    body(make_element(DAY, 1, 5)) + "}",
    body(make_element(DAY, 1, 5)).replace('"', "'"),
    f"[{body(make_element(DAY, 1, 5))}]",
    f"\n {body(make_element(DAY, 1, 5))}\r\n",
    body(7, make_element(DAY, 2, 5), None, [1], "text"),
    body(make_element(DAY, 3, 5, geo_id=None)),
    body(make_element(DAY, 4, None, price=9)),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    history = _generate_history(rng)
    curated = _generate_curated(rng, history)
    write_tables(
        output_dir,
        price_series=_generate_series(rng),
        hour_bands=[
            (9, "night", 0, 7),
            (2, "early", 0, 7),
            (5, "día", 6, 17),
            (7, "late", 20, 23),
            (8, "none", 22, 3),
        ],
        price_history=history,
        hourly_prices=curated,
        stored_daily_stats=_generate_stats(rng, curated),
        price_batches=_generate_batches(rng, history),
        price_staging=_generate_staging(rng),
        processed_files=_files(),
        range_responses=_generate_range_responses(rng),
        day_responses=_generate_day_responses(rng),
    )


def _generate_series(rng):
    def get_indicator_and_geo_ids(index, series_id):
        return series_id.split(":") if series_id in PLAIN_IDS else ("odd", f"g{index}")

    return [
        (
            series_id,
            *get_indicator_and_geo_ids(index, series_id),
            None,
            rng.choice([None, 50.0, 170.0]),
        )
        for index, series_id in enumerate(REGISTERED_SERIES_IDS)
    ]


def _generate_price(rng):
    return rng.choices(
        [round(rng.gauss(120, 45), 2), None, 150.0, 9999.99], [94, 3, 2.7, 0.3]
    )[0]


def _generate_history(rng):
    def make_rows(series_id, days, price_fn, hours=range(24)):
        return [
            (series_id, day, hour, price_fn(), "EUR/MWh")
            for day in days
            for hour in hours
        ]

    def sample_price():
        return _generate_price(rng)

    recent_days = date_range(date(2024, 8, 20), 69)
    rows = make_rows(
        "1:8741",
        date_range(date(2023, 10, 25), 8)
        + date_range(date(2024, 3, 29), 5)
        + recent_days,
        sample_price,
    )
    rows += make_rows("1:8742", recent_days[20:], sample_price, range(6, 20))
    rows += make_rows("1:8743", recent_days[-20:], lambda: 0.1) + make_rows(
        "1:8744", recent_days[-20:], lambda: 0.1
    )
    rows += make_rows("2:8741", recent_days[:38], lambda: 0.0) + make_rows(
        "2:8741", recent_days[38:], sample_price, [1, 9]
    )
    rows += make_rows(
        "2:9", recent_days, lambda: -round(rng.uniform(1, 40), 2), [0, 7, 21]
    )
    rows += make_rows("3:8741", recent_days[-3:], lambda: None)
    rows += make_rows("a", [DAY], lambda: 151.0, [5]) + make_rows(
        "A", date_range(date(2024, 10, 30), 3), lambda: 200.0
    )
    rows += make_rows(
        "a ", [date(2020, 2, 29), date(2022, 1, 1)], sample_price, [18, 19]
    )
    for series_id in EDGE_CASE_IDS[3:]:
        rows += make_rows(series_id, recent_days[-16::2], sample_price)
    edge_case_prices = [1.000005, -1.000005, 1e5, -0.0, 1e-7]
    rows += [
        ("1:8742", DAY, hour, price, "EUR/MWh")
        for hour, price in enumerate(edge_case_prices)
    ]
    rows += [("1:8742", DAY, 22, 7.25, unit) for unit in ["", "eur/mwh", " EUR/MWh"]]
    for edge_index, day in enumerate(recent_days[:12]):
        curve = [round(rng.uniform(20, 200), 2) for _ in range(24)]
        for node in (edge_index, edge_index + 1):
            rows += [
                (f"chain {node * 5 % 13}", day, hour, price, "EUR/MWh")
                for hour, price in enumerate(curve)
            ]
    rows += (
        make_rows("1:8741", [DAY] * 300, sample_price, [12])
        + make_rows("1:8741", [DAY], sample_price, [2])
        + rng.sample(rows, 200)
    )
    rng.shuffle(rows)
    return rows


def _generate_curated(rng, history):
    prices_by_key = {
        row[:3]: row[3]
        for row in history
        if row[1] >= date(2024, 9, 27) and abs(row[3] or 0) < 1e4
    }
    prices_by_key |= {
        ("only curated", DAY, hour): price
        for hour, price in enumerate([-0.00001, -0.00002])
    }
    return [
        (
            *key,
            Decimal(f"{(price or 0) + rng.choice([0, 0, 0, 1]):.5f}"),
            "old",
            rng.choice([None, datetime(2024, 3, 31, 2, 30)]),
        )
        for key, price in prices_by_key.items()
        if rng.random() < 0.93
    ]


def _generate_stats(rng, curated):
    daily_keys = [
        key for key in sorted({row[:2] for row in curated}) if rng.random() < 0.7
    ] + [("orphan", DAY)]
    flat_price = Decimal("0.1")
    return [
        (
            *key,
            flat_price,
            flat_price,
            flat_price,
            0,
            0,
            rng.choice([None, datetime(2024, 10, 27, 2, 30)]),
        )
        for key in daily_keys
    ]


def _generate_batches(rng, history):
    stored_prices = {row[:3]: row[3] for row in history}
    rows = []
    for batch_id in rng.sample(range(-5, 500), 60):
        arrived_at = datetime(2024, 10, 27, 2, 30) + timedelta(
            hours=11 * rng.randrange(12)
        )
        first_day = rng.choice(
            [date(2024, 9, 30), date(2024, 10, 26), DAY, date(2024, 10, 31)]
        )
        series_ids = rng.sample(
            ["1:8741", "1:8742", "3:8741", "a", "a ", "", "unlisted"], 2
        )
        for seq in rng.sample(range(-70, 200), rng.randrange(1, 70)):
            key = (
                rng.choice(series_ids),
                first_day + timedelta(days=rng.randrange(2)),
                rng.randrange(24),
            )
            price = rng.choice([_generate_price(rng), stored_prices.get(key), 160.0])
            delay = timedelta(hours=rng.choice([0, 0, 0, 22]))
            rows.append((batch_id, seq, *key, price, "EUR/MWh", arrived_at + delay))
    return rows + rng.choices(rows, k=300)


def _generate_staging(rng):
    dates = [str(DAY)] * 12 + [
        "2024-09-30",
        "2021-01-01",
        None,
        "",
        "2024-02-30",
        "2024-10-7",
        f" {DAY}",
        f"{DAY}\n",
    ]
    prices = [
        "1.000005",
        "-1.000005",
        "1.0000049",
        "99999.9999949",
        "99999.999995",
        "-100000",
        "77.5",
        "0",
        "12.25",
    ]
    units = ["EUR/MWh"] * 6 + [None, "", "€" * 10, "x" * 11]
    return [
        (
            seq,
            rng.choice(REGISTERED_SERIES_IDS),
            rng.choice(dates),
            rng.choice([*range(-1, 25), None]),
            rng.choice([None, *map(Decimal, prices)]),
            rng.choice(units),
        )
        for seq in rng.sample(range(5000), 700)
    ]


def _files():
    header = "fecha,hora,precio_kwh,unidad"
    line = "2024-10-27,1,1.000005,EUR/MWh"
    edge_case_lines = [
        *[
            ",-5,,",
            "2024-13-45,99,-0.5,€€€€€€€€€€",
            '"a,2,3,b"',
            "#x,+3,1e2, u ",
            "a\\,1,.5,\\",
            "x,2147483647,5.,y",
        ],
        *[
            "x,2147483648,1,y",
            "x,,1,y",
            "x, 1,1,y",
            "x,1.0,1,y",
            "x,1,99999.999995,y",
            "x,1,NaN,y",
            "x,1,1 ,y",
        ],
        *[
            "x,1,1d,y",
            "x,1,1",
            "x,1,1,y,",
            " ",
            "2024-10-270,1,1,y",
            "x,1,1,12345678901",
            "x\ry,1,1,y",
            'x,1,1,""',
        ],
    ]
    csv_texts = [
        *[
            None,
            "",
            "\n",
            header,
            f"{header}\n",
            line,
            f"{header} \n{line}",
            header.replace(",", ";"),
        ],
        f"\r\n{header}\r\n\r\n{line}\r\n{line}",
        f"{header},fecha_str\n{line},anything at all\n",
        f"{header},fecha_str\n{line}",
        *(
            f"{header}\n{line}\n{edge_case_line}\n"
            for edge_case_line in edge_case_lines
        ),
    ]
    return [
        (file_id, EDGE_CASE_IDS[file_id % 5], DAY, text)
        for file_id, text in enumerate(csv_texts)
    ]


def _generate_body(rng, days, geo_ids):
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_BODIES)
    price_keys = rng.choice([["value"]] * 5 + [["price"], ["value", "price"]])
    datetimes = rng.choice(
        [VALID_DATETIMES] * 3 + [VALID_DATETIMES + INVALID_DATETIMES]
    )
    include_geo_ids = rng.random() < 0.8
    elements = []
    for _ in range(rng.randrange(1, 40)):
        element = make_element(
            rng.choice(days),
            rng.randrange(24),
            rng.choice([_generate_price(rng)] * 40 + EDGE_CASE_VALUES),
        )
        element[rng.choice(price_keys)] = element.pop("value")
        if rng.random() < 0.2:
            element["datetime"] = rng.choice(datetimes)
        if include_geo_ids and rng.random() < 0.9:
            element["geo_id"] = rng.choice(geo_ids)
        elements.append(element)
    return body(*elements)


def _generate_fetch_attempt(rng):
    fetched_at = datetime(2024, 10, 26, 23, 59, 58) + timedelta(
        seconds=rng.choice([0, 0, 0.7, 3.2, 9000, 90000])
    )
    return fetched_at, rng.choice([200, 200, 200, 200, 503, None])


def _generate_range_responses(rng):
    first_window = (date(2021, 10, 29), date(2022, 1, 27))
    last_window = (date(2024, 10, 25), AS_OF)
    windows = [(DAY, AS_OF), first_window, last_window, (date(2024, 10, 26), DAY)]
    rows = [
        ("1:8741", "8741", DAY, DAY, datetime(2024, 3, 31, 2, 30), 200, text)
        for text in MALFORMED_BODIES
    ]
    for series_id in [*REGISTERED_SERIES_IDS[:-1], "unlisted"]:
        for window in windows:
            for _ in range(rng.randrange(4)):
                text = _generate_body(rng, window, [8741] * 6 + ["8741", 9, None])
                rows.append(
                    (series_id, "8741", *window, *_generate_fetch_attempt(rng), text)
                )
    return [
        (request_id, *row)
        for request_id, row in zip(rng.sample(range(9000), len(rows)), rows)
    ]


def _generate_day_responses(rng):
    rows = [
        (f"broken {index}", DAY, datetime(2024, 10, 28), 200, text)
        for index, text in enumerate(MALFORMED_BODIES)
    ]
    for indicator in ["1", "2", "3", "4", *EDGE_CASE_IDS]:
        for day in [date(2024, 9, 30), date(2024, 10, 25), date(2024, 10, 26), DAY]:
            for _ in range(rng.randrange(4)):
                text = _generate_body(
                    rng,
                    [day, day, day + timedelta(days=1)],
                    [8741, 8742, "8742", 9, None],
                )
                rows.append((indicator, day, *_generate_fetch_attempt(rng), text))
    return [
        (request_id, *row)
        for request_id, row in zip(rng.sample(range(9000), len(rows)), rows)
    ]
