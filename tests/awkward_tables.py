"""Generators for small raw tables with many nulls, duplicates, ties and unusual strings.

All data is synthetic, including the malformed response bodies.
"""

import json
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from gridgap.feeds.decode import DISPLACEMENT_LIST_KEYS, WEATHER_FIELDS
from gridgap.sources.schemas import DISPLACED_GROUPS, INDICATOR_CODES

# U+1F30D and U+FFEE sort differently by code point than by UTF-16 code unit.
CODES = ("XAA0000", "xaa0000", "XAA0000 ", "O'B", "É", "\U0001f30d", "\uffee", "")
CITIES = ("Ayo", "ayo", 'Ñ, "old" town')
INDICATORS = (*INDICATOR_CODES.values(), "UNUSED")
LOAD_TIMES = (
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 1),
    datetime(2026, 1, 1),
    datetime(2031, 1, 1, 0, 0, 0, 5),
)


def _with_random_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-20, 2 * len(rows)), len(rows)), rows)
    ]


def _value_or_null(rng: Random, value):
    return None if rng.random() < 0.15 else value


def _name(rng: Random) -> str:
    return rng.choice(["Old name", "New name", "new name "])


def _random_indicator_row(rng: Random) -> tuple:
    indicator = rng.choice(INDICATORS)
    values = (
        [0.0, 3.0, 32e5, 8e6, 1234567.5]
        if indicator == "SP.POP.TOTL"
        else [0.0, 0.35, 1.005, 30.0, 40.0, 104.5]
    )
    year = rng.randint(2021, 2025)
    loaded_at = rng.choice(LOAD_TIMES)
    return (
        rng.choice(CODES),
        _name(rng),
        indicator,
        "Label",
        year,
        rng.choice(values),
        loaded_at,
    )


def _random_displacement_row(rng: Random) -> tuple:
    counts = [rng.choice([0, 0, 1, 100_000, 400_000]) for _ in DISPLACED_GROUPS]
    year = _value_or_null(rng, rng.randint(2021, 2025))
    return (
        rng.choice(CODES),
        _name(rng),
        year,
        *counts,
        sum(counts),
        rng.choice(LOAD_TIMES),
    )


def _random_weather_rows(rng: Random) -> list[tuple]:
    rows = []
    for code, city in product(CODES[1:], CITIES):
        start_date = rng.choice(
            [date(1969, 12, 1), date(2023, 12, 20), date(2024, 2, 27)]
        )
        for offset in range(rng.choice([1, 2, 70, 560, 560])):
            for _ in range(rng.choice([0, *[1] * 12, 2, 3])):
                measures = (
                    (
                        rng.choice([None, 0.0, 150.005, 1 / 3, *[333.3] * 16])
                        if city != "ayo"
                        else 21.5
                    ),
                    _value_or_null(
                        rng, rng.choice([30.0, 30.1, 31.005, 30.399999618530273])
                    ),
                    _value_or_null(rng, rng.choice([0.0, 0.005, 1.0, 1e-7, 0.1 + 0.2])),
                    _value_or_null(rng, rng.choice([-1.005, -2.675])),
                )
                if rng.random() < 0.01:
                    measures = (None, -40.0, 77.0, None)
                day = start_date + timedelta(offset) if rng.random() > 0.01 else None
                rows.append(
                    (code, _name(rng), city, day, *measures, rng.choice(LOAD_TIMES))
                )
    return rows


def _random_payload_row(rng: Random, feed: str | None = None) -> tuple:
    feed = feed or rng.choice(
        ["indicator", "indicator", "weather", "weather", "displacement", "Weather"]
    )
    city = _value_or_null(rng, rng.choice(CITIES)) if feed == "weather" else None
    indicator = (
        _value_or_null(rng, rng.choice(INDICATORS)) if feed == "indicator" else None
    )
    text = json.dumps(_random_payload_content(rng, feed), indent=rng.choice([None, 1]))
    body = rng.choice(
        [
            *[text] * 14,
            text[:-1],
            text + "]",
            text + " 1",
            "",
            None,
            "null",
            "[]",
            "{}",
            "<p>",
        ]
    )
    fetched_at = datetime(2026, 3, 8) + timedelta(minutes=50 * rng.randint(0, 5))
    status = rng.choice([*[200] * 8, 399, 400, None])
    return (
        feed,
        rng.choice(CODES),
        "Fetched name",
        city,
        indicator,
        None,
        fetched_at,
        status,
        body,
        None,
    )


def _random_payload_content(rng: Random, feed: str):
    def random_list(factory):
        return [factory() for _ in range(rng.randint(0, 5))]

    def random_number():
        return rng.choice(
            [0, 12, -3.25, "45.5", "1e2", None, "..", "NaN", "Infinity", True, [1], {}]
        )

    def random_year():
        return rng.choice([2024, 2026, "2025", "2026", "2024Q1", 2024.5, None])

    def random_date():
        return rng.choice(
            [
                "2024-02-29",
                "2026-05-01",
                "2026-05-02",
                "2026-02-30",
                "2026-5-1",
                "",
                None,
                7,
            ]
        )

    def random_counts():
        values = [0, 7, 9.9, -9.9, "12", "1.5", "", "-", None, False, [2]]
        return {
            "year": random_year(),
            **{group: rng.choice(values) for group in rng.sample(DISPLACED_GROUPS, 3)},
        }

    if feed == "indicator":
        return [
            {"page": 1},
            random_list(lambda: {"date": random_year(), "value": random_number()}),
        ]
    if feed == "displacement":
        return {
            key: rng.choice([random_list(random_counts), None, "none"])
            for key in rng.sample(DISPLACEMENT_LIST_KEYS, 3)
        }
    measures = {
        field: random_list(random_number)
        for field in rng.sample(list(WEATHER_FIELDS.values()), 3)
    }
    return {"daily": {"time": random_list(random_date), **measures}}


def _random_retail_tables(rng: Random) -> dict[str, list[tuple]]:
    def pick_or_null(*values):
        return _value_or_null(rng, rng.choice(values))

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 4)

    customer_ids = ["c1", "C1", "c1 ", "é", "e\u0301", "", "c2"]
    skus = ["A", "a", "B", "C", "D", "E"]
    order_ids = [f"o{n}" for n in range(25)] + ["\U0001f30d", "\uffee"]
    timestamps = [
        datetime(2024, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 3, 9, 2, 30),
        datetime(2026, 6, 10, 0, 0, 1, 7),
    ]
    texts = ["", " padded ", 'a, "b"\\', "two\nlines", "名前"]
    product_types = ["jaffle", "beverage", "Beverage", "", None]
    return {
        "raw_customers": with_duplicates(
            [(pick_or_null(*customer_ids[1:]), pick_or_null(*texts)) for _ in range(9)]
        ),
        "raw_orders": with_duplicates(
            [
                (
                    pick_or_null(*order_ids),
                    pick_or_null(*customer_ids[:-1]),
                    pick_or_null(*timestamps),
                    pick_or_null("s1", "s2", "gone"),
                )
                + (pick_or_null(500, -250), pick_or_null(0, 35), pick_or_null(500, 535))
                for _ in range(45)
            ]
        ),
        "raw_items": with_duplicates(
            [
                (
                    pick_or_null(f"i{n}", "i0"),
                    pick_or_null(*order_ids),
                    pick_or_null(*skus),
                )
                for n in range(60)
            ]
        ),
        "raw_stores": [("s1", "Main ", timestamps[0], 0.075), ("s2", None, None, None)],
        "raw_products": [
            (
                sku,
                pick_or_null(*texts),
                product_type,
                pick_or_null(500, 1),
                pick_or_null(*texts),
            )
            for sku, product_type in zip(skus, product_types)
        ],
        "raw_supplies": with_duplicates(
            [
                (
                    pick_or_null("m1", "m2"),
                    pick_or_null(*texts),
                    pick_or_null(3, 700),
                    pick_or_null(True, False),
                    pick_or_null(*skus[1:]),
                )
                for _ in range(12)
            ]
        ),
    }
