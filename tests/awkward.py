"""Small edge-case tables for the tests. All data, including the malformed text, is synthetic.

The data is skewed: one item and one category each hold about a third of the rows. Few distinct prices and small
increments make ties common. Rows arrive late, duplicated and out of order, and nullable columns are often null.
"""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfstats.sources import schemas

START_DATE = datetime.date(2024, 1, 24)
HOT_ITEM_ID = 9_000_000_001
NEVER_PRICED, PRICED_LATE = 7, 8
ITEM_IDS = [-3, 0, *range(1, 40), 2**62]
TERMS = [
    "lamps",
    "Lamps",
    "LAMPS",
    "lamps ",
    "Écrans",
    "a/b=c",
    "",
    "😀",
    "￮",
    *"pqrstuvw",
]
PRICES = [None, 0.0, -2.5, 9.99, 10.0, 10.0, 10.0, 12.25, 20.0, 1299.5]
NAMES = [
    None,
    "",
    'Oak "Desk"\tLamp\n',
    "New Oak Desk Lamp",
    "چراغ 🔥",
    "Long " * 1200,
    "Red Mug",
    "Blue Mug",
]

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    " 7\t",
    "+7",
    "-7",
    "007",
    "1,299",
    "NaN",
    "nan",
    "12d",
    "1.5e3",
    "1e999",
    "5.",
    ".5",
]
EDGE_CASE_NUMBERS += ["٧", "9223372036854775808", "Infinity", "7\n", "0x10", "1_0"]
EDGE_CASE_COUNTS = [
    None,
    "",
    "5K sold",
    "1.25K sold",
    "1.2M sold",
    "1K+ sold",
    "1,234 sold",
    "\t3 sold ",
    "K sold",
]
EDGE_CASE_COUNTS += [
    "3 Sold",
    "-3 sold",
    "0.0009K",
    "2.9",
    "9223372036854775.808K",
    "1.K sold",
]
EDGE_CASE_DISCOUNTS = [None, "", "35% off", " 35% Off\t", "3.5% Off", "-5% Off", "35"]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "[]",
    "null",
    '{"mods":{}}',
    '{"mods":{"listItems":null}}',
    '{"mods":7}',
]
EDGE_CASE_BODIES += [
    '{"mods":{"listitems":[]}}',
    '{"mods":{"listItems":{}}}',
    '{"mods":{"listItems":[{"itemId":"1"}',
]
EDGE_CASE_BODIES += [
    '{"mods":{"listItems":[]}} x',
    '{"mods":{"listItems":[]}},"a":1',
    "{'mods':{'listItems':[]}}",
]
EDGE_CASE_ELEMENTS = [
    None,
    5,
    "text",
    [{"itemId": "1"}],
    '{"itemId":"1","review":""}',
    {},
]
EDGE_CASE_FIELDS = [
    {"price": 10},
    {"inStock": "true"},
    {"review": True},
    {"offer": {"name": "x", "price": 1}},
    {"NAME": "x"},
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.TABLES.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int, n_days: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, with a change log spanning up to ``n_days`` days."""
    rng = random.Random(seed)
    tables = {
        "product": _generate_products(rng),
        "product_changes": _generate_changes(rng, n_days),
        "observations": _with_duplicates(rng, _generate_observations(rng, n_days)),
        "raw_listings": _with_duplicates(rng, _generate_raw_listings(rng)),
        "responses": _with_duplicates(rng, _generate_responses(rng)),
        "watchlist": [
            (3 * position, term)
            for position, term in enumerate([*TERMS[:-3], "écrans", "unseen"])
        ],
        "watchlist_edits": _generate_watchlist_edits(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _date_at_offset(offset: int) -> datetime.date:
    return START_DATE + datetime.timedelta(offset)


def _random_item_id(rng: random.Random, item_ids: list[int] = ITEM_IDS) -> int:
    return HOT_ITEM_ID if rng.random() < 1 / 3 else rng.choice(item_ids)


def _term_for_item(rng: random.Random, itemid: int) -> str:
    if itemid == HOT_ITEM_ID or rng.random() < 0.04:
        return rng.choice(TERMS)
    return TERMS[0] if itemid % 3 == 0 else TERMS[itemid % len(TERMS)]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )


def _random_details(rng: random.Random) -> tuple:
    in_stock = rng.choice([True, True, False, None])
    rating = rng.choice([None, 0.0, 3.5, 4.75])
    return (
        rng.choice(NAMES),
        in_stock,
        rng.choice([-5, 0, 9, 10, 35]),
        rating,
        rng.choice([0, 1, 12]),
    )


def _generate_products(rng: random.Random) -> list[tuple]:
    rows = []
    for seq in range(-5, 100):
        itemid = _random_item_id(rng, [*ITEM_IDS[:-5], 100, 101])
        category = None if rng.random() < 0.1 else _term_for_item(rng, itemid)
        state = rng.choice(PRICES), rng.randrange(3)
        rows.append(
            (
                seq,
                rng.choice([None, _date_at_offset(-1)]),
                category,
                itemid,
                *state,
                *_random_details(rng),
            )
        )
    return rows


def _generate_changes(rng: random.Random, n_days: int) -> list[tuple]:
    days = [offset for offset in range(n_days) if offset % 11 != 10]
    rows, states = [], {}
    for index, offset in enumerate(days):
        for _ in range(24):
            itemid = _random_item_id(rng, ITEM_IDS[: 12 + offset])
            is_unpriced = itemid == NEVER_PRICED or (
                itemid == PRICED_LATE and offset < 0.7 * n_days
            )
            old_price, old_sold = states.get(
                itemid, (None, rng.choice([0, 0, 50, 990]))
            )
            price = None if is_unpriced else rng.choice([old_price, rng.choice(PRICES)])
            sold = (
                0
                if rng.random() < 0.05 or itemid == 6
                else old_sold + rng.choice([-1, 0, 0, 1, 1, 2, 100])
            )
            states[itemid] = price, sold
            date = _date_at_offset(
                rng.choice(days[max(index - 6, 0) : index + 1])
                if rng.random() < 0.1
                else offset
            )
            if rng.random() < 0.95:
                rows.append((itemid, date, sold, price, old_price, old_sold))
        if index % 9 == 1:
            rows += rows[-20:] + rows[-1:] * 20
    return [(7 * position - 100, *row) for position, row in enumerate(rows)]


def _generate_observations(rng: random.Random, n_days: int) -> list[tuple]:
    rows = []
    for seq in range(-20, 400):
        itemid = _random_item_id(rng, [*ITEM_IDS[3:], 200, 201])
        date = _date_at_offset(
            n_days - 2 + (rng.randrange(7) if rng.random() < 0.1 else (seq + 20) // 60)
        )
        rows.append(
            (
                seq,
                date,
                _term_for_item(rng, itemid),
                itemid,
                rng.choice(PRICES),
                rng.randrange(3),
                *_random_details(rng),
            )
        )
    return rows


def _random_raw_listing(rng: random.Random) -> dict:
    def maybe_edge_case(default: str, edge_cases: list) -> str | None:
        return rng.choice(edge_cases) if rng.random() < 0.1 else default

    return {
        "itemId": maybe_edge_case(
            str(_random_item_id(rng, [*ITEM_IDS, 300, 301])), EDGE_CASE_NUMBERS
        ),
        "price": maybe_edge_case(
            rng.choice(["10", "10.00", "12.25", None]), EDGE_CASE_NUMBERS
        ),
        "itemSoldCntShow": maybe_edge_case(
            rng.choice(["1 sold", "1 sold", "1.2K sold"]), EDGE_CASE_COUNTS
        ),
        "name": rng.choice(NAMES),
        "inStock": rng.choice([True, False, None]),
        "discount": maybe_edge_case("35% Off", EDGE_CASE_DISCOUNTS),
        "ratingScore": maybe_edge_case("4.5", EDGE_CASE_NUMBERS),
        "review": maybe_edge_case("12", EDGE_CASE_NUMBERS),
    }


def _generate_raw_listings(rng: random.Random) -> list[tuple]:
    return [
        (
            seq,
            _date_at_offset(60 + seq % 4),
            _term_for_item(rng, seq),
            *_random_raw_listing(rng).values(),
        )
        for seq in range(400)
    ]


def _random_list_element(rng: random.Random):
    if rng.random() < 0.03:
        return rng.choice(EDGE_CASE_ELEMENTS)
    listing = {
        key: value
        for key, value in _random_raw_listing(rng).items()
        if rng.random() < 0.97
    }
    return listing | (rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.3 else {})


def _generate_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for batch_id, offset in ((-1, 70), (20, 71), (30, 71), (2**40, 72)):
        for position, term in enumerate(TERMS[:9]):
            for page in (1, 2, 3, 50, 51):
                payload = {
                    "mods": {
                        "listItems": [
                            _random_list_element(rng)
                            for _ in range(rng.choice([0, 0, 3, 9]))
                        ]
                    }
                }
                body = json.dumps(
                    payload,
                    indent=rng.choice([None, 1]),
                    ensure_ascii=rng.random() < 0.5,
                )
                status = rng.choice([200] * 18 + [None, 206, 503])
                content_type = rng.choice(
                    ["application/json"] * 15
                    + [None, "text/html; charset=utf-8", "TEXT/HTML"]
                )
                body = (
                    rng.choice(EDGE_CASE_BODIES) if rng.random() < 0.2 else f" {body}\n"
                )
                if rng.random() < 0.9:
                    rows.append(
                        (
                            batch_id,
                            _date_at_offset(offset),
                            term,
                            3 * position,
                            page,
                            status,
                            content_type,
                            body,
                        )
                    )
    return rows


def _generate_watchlist_edits(rng: random.Random) -> list[tuple]:
    terms = [
        *TERMS[:12],
        None,
        "",
        " ",
        "hot",
        "hot",
        "hot",
        "hot",
        *(f"term {i}" for i in range(20)),
    ]
    actions = ["track", "track", "track", "untrack", "TRACK"]
    timestamp = datetime.datetime(2024, 3, 23)
    return [
        (2 * i - 9, timestamp, rng.choice(actions), rng.choice(terms))
        for i in range(200)
    ]
