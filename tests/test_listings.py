"""Tests for parsing response pages and display text. The malformed bodies and values are synthetic."""

import json
import math
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstats.operators import listings
from tests.awkward import EDGE_CASE_COUNTS, EDGE_CASE_NUMBERS
from tests.rows import make_response_body, day, table, values

JSON_CONTENT_TYPE = "application/json"


def test_page_is_classified_by_first_matching_outcome(spark):
    cases = [
        (200, JSON_CONTENT_TYPE, make_response_body({"itemId": "7"}), "ok", 1),
        (200, None, f" \n{make_response_body()}\t", "ok", 0),
        (200, "TEXT/HTML", make_response_body(1, None, "x"), "ok", 3),
        (200, " text/html", '{"a":1,"a":2,"mods":{"listItems":[{}]}}', "ok", 1),
        (
            200,
            JSON_CONTENT_TYPE,
            '{"mods":{"listItems":[7,{"itemId":"1","x":1,"x":2}]}}',
            "ok",
            2,
        ),
        (200, JSON_CONTENT_TYPE, '{"x":1}', "missing_items", 0),
        (200, JSON_CONTENT_TYPE, f"[{make_response_body({})}]", "missing_items", 0),
        (200, JSON_CONTENT_TYPE, '{"mods":{"listItems":"[]"}}', "missing_items", 0),
        (200, JSON_CONTENT_TYPE, '{"Mods":{"listItems":[]}}', "missing_items", 0),
        (200, JSON_CONTENT_TYPE, "null", "missing_items", 0),
        (200, JSON_CONTENT_TYPE, "{bad", "bad_json", 0),
        (200, JSON_CONTENT_TYPE, "", "bad_json", 0),
        (200, JSON_CONTENT_TYPE, None, "bad_json", 0),
        (200, JSON_CONTENT_TYPE, make_response_body() + "}", "bad_json", 0),
        (200, JSON_CONTENT_TYPE, make_response_body() + "]", "bad_json", 0),
        (
            200,
            JSON_CONTENT_TYPE,
            make_response_body() + make_response_body(),
            "bad_json",
            0,
        ),
        (200, JSON_CONTENT_TYPE, make_response_body() + ',"end":true}', "bad_json", 0),
        (
            200,
            JSON_CONTENT_TYPE,
            '{"mods":{"listItems":[{"price":NaN}]}}',
            "bad_json",
            0,
        ),
        (
            200,
            JSON_CONTENT_TYPE,
            '{"mods":{"listItems":[{"name":"raw\ttab"}]}}',
            "bad_json",
            0,
        ),
        (200, JSON_CONTENT_TYPE, '{"mods":{"listItems":[{},]}}', "bad_json", 0),
        (200, "text/html; charset=utf-8", make_response_body({}), "html", 0),
        (503, "text/html", make_response_body({}), "http_error", 0),
        (None, JSON_CONTENT_TYPE, make_response_body({}), "request_error", 0),
    ]
    responses = table(
        spark, "responses", "status content_type body", [case[:3] for case in cases]
    )
    outcomes = listings.classify_responses(responses.union(responses))
    assert values(outcomes, "outcome n_listings", order_by="page") == [
        case[3:] for case in cases
    ]


def test_extract_listings_preserves_raw_values(spark):
    listing_json = '{"itemId": 7, "price": 1299.50, "review": 1.5e3, "name": "Caf\\u00e9 \\"price\\": 1", "inStock": true}'
    nested = json.dumps(
        {
            "offer": {"name": "inner", "price": 1},
            "Name": "x",
            "inStock": "true",
            "review": "",
        }
    )
    mixed_elements = f'5, null, [{listing_json}], {json.dumps(listing_json)}, {{"itemId": "8", "price": null}}'
    pages = [
        ('{"mods":{"listItems":[' + elements + "]}}",)
        for elements in (f"{listing_json}, {nested}", mixed_elements)
    ]
    extracted = listings.extract_listings(table(spark, "responses", "body", pages))
    assert values(extracted, "page pos itemid price review name instock") == [
        (1, 0, "7", "1299.50", "1.5e3", 'Café "price": 1', True),
        (1, 1, None, None, "", None, None),
        *((2, pos, None, None, None, None, None) for pos in range(4)),
        (2, 4, "8", None, None, None, None),
    ]
    assert set(values(extracted, "date category")) == {(day(1), "lamps")}


def test_extract_listings_handles_duplicate_keys_and_nested_values(spark):
    nested = '{"price":12,"cur":"x"}'
    elements = [
        '7,{"itemId":"1","x":1,"x":2}',
        f'{{"itemId":2,"price":{nested}}}',
        f'{{"itemId":3.10,"price":{nested}}}, {{"price":[{nested}]}}',
    ]
    pages = [('{"mods":{"listItems":[' + fragment + "]}}",) for fragment in elements]
    assert values(
        listings.extract_listings(table(spark, "responses", "body", pages)),
        "page pos itemid price",
    ) == [
        (1, 0, None, None),
        (1, 1, "1", None),
        (2, 0, "2", nested),
        (3, 0, "3.10", nested),
        (3, 1, None, f"[{nested}]"),
    ]


def test_sold_counts_are_parsed_in_compat_and_scaled_modes(spark):
    cases = [
        (None, 0, 0),
        ("87 sold", 87, 87),
        ("1.2K sold", 1200, 1200),
        ("5K sold", 500, 5000),
        ("1.25K sold", 12500, 1250),
        ("1.2M sold", None, 1_200_000),
        ("1,234 sold", None, 1234),
        ("1K+ sold", None, 1000),
        ("", None, None),
    ]
    raw = table(spark, "raw_listings", "itemsoldcntshow", [case[:1] for case in cases])
    assert (
        values(
            listings.compare_sold_parse_modes(raw),
            "sold_text sold_compat sold_scaled",
            "seq",
        )
        == cases
    )
    assert values(
        listings.normalize_listings(raw, "scaled"), "itemsoldcntshow", "seq"
    ) == [c[2] for c in cases]


@pytest.mark.parametrize(
    ("column", "text", "usual", "if_empty", "if_null"),
    [
        ("discount", "35% Off", 35, "bad", 0),
        ("review", "12", 12, 0, "bad"),
        ("ratingscore", "4.5", 4.5, 0.0, None),
        ("price", "1299.50", 1299.5, "bad", None),
        ("itemid", "4000000001", 4_000_000_001, "bad", "bad"),
    ],
)
def test_normalize_listings_handles_empty_and_null_fields(
    spark, column, text, usual, if_empty, if_null
):
    normalized = listings.normalize_listings(
        table(spark, "raw_listings", column, [(text,), ("",), (None,)])
    )
    expected = [
        (None, column) if value == "bad" else (value, None)
        for value in (usual, if_empty, if_null)
    ]
    assert values(normalized, f"{column} reject_reason", "seq") == expected


def test_first_invalid_column_is_reported_and_raises_in_fail_mode(spark):
    raw = table(
        spark,
        "raw_listings",
        "price review",
        [("1", "1"), ("12d", "many"), ("1", "many")],
    )
    assert values(listings.normalize_listings(raw), "reject_reason", "seq") == [
        None,
        "price",
        "review",
    ]
    with pytest.raises(
        listings.ListingParseError, match="Row 2: cannot read price from '12d'"
    ):
        listings.normalize_listings(raw, on_error="fail")
    assert (
        listings.normalize_listings(raw.filter("seq = 1"), on_error="fail").count() == 1
    )


def _int64_or_none(number: int) -> int | None:
    return number if -(2**63) <= number < 2**63 else None


def _reference_parse_number(text: str, target_type: type):
    if not text.isascii() or re.search(r"[_\x1c-\x1f]", text):
        return None
    try:
        number = target_type(text)
    except ValueError:
        return None
    return (
        _int64_or_none(number)
        if target_type is int
        else number if math.isfinite(number) else None
    )


def _reference_parse_scaled_count(text: str) -> int | None:
    match = re.fullmatch(
        r"\s*(\d[\d,]*(?:\.\d+)?)([KM]?)\+?( sold)?\s*", text, re.ASCII
    )
    if not match:
        return None
    return _int64_or_none(
        int(
            Fraction(match[1].replace(",", ""))
            * {"": 1, "K": 10**3, "M": 10**6}[match[2]]
        )
    )


TEXT_FRAGMENTS = [
    *"0179.,+-eEKM \t\n\x0b\x00\xa0d",
    " sold",
    "K sold",
    "NaN",
    "9223372036854775807",
    "٣",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=5).map("".join)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, min_size=300, max_size=300))
def test_number_parsing_matches_python_reference(spark, texts):
    texts = [*texts, *filter(None, EDGE_CASE_NUMBERS + EDGE_CASE_COUNTS)]
    raw = table(
        spark,
        "raw_listings",
        "itemid price itemsoldcntshow",
        [(text,) * 3 for text in texts],
    )
    expected = [
        (
            _reference_parse_number(text, int),
            _reference_parse_number(text, float),
            _reference_parse_scaled_count(text),
        )
        for text in texts
    ]
    assert (
        values(
            listings.normalize_listings(raw, "scaled"),
            "itemid price itemsoldcntshow",
            "seq",
        )
        == expected
    )
