"""Check search result position changes against hand-computed values. The malformed pages are synthetic."""

from shelfstats.operators.listings import read_pages
from shelfstats.operators.positions import compute_position_changes
from tests.rows import make_response_body, table, values


def _make_page_body(*itemids) -> str:
    return make_response_body(
        *({"itemId": str(itemid), "review": ""} for itemid in itemids)
    )


def test_entries_and_exits_require_all_pages_of_compared_batch(spark):
    pages = [
        (10, 1, _make_page_body(1, 2, 3)),
        (10, 2, _make_page_body(4, 1)),
        (10, 3, "{cut off"),
    ]
    pages += [
        (20, 1, _make_page_body(2, 1, 3)),
        (20, 2, _make_page_body("unreadable", 5)),
        (20, 4, _make_page_body(2)),
    ]
    pages += [(30, 1, _make_page_body(2, 6)), (30, 2, "{cut off")]
    pages += [(50, 1, _make_page_body(2)), (50, 2, _make_page_body(5))]
    rows = [("lamps", *page) for page in 2 * pages] + [
        ("Lamps", 40, 1, _make_page_body(1)),
        ("Lamps", 50, 1, _make_page_body()),
    ]
    changes = compute_position_changes(
        read_pages(table(spark, "responses", "term batch_id page body", rows))
    )
    assert values(
        changes,
        "term batch_id itemid previous_batch_id page pos previous_page previous_pos move",
    ) == [
        ("Lamps", 40, 1, None, 1, 0, None, None, "first"),
        ("Lamps", 50, 1, 40, None, None, 1, 0, "left"),
        ("lamps", 10, 1, None, 1, 0, None, None, "first"),
        ("lamps", 10, 2, None, 1, 1, None, None, "first"),
        ("lamps", 10, 3, None, 1, 2, None, None, "first"),
        ("lamps", 10, 4, None, 2, 0, None, None, "first"),
        ("lamps", 20, 1, 10, 1, 1, 1, 0, "down"),
        ("lamps", 20, 2, 10, 1, 0, 1, 1, "up"),
        ("lamps", 20, 3, 10, 1, 2, 1, 2, "same"),
        ("lamps", 20, 4, 10, None, None, 2, 0, "left"),
        ("lamps", 20, 5, 10, 2, 1, None, None, "entered"),
        ("lamps", 30, 1, 20, None, None, 1, 1, "unknown"),
        ("lamps", 30, 2, 20, 1, 0, 1, 0, "same"),
        ("lamps", 30, 3, 20, None, None, 1, 2, "unknown"),
        ("lamps", 30, 5, 20, None, None, 2, 1, "unknown"),
        ("lamps", 30, 6, 20, 1, 1, None, None, "entered"),
        ("lamps", 50, 2, 30, 1, 0, 1, 0, "same"),
        ("lamps", 50, 5, 30, 2, 0, None, None, "unknown"),
        ("lamps", 50, 6, 30, None, None, 1, 1, "left"),
    ]
