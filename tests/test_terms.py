import random

import pyarrow as pa

from shelfstats.operators import terms
from shelfstats.operators.graph import connected_components
from tests.rows import table, values


def test_long_chain_and_star_each_form_one_connected_component(sliced):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 560)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    left, right = zip(*edges)
    roots = connected_components(
        sliced.createDataFrame(pa.table({"a": left, "b": right})), "a", "b"
    )
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 500) for node in range(501, 560)),
    ]
    assert values(roots, "node root") == [*expected, (801, 800), (999, 500)]


def test_item_links_ten_terms_but_not_eleven(spark):
    rows = [(1, f"a{i}") for i in range(10)] + [(2, f"b{i}") for i in range(11)]
    observations = table(spark, "observations", "itemid category", rows)
    assert terms.compute_term_overlap(observations).count() == 45
    assert (
        values(terms.find_term_groups(observations), "group_size", "category")
        == [10] * 10 + [1] * 11
    )


def test_term_selection_stops_at_full_coverage(spark):
    items_by_term = {"b": [1, 2, 3], "B": [2, 3, 4], "c": [1], "d": [3, 4, 4]}
    rows = [(item, term) for term, items in items_by_term.items() for item in items]
    selected_terms = terms.select_max_coverage_terms(
        table(spark, "observations", "itemid category", rows)
    )
    assert values(selected_terms, " ".join(selected_terms.columns)) == [
        (1, "B", 3, 3, 0.75),
        (2, "b", 1, 4, 1.0),
    ]
