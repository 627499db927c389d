import re

import pytest

from shelfstats import cli
from shelfstats.plans.sales import CATEGORY_TOTALS_SQL
from shelfstats.sources.folder import table_path
from shelfstats.sources.landing import write_delivery
from shelfstats.sources.store import Store
from tests.awkward import write_tables
from tests.compare import assert_matches_sql
from tests.rows import make_response_body, day, table, values


@pytest.fixture(scope="module")
def paths(spark, tmp_path_factory) -> dict[str, str]:
    """Return paths to one-row tables by name, their ``folder``, and the ``pages`` and ``log`` landing folders."""
    dfs = {
        "product": table(spark, "product", "itemid name", [(1, "Lamp")]),
        "product_changes": table(
            spark, "product_changes", "itemsoldcntshow previous_price", [(2, 20.0)]
        ),
        "observations": table(
            spark, "observations", "itemid itemsoldcntshow", [(1, 5)]
        ),
        "raw_listings": table(spark, "raw_listings", "itemsoldcntshow", [("7 sold",)]),
        "watchlist": table(spark, "watchlist", "term", [("lamps",)]),
        "watchlist_edits": table(
            spark, "watchlist_edits", "edit_kind term", [("track", "mugs")]
        ),
    }
    folder = write_tables(
        tmp_path_factory.mktemp("tables"),
        {name: df.collect() for name, df in dfs.items()},
    )
    pages_dir, log_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("pages", "log")
    )
    write_delivery(
        table(
            spark,
            "responses",
            "body",
            [(make_response_body({"itemId": "1", "review": ""}),)],
        ),
        pages_dir,
        "json",
    )
    write_delivery(dfs["product_changes"], log_dir)
    return {name: table_path(folder, name) for name in dfs} | {
        "folder": folder,
        "pages": pages_dir,
        "log": log_dir,
    }


@pytest.mark.parametrize(
    ("command", "written", "n_rows"),
    [
        ("edit-watchlist --edits {watchlist_edits}", "watchlist", 2),
        ("collect --landing {pages}", "observations", 1),
        ("track --observations {observations}", "product_changes", 1),
        (
            "merge-listings --raw-listings {raw_listings} --sold-mode scaled",
            "product_changes",
            1,
        ),
        (
            "gate-listings --raw-listings {raw_listings} --fail-on-bad",
            "accepted_listings",
            1,
        ),
        (
            "archive-listings --landing {pages} --observations {observations}",
            "listing_archive",
            2,
        ),
        ("recover-snapshot", "product", 1),
        ("catch-up --observations {observations}", "category_totals", 1),
        ("tracker --as-of 2024-01-01", "tracker_cards", 1),
        ("trends --window 1 --horizon 3", "trend_forecasts", 6),
        ("tracker --term unknown", "term_tracker_cards", 1),
        ("trends --term lamps --horizon 2", "term_trend_forecasts", 4),
        ("term-report --term lamps", "term_tracker_top_sales", 1),
        ("backfill-panel --first 2023-01-01 --last 2024-01-01", "panel_history", 1),
        ("ingest --landing {pages}", "page_ledger", 1),
        ("replay-late-pages --from-run 1 --landing {pages}", "product_changes", 0),
        ("append-log --changes {product_changes}", "product_changes", 0),
        ("reorganize-log --whole", "product_changes", 1),
        ("undo --from-seq 1", "withdrawn_changes", 1),
        ("repair-log", "repaired_changes", 1),
        ("update-weekly-sales", "weekly_sales", 1),
        ("update-panel", "daily_panel", 1),
        ("learn-demand --next-week", "demand_predictions", 1),
        ("learn-categories", "category_model", 1),
        ("stream-ingest --landing {pages}", "product_changes", 1),
        ("stream price-alerts --landing {log}", "price_low_alerts", 1),
        ("stream best-sellers --landing {log}", "best_sellers", 1),
    ],
)
def test_command_writes_output_table(spark, paths, tmp_path, command, written, n_rows):
    cli.main(["create-store", "--store", str(tmp_path), "--adopt", paths["folder"]])
    cli.main(
        [*(arg.format(**paths) for arg in command.split()), "--store", str(tmp_path)]
    )
    assert (
        Store(spark, str(tmp_path)).read_added(written, since_version=1).count()
        == n_rows
    )


def test_legacy_log_is_imported_and_forwarded(spark, paths, tmp_path):
    store_dir = str(tmp_path / "store")
    landing_dir = str(tmp_path / "landing")
    cli.main(
        [
            "import-log",
            "--store",
            store_dir,
            "--log",
            paths["product_changes"],
            "--order-by",
            "date",
            "itemid",
        ]
    )
    cli.main(["forward-log", "--store", store_dir, "--landing", landing_dir])
    assert values(
        spark.read.parquet(landing_dir, recursiveFileLookup=True), "seq itemsoldcntshow"
    ) == [(1, 2)]


def test_query_command_writes_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "category_totals",
            "--data",
            awkward_dir,
            "--write",
            str(tmp_path / "totals"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "totals")), CATEGORY_TOTALS_SQL, awkward_dir
    )


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["dashboard", "--store", str(tmp_path)])
    assert "has no table 'product'" in capsys.readouterr().err
