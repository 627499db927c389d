from shelfstats.jobs.maintenance import edit_watchlist
from shelfstats.sources import tables
from shelfstats.sources.folder import read_table
from tests.rows import table, values


def test_overlapping_edit_batches_match_sequential_replay(spark, store, awkward_dir):
    edits = read_table(spark, awkward_dir, "watchlist_edits")
    expected = dict.fromkeys(values(tables.scan_watchlist(store), "term", "term_pos"))
    for edit_id, edit_kind, term in values(edits, "edit_id edit_kind term"):
        if term and edit_kind == "track":
            expected.setdefault(term, edit_id)
        elif term and edit_kind == "untrack":
            expected.pop(term, None)
    original_log_files = tables.scan_changes(store).inputFiles()

    for predicate in ("edit_id < 150", "edit_id < 50", "true"):
        edit_watchlist(store, edits.filter(predicate))

    assert values(tables.scan_watchlist(store), "term added_by", "term_pos") == list(
        expected.items()
    )
    assert tables.scan_changes(store).inputFiles() == original_log_files
