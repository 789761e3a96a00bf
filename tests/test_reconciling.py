"""Tests for reconciling delivered quotes against the warehouse."""

import pytest

from daymark.cli import main
from daymark.plans import archive, loads
from daymark.plans.reconciling import read_missing_quotes, reconcile_runs
from daymark.sources.inputs import INPUT_TYPES
from tests.support import (
    make_df,
    make_index_quotes,
    quote,
    make_quotes_df,
    values,
    write_inputs,
)


def test_missing_quotes_are_detected_and_can_be_backfilled(spark, warehouse, tmp_path):
    applied = [quote("nse", "A", day_no, 6, run_no=1) for day_no in (1, 2, 6)] + [
        quote("nse", "A", 1, 7, run_no=2)
    ]
    missing = [
        quote("nse", "B", 1, 9, run_no=1),
        quote("nse", "C", 1, 3, run_no=1),
        quote("nse", "A", 1, 8, run_no=2),
    ]
    archive.run_initial_load(
        warehouse,
        make_quotes_df(spark, [*make_index_quotes(1, 2), quote("nse", "B", 1, 5)]),
    )
    archive.apply_runs(warehouse, make_quotes_df(spark, applied))

    input_dir = write_inputs(tmp_path, dict(quote_batches=(applied + missing) * 2))
    command = ["reconcile", "--inputs", input_dir, "--warehouse", warehouse.root]
    with pytest.raises(SystemExit, match="lack 3 "):
        main(command)
    assert values(
        warehouse.quote_fates.read(), "run_no", "code", "quote_date", "fate"
    ) == [
        (1, "A", 1, "superseded"),
        (1, "A", 2, "archived"),
        (1, "A", 6, "waiting"),
        (1, "B", 1, "missing"),
        (1, "C", 1, "missing"),
        (2, "A", 1, "missing"),
    ]

    archive.apply_runs(warehouse, read_missing_quotes(warehouse))
    main(command)
    assert warehouse.quote_fates.read().filter("fate = 'archived'").count() == 4


def test_staged_file_counts_as_replacement_only_for_applied_runs(spark, warehouse):
    batches = make_quotes_df(
        spark, [quote("nse", "A", 1, 6, run_no=run_no) for run_no in (1, 2)]
    )
    archive.run_initial_load(warehouse, make_quotes_df(spark, make_index_quotes(1)))
    archive.apply_run(warehouse, batches, 1)
    line = dict(
        line_id=1, file_name="nse.inc.txt", raw_line="nse,A,2018-01-01,1,9,1,4,0,4"
    )
    loads.load_staged(
        warehouse, make_df(spark, INPUT_TYPES["staged_lines"], [line]), ["nse"]
    )
    totals = reconcile_runs(warehouse, batches)
    assert values(totals, "run_no", "replaced_keys", "missing_keys") == [
        (1, 1, 0),
        (2, 0, 1),
    ]
