import pytest

from millrace.cli import build_parser
from millrace.sources.catalog import TableSpec, replace_table
from millrace.sources.tables import read_dataset
from tests.support import multiset, event, write_landing_file, rows, get_sample_data_dir


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command in the test session and returns its stdout."""

    def run_command(*argv):
        args = build_parser().parse_args(argv)
        args.job(spark, args)
        return capsys.readouterr().out

    return run_command


def test_load_raw_and_downstream_commands(spark, space, tmp_path, run):
    source = write_landing_file(
        tmp_path, "a.json", event("a"), event("a"), event("b", event_type="x:y")
    )
    raw_table = space.table("raw")
    progress_path = space.progress("raw")
    run(
        "load-raw", source, raw_table, progress_path, "--once", "--files-per-batch", "0"
    )
    assert raw_table in run("history", progress_path)
    assert "append" in run("table-history", raw_table)
    write_landing_file(tmp_path, "_skipped.json", event("c"))
    assert "_skipped.json" in run("audit", source, raw_table)
    assert "PARTITIONED BY (app, event_type)" in run("definition", raw_table)

    output = run(
        "upsert",
        raw_table,
        space.database,
        space.progress("clean"),
        "--pairs",
        "170698:x:y",
    )
    assert "|x:y " in output and "home_page_viewed" not in output

    run("compact-table", raw_table)
    run("compact-table", raw_table, space.table("compacted"))
    assert rows(spark.table(space.table("compacted"))) == rows(spark.table(raw_table))

    run("compact-new", raw_table, space.table("copy"), space.progress("copy"))
    assert rows(spark.table(space.table("copy"))) == rows(spark.table(raw_table))

    empty_df = read_dataset(
        spark, get_sample_data_dir("sf0.001"), "warehouse_events"
    ).where("false")
    warehouse_table = replace_table(empty_df, TableSpec(space.table("warehouse")))
    assert run("backfill", raw_table, warehouse_table.name) == "inserted 2 events\n"


def test_files_to_clean_and_medallion_load_landing_files(spark, space, tmp_path, run):
    source = write_landing_file(tmp_path, "a.json", event("a"), event("a"))
    assert "clean_rows" in run(
        "files-to-clean", source, space.database, space.progress("route")
    )
    assert spark.table(space.table("170698_home_page_viewed_events")).count() == 1

    pair_args = "--pairs", "170698:home_page_viewed"
    run("medallion", source, space.database, space.folder, "--compact", *pair_args)
    run(
        "rebuild",
        space.database,
        space.folder,
        "170698_home_page_viewed_silver",
        *pair_args
    )
    assert spark.table(space.table("170698_home_page_viewed_silver")).count() == 2
    assert "170698_home_page_viewed_silver" in run(
        "monitor", space.folder, space.database
    )


def test_dialer_loads_and_logs_selected_folders(spark, space, tmp_path, run):
    write_landing_file(tmp_path / "Users", "a.json", {"agent_id": 7})
    run("dialer", str(tmp_path), space.database, space.folder, "--folders", "Users")
    assert rows(spark.table(space.table("Users")), "agent_id") == multiset((7,))
    run("monitor", space.folder, space.database)
    latest_df = spark.table(space.table("latest_datasets"))
    assert rows(latest_df, "dataset", "output_rows") == multiset(("Users", 1))


@pytest.mark.parametrize("pair", ["170698", "sandbox:click"])
def test_rejects_malformed_pair(run, pair):
    with pytest.raises(SystemExit):
        run("upsert", "raw", "database", "progress", "--pairs", pair)
