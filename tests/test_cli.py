"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from ratehouse import schemas
from ratehouse.catalog import get_named_queries, get_sql_statement
from ratehouse.cli import main
from tests.support import assert_same_rows, connect_duckdb


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_its_result(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "rate_series_gaps",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path / "gaps"),
        ],
        spark,
    )
    expected = connect_duckdb(awkward_dir).sql(get_sql_statement("rate_series_gaps"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "gaps")), expected)


def test_stream_and_job_share_a_warehouse(spark, awkward_dir, warehouse):
    main(
        ["stream-staging", "--warehouse", warehouse.root, "--input", awkward_dir], spark
    )
    main(
        ["load", "--warehouse", warehouse.root, "--run-time", "2026-01-31T06:00"], spark
    )
    staged = (
        connect_duckdb(awkward_dir)
        .sql(get_sql_statement("stream_changes_to_staging"))
        .select("* EXCLUDE (event_ts)")
    )
    assert_same_rows(warehouse[schemas.ODS_RATES].read().drop("load_ts"), staged)


def test_job_starts_from_seeded_tables(spark, awkward_dir, warehouse):
    seed_args = [
        "--input",
        awkward_dir,
        "--seed",
        "fact_rates",
        "dim_date",
        "dim_currency",
        "mart_top_rates",
    ]
    main(
        [
            "report",
            "--warehouse",
            warehouse.root,
            "--run-time",
            "2026-01-31T09:00+03:00",
            *seed_args,
        ],
        spark,
    )
    expected = connect_duckdb(awkward_dir).sql(
        get_sql_statement("top_five_mart_refresh")
    )
    assert_same_rows(warehouse[schemas.MART_TOP_RATES].read(), expected)


@pytest.mark.parametrize(
    "command",
    [
        *(
            f"{job} --first-day 2026-01-01 --last-day 2026-01-02"
            for job in ("ingest", "backfill", "daily")
        ),
        "fetch --first-day 2026-01-01 --last-day 2026-01-02 --boards 1 --tasks 2 --url data:,{date_req}",
        "merge-facts",
        "repair",
        "load-checked --tables dim_date fact_rates",
        "replay --first-run 2026-01-01 --last-run 2026-01-02",
        "stream-tables --scope raw one --scope raw other",
        "stream-staging --captured raw other",
        "recent-alerts --threshold 0.1",
        "stream-replica --snapshot-time 2026-01-19 --batch-size 1000",
        *(
            f"stream-{name}"
            for name in (
                "documents",
                "mirror",
                "clean-log",
                "alerts",
                "mart",
                "throughput",
                "outages",
            )
        ),
    ],
)
def test_remaining_commands_commit_to_warehouse(spark, empty_dir, tmp_path, command):
    main([*command.split(), "--warehouse", str(tmp_path), "--input", empty_dir], spark)
    assert list(tmp_path.glob("*/_commits/*.json"))


def test_landed_files_can_be_ingested(spark, awkward_dir, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    date_args = ["--first-day", "2025-08-01", "--last-day", "2025-09-30"]
    main(
        [
            "land",
            "--warehouse",
            warehouse.root,
            "--input",
            awkward_dir,
            "--into",
            landing_dir,
        ],
        spark,
    )
    main(
        ["ingest", "--warehouse", warehouse.root, "--landing", landing_dir, *date_args],
        spark,
    )
    main(["compact", "--warehouse", warehouse.root, "--tables", "raw_rates"], spark)
    assert warehouse[schemas.RAW_RATES].read().count() > 0


def test_publish_topic_prints_records_without_broker(
    spark, awkward_dir, warehouse, capsys
):
    main(
        [
            "publish-topic",
            "--warehouse",
            warehouse.root,
            "--input",
            awkward_dir,
            "--prefix",
            "fx",
        ],
        spark,
    )
    assert "fx.raw.daily_rates" in capsys.readouterr().out


def test_seed_requires_input_dir(tmp_path):
    with pytest.raises(SystemExit):
        main(["report", "--warehouse", str(tmp_path), "--seed", "fact_rates"])
