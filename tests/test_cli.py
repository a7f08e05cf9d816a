import shutil

import pytest

from tests.support import SimulatedCrash, utc_timestamp, day, make_df, rows
from vidlake.cli import main
from vidlake.functions.partitions import PARTITION_COLUMNS
from vidlake.storage import unique_name


@pytest.fixture
def vidlake(spark, fetched, tmp_path):
    """Provide a CLI runner that uses a copy of the fetched data and returns any output written."""
    data_dir = shutil.copytree(fetched.root, tmp_path / "data")
    common_args = ["--data", str(data_dir), "--database", f"test_{unique_name()}"]

    def run_cli(*args):
        output_path = tmp_path / unique_name()
        main([*common_args, "--output", str(output_path), *args], spark)
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run_cli


def test_report_and_maintenance_commands_run_on_daily_job_output(vidlake, tmp_path):
    vidlake("daily", "--date", "2024-01-11")
    sql = "SELECT count(*) FROM videos WHERE channel_id = :channel"
    assert rows(vidlake("sql", sql, "--parameters", '{"channel": "big"}')) == [(52,)]
    scorecard_df = vidlake("query", "channel_scorecard")
    assert rows(scorecard_df, "channel_id", "videos", "comments") == [
        ("big", 52, 3),
        ("small", 2, 1),
    ]
    snapshot_args = ["--set", "snapshot_date", "2024-01-11"]
    totals_df = vidlake("query", "warehouse_sql_channel_totals", *snapshot_args)
    assert rows(totals_df, "title", "total_views") == [("Big", 364), ("Small", 14)]
    assert vidlake("live", "unique_comments").count() == 4

    vidlake("rebuild", "comment", "--days", "2024-01-01", "2024-01-31")
    vidlake("backfill-comments", "--date", "2024-01-11")
    daily_counts_df = vidlake("sql", "SELECT day, count(*) FROM comments GROUP BY day")
    assert rows(daily_counts_df) == [(10, 2), (11, 4)]

    assert rows(
        vidlake("compact", "video", "--into", str(tmp_path / "archive")), "rows"
    ) == [(54,)]
    vidlake("upsert")
    table_names = {path.name for path in (tmp_path / "data" / "warehouse").iterdir()}
    assert {"channel_scorecard", "current_videos", "current_comments"} <= table_names


def test_stages_can_run_individually(vidlake):
    for stage in ("extract", "load", "promote"):
        vidlake(stage, "channel", "--date", "2024-01-11")
    assert rows(vidlake("sql", "SELECT title FROM channels")) == [("Big",), ("Small",)]


def test_import_lake_accepts_narrower_types(spark, vidlake, tmp_path):
    schema = (
        "video_id string, view_count int, date timestamp, year int, month int, day int"
    )
    path = str(tmp_path / "old")
    make_df(spark, schema, [("v", 7, utc_timestamp(5), 2024, 1, 6)]).write.parquet(
        path, partitionBy=PARTITION_COLUMNS
    )
    vidlake("import-lake", "video", path)
    imported_df = vidlake("sql", "SELECT video_id, view_count, date, day FROM videos")
    assert rows(imported_df) == [("v", 7, day(5), 6)]
    assert rows(vidlake("query", "preview_videos"), "video_id") == [("v",)]


@pytest.mark.parametrize(
    "command", ["load playlist", "query preview_videos --set colour red"]
)
def test_unknown_names_are_usage_errors(vidlake, command):
    with pytest.raises(SystemExit):
        vidlake(*command.split())


def test_conf_options_are_passed_to_spark_session(monkeypatch):
    def fake_build_session(master, settings, hive):
        raise SimulatedCrash(settings)

    monkeypatch.setattr("vidlake.cli.build_session", fake_build_session)
    with pytest.raises(SimulatedCrash) as exc_info:
        main(
            ["--data", "unused", "--conf", "spark.a=b=c", "--conf", "spark.d=", "purge"]
        )
    assert exc_info.value.args == ({"spark.a": "b=c", "spark.d": ""},)
