"""End-to-end tests for file ingestion and the CLI, using synthetic API response files."""

import json
from pathlib import Path

import pytest

from fleetloom import cli
from fleetloom.catalog import JOBS
from fleetloom.quality.pages import page_chain_walk
from fleetloom.sources.files import land_pull_files, read_pull_files
from tests.support.landing import (
    alert,
    timestamp_at,
    event,
    millis,
    rows,
    epoch_seconds_at,
)


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def save(folder: Path, files: dict) -> str:
    for name, body in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            body if isinstance(body, str) else json.dumps(body, indent=1)
        )
    return str(folder)


def test_help_lists_every_job(command, capsys):
    with pytest.raises(SystemExit):
        command("--help")
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_land_refresh_and_show_table_end_to_end(command, tmp_path, capsys):
    os_name = "Microsoft Windows 10 Pro 10.0.1"
    release = {
        "releaseLabel": "10 (W)",
        "latest": "10.0.1",
        "lts": False,
        "eol": "2031-10-14",
    }
    pulls = {
        "device_pages": {
            "page-0.json": {"devices": [{"uid": "a", "operatingSystem": os_name}]}
        },
        "lifecycle_feeds": {"windows.json": [release]},
    }
    landing_args = ["--landing", tmp_path / "in"]
    warehouse_args = ["--warehouse", tmp_path / "out"]
    for table, files in pulls.items():
        source_args = ["--table", table, "--folder", save(tmp_path / table, files)]
        pull_args = ["--account-uid", "firm", "--pulled-at", "2025-06-01T00:00"]
        assert command("land_pull_files", *landing_args, *source_args, *pull_args) == 0

    mart_args = ["--only", "mart_devices", "--newest-only"]
    assert command("refresh_warehouse", *landing_args, *warehouse_args, *mart_args) == 0
    assert command("show_table", *warehouse_args, "--table", "marts.devices") == 0
    assert "2031-10-14" in capsys.readouterr().out
    assert (
        command(
            "refresh_warehouse", *landing_args, *warehouse_args, "--only", "stage_sites"
        )
        == 1
    )


def test_job_parameters_are_exposed_as_cli_options(spark, command, landing, tmp_path):
    landing.add("activity_logs", *[event(f"e{n}", n, site={"id": n}) for n in range(4)])
    filters = "--no-entities --no-actions --categories patch --site-ids 0 2 3 --since 2025-06-02"
    path_args = ["--landing", landing.path, "--output"]
    command("activity_log_search", *filters.split(), *path_args, tmp_path / "found")
    assert rows(spark.read.parquet(str(tmp_path / "found")), "seq", "id") == [
        (1, "e3"),
        (2, "e2"),
    ]
    command(
        "stream_activity_dedup", "--files-per-batch", "1", *path_args, tmp_path / "once"
    )
    assert spark.read.parquet(str(tmp_path / "once")).count() == 4
    landing.add(
        "alert_feed", alert("a", 30, feed="resolved", page_no=1, timestamp_ms=millis())
    )
    command("resolved_alert_page_cut", "--history", "50d", *path_args, tmp_path / "cut")
    assert rows(spark.read.parquet(str(tmp_path / "cut")), "kept") == [(True,)]


def test_compact_table_lists_superseded_folders(spark, command, warehouse, tmp_path):
    table = warehouse.table("test.numbers")
    for _ in range(2):
        table.append(spark.range(3))
    original_folders = table.folders()
    output = tmp_path / "superseded"
    path_args = ["--warehouse", warehouse.root.path, "--output", output]
    command(
        "compact_table",
        "--table",
        "test.numbers",
        "--target-file-mb",
        "0.5",
        *path_args,
    )
    assert rows(spark.read.parquet(str(output))) == sorted(zip(original_folders))
    assert len(table.folders()) == 1 and table.read().count() == 6


def test_parses_alert_pages_into_alert_records(spark, tmp_path):
    raw_alert = {
        "alertUid": "a",
        "timestamp": millis(),
        "alertContext": {"@class": "x"},
        "responseActions": [{"actionTime": 5, "actionReferenceInt": "7"}],
        "alertMonitorInfo": {"sendsEmails": True},
    }
    folder = save(tmp_path, {"feed=resolved/page-3.json": {"alerts": [raw_alert]}})
    row = read_pull_files(spark, folder, "alert_feed", "firm", timestamp_at()).first()
    assert (row.alert_uid, row.feed, row.page_no) == ("a", "resolved", 3)
    assert (row.timestamp_ms, row.alert_context) == (millis(), '{"@class":"x"}')
    assert row.response_actions == [(5, None, None, None, "7")]
    assert row.alert_monitor_info.sends_emails


def test_parses_activity_pages_into_log_rows(spark, tmp_path):
    raw_activity = {
        "id": "e",
        "category": "job",
        "date": epoch_seconds_at(),
        "user": {"id": 4, "userName": "kim"},
        "details": '{"job.name": "x"}',
    }
    folder = save(tmp_path, {"page-0.json": {"activities": [raw_activity]}})
    df = read_pull_files(spark, folder, "activity_logs", "firm", timestamp_at(1))
    assert rows(df, "id", "pulled_at", "date_s", "user_info.user_name", "details") == [
        ("e", timestamp_at(1), epoch_seconds_at(), "kim", '{"job.name": "x"}')
    ]


def test_malformed_record_page_raises_error(spark, tmp_path):
    folder = save(
        tmp_path, {"page-0.json": {"activities": []}, "page-1.json": '{"activities": ['}
    )
    with pytest.raises(ValueError, match="page-1.json"):
        read_pull_files(spark, folder, "activity_logs", "firm", timestamp_at())


def test_landed_pages_preserve_pagination_links(spark, landing, tmp_path):
    pages = {
        f"page-{n}.json": {"pageDetails": {"nextPageUrl": f"to/{n + 1}"}}
        for n in (0, 1, 3)
    }
    land_pull_files(
        spark,
        landing.path,
        save(tmp_path / "pull", pages),
        "site_pages",
        "firm",
        timestamp_at(),
    )
    assert rows(page_chain_walk(spark, landing.path), "hops", "link_state") == [
        (None, "dangling"),
        (0, "linked"),
        (1, "dangling"),
    ]
