"""Tests for the ML models, evaluated on a time-based holdout set."""

import numpy
import pandas
import pytest
from pyspark.ml import PipelineModel

from fleetloom.learning.alerts import learn_alert_ticket_risk
from fleetloom.learning.devices import (
    learn_device_health_segments,
    learn_device_offline_risk,
)
from fleetloom.learning.patches import learn_install_minutes, learn_patch_failure_risk
from fleetloom.learning.templates import learn_diagnostics_templates
from tests.support.awkward import EdgeCaseGenerator
from tests.support.compare import compute_expected_rows
from tests.support.landing import Landing, alert, device, event, millis, rows


@pytest.fixture
def fleet(sample_data) -> str:
    return f"{sample_data}/sf0.1"


def area_under_roc(labels: pandas.Series, scores: pandas.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


@pytest.mark.parametrize(
    ("job", "least_area"),
    [
        (learn_patch_failure_risk, 0.78),
        (learn_device_offline_risk, 0.82),
        (learn_alert_ticket_risk, 0.77),
    ],
)
def test_risk_models_meet_min_auc_and_are_calibrated(
    spark, fleet, warehouse, job, least_area
):
    scored = job(spark, fleet, warehouse.root.path).toArrow().to_pandas()
    labels = scored.iloc[:, -2]
    scores = scored.iloc[:, -1]
    assert not scored.iloc[:, :-2].duplicated().any() and scores.between(0, 1).all()
    assert area_under_roc(labels, scores) >= least_area
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.04)

    report = (
        warehouse.table(f"model_quality.{job.__name__.removeprefix('learn_')}")
        .read()
        .first()
    )
    assert report.scored_rows == len(scored) > 2000
    assert report.area_under_roc == pytest.approx(
        area_under_roc(labels, scores), abs=0.005
    )
    assert PipelineModel.load(report.model_path).stages


def test_install_minutes_model_outperforms_median_baseline(spark, fleet, warehouse):
    events = compute_expected_rows("newest_events", fleet).to_pandas()
    installs = events.query("category == 'patch' and minutes > 0")
    split_date = pandas.Timestamp("2025-06-10", tz="UTC")
    median = installs.minutes[installs.activity_date < split_date].median()

    scored = (
        learn_install_minutes(spark, fleet, warehouse.root.path).toArrow().to_pandas()
    )
    assert sorted(scored.id) == sorted(
        installs.id[installs.activity_date >= split_date]
    )
    error = numpy.log(scored.predicted_minutes / scored.actual_minutes).abs().mean()
    assert error <= 0.6 * numpy.log(median / scored.actual_minutes).abs().mean()
    report = warehouse.table("model_quality.install_minutes").read().first()
    assert report.mean_log_error == pytest.approx(error)


def test_patch_failure_risk_has_no_label_or_future_data_leakage(spark, tmp_path):
    def predict_risks(
        name: str, success: bool, future_records: list[dict]
    ) -> list[tuple]:
        landing = Landing(tmp_path / name)
        details = {"device.uid": "dev-0", "patch_activity.success": success}
        last_day_events = [
            event(f"last{n}", 99, details, device_id=0) for n in range(20)
        ]
        landing.add(
            "activity_logs", *EdgeCaseGenerator(2).activity_logs(), *last_day_events
        )
        landing.add(
            "device_snapshots",
            *EdgeCaseGenerator(2).device_snapshots(),
            *future_records,
        )
        return rows(learn_patch_failure_risk(spark, landing.path), "id", "failure_risk")

    future_snapshot = device(
        "dev-0", 99, patch_management={"patches_approved_pending": 900}
    )
    baseline = predict_risks("first", True, [])
    assert len(baseline) > 100 and all(0 < risk < 1 for _, risk in baseline)
    assert predict_risks("second", False, [future_snapshot]) == baseline


def test_risk_defaults_to_one_half_without_training_data(spark, landing):
    undated = alert("undated", timestamp_ms=None)
    landing.add("alert_feed", alert("new", 20, ticket_number="nan"), undated)
    assert rows(learn_alert_ticket_risk(spark, landing.path)) == [("new", False, 0.5)]


def test_offline_risk_scores_only_records_with_known_next_state(spark, landing):
    states = {0: True, 9: True, 16: False, 23: None, 30: True}
    landing.add(
        "device_snapshots",
        *[device("a", day, online=online) for day, online in states.items()],
    )
    scored = rows(
        learn_device_offline_risk(spark, landing.path), "pulled_at", "offline_next"
    )
    assert [(pulled_at.day, offline) for pulled_at, offline in scored] == [
        (10, True),
        (24, False),
    ]


def test_segments_have_low_inertia_and_centroids_are_persisted(spark, fleet, warehouse):
    devices = (
        compute_expected_rows("newest_devices", fleet).to_pandas().set_index("uid")
    )
    devices = devices[devices.deleted.ne(True)]
    time_cols = ["last_seen", "last_reboot", "last_audit_date"]
    ages = [
        (devices.pulled_at - devices[name]) / pandas.Timedelta(days=1)
        for name in time_cols
    ]
    raw = (
        pandas.concat([*ages, devices.patches_approved_pending], axis=1)
        .dropna()
        .clip(lower=0)
    )
    features = (numpy.log1p(raw) - numpy.log1p(raw).mean()) / numpy.log1p(raw).std(
        ddof=0
    )

    result_df = learn_device_health_segments(spark, fleet, warehouse.root.path)
    assignments = result_df.toArrow().to_pandas().set_index("uid")
    assert sorted(assignments.index) == sorted(features.index)
    assignments = assignments.loc[features.index]
    centroids = features.groupby(assignments.segment).mean().to_numpy()
    distances = numpy.linalg.norm(features.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[numpy.arange(len(assignments)), assignments.segment]
    assert assignments.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-4
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 0.35 * (features**2).to_numpy().sum()
    stored = rows(warehouse.table("models.device_health_segments").read())
    assert numpy.array(stored)[:, 1:5] == pytest.approx(centroids, abs=1e-4)


def test_segments_are_independent_of_file_layout_and_row_order(spark, tmp_path):
    records = EdgeCaseGenerator(3).device_snapshots()
    unsplit = Landing(tmp_path / "whole")
    split = Landing(tmp_path / "split")
    unsplit.add("device_snapshots", *records)
    for part in range(5):
        split.add("device_snapshots", *records[::-1][part::5])
    first, second = (
        rows(learn_device_health_segments(spark, landing.path))
        for landing in (unsplit, split)
    )
    assert first == second and len({segment for _, segment, _ in first}) == 5


def test_identical_devices_share_a_segment(spark, landing):
    assert learn_device_health_segments(spark, landing.path).isEmpty()
    fields = dict.fromkeys(
        ["last_seen", "last_reboot", "last_audit_date"], millis(-0.1)
    )
    fields["patch_management"] = {"patches_approved_pending": 3}
    landing.add("device_snapshots", *[device(uid, **fields) for uid in "abc"])
    assert rows(learn_device_health_segments(spark, landing.path)) == [
        (u, 0, 0.0) for u in "abc"
    ]


def test_extracts_templates_from_diagnostic_messages(spark, landing):
    names = ["spool", "mirror", "relay", "café", "index"]
    long_prefix = "lorem ipsum " * 2000
    messages = [
        f"Check {name} ended with code {n}\r\nafter 10.{n} s"
        for n, name in enumerate(names)
    ]
    messages += [f"Share {name} is full" for name in names] + [
        "Printer has no toner"
    ] * 4
    messages += [f"{long_prefix}then {name}" for name in names[:3]] + [
        "seen once",
        "",
        "nan",
        None,
    ]
    alerts = [alert(f"a{n}", diagnostics=text) for n, text in enumerate(messages)]
    known_context = {"@class": "perf_disk_usage_ctx"}
    landing.add(
        "alert_feed",
        *alerts,
        *alerts,
        alert("x", 0, known_context, diagnostics=messages[0]),
    )

    assert rows(
        learn_diagnostics_templates(spark, landing.path), "template", "alerts"
    ) == [
        ("Check <*> ended with code <#> after <#> s", 5),
        ("Printer has no toner", 4),
        ("Share <*> is full", 5),
        (f"{long_prefix}then <*>", 3),
    ]
