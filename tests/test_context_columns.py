"""Tests for the alert context key registry."""

from fleetloom.staging.alerts import alert_context_registry, stage_alerts
from fleetloom.staging.context_columns import REGISTRY_TABLE
from tests.support.faults import rows_below
from tests.support.landing import alert, timestamp_at, rows


def test_registry_appends_new_keys_and_preserves_existing_columns(
    landing, warehouse, run
):
    landing.add("alert_feed", alert("a", 0, {"zone": 1, "freeSpace": 2}))
    run(stage_alerts)
    landing.add(
        "alert_feed", alert("b", 1, {"free_space": 3, "freeSpace": "full", "age": 4})
    )
    assert rows(run(alert_context_registry)) == [
        ("age", "alert_context_age", "string", timestamp_at(1)),
        ("freeSpace", "alert_context_free_space", "double", timestamp_at(0)),
        ("free_space", "alert_context_free_space", "double", timestamp_at(1)),
        ("zone", "alert_context_zone", "string", timestamp_at(0)),
    ]
    assert rows_below(warehouse.table(REGISTRY_TABLE).location.path) == 4
    df = warehouse.table("staging.alerts").read()
    columns = [name for name in df.columns if name.startswith("alert_context_")]
    assert columns == [
        f"alert_context_{name}" for name in ("free_space", "zone", "age")
    ]
    assert rows(df, *columns, "other_context") == [
        (3.0, None, "4", [("freeSpace", "full")])
    ]


def test_creates_one_column_per_key_for_five_thousand_keys(landing, warehouse, run):
    contexts = [{f"key.{n}": n for n in range(start, 5000, 10)} for start in range(10)]
    landing.add(
        "alert_feed", *[alert(f"{n}", context=ctx) for n, ctx in enumerate(contexts)]
    )
    assert run(alert_context_registry).count() == 5000
    for row in warehouse.table("staging.alerts").read().toArrow().to_pylist():
        values = {
            name.removeprefix("alert_context_"): int(value)
            for name, value in row.items()
            if name.startswith("alert_context_") and value is not None
        }
        assert values == contexts[int(row["alert_uid"])]
