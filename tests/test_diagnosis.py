"""Tests for station criticality levels, recommended actions and priority ranking."""

from plantkpi.operators import diagnosis
from plantkpi.reports import dashboard
from tests.building import at, create_df, state, values

FINDINGS_SCHEMA = "mean_oee DOUBLE, top_loss_type STRING, top_loss_pct DOUBLE, top_failure_group STRING"


def get_recommendations(spark, findings: list[tuple]):
    stations_df = create_df(
        spark,
        f"station_id BIGINT, {FINDINGS_SCHEMA}",
        [(id, *row) for id, row in enumerate(findings, start=1)],
    )
    stations_df = stations_df.selectExpr(
        "*", "'Press ' || station_id AS station_name", "40.5D AS top_failure_pct"
    )
    return diagnosis.recommend_actions(diagnosis.regrade_criticality(stations_df))


def test_station_without_metrics_is_critical_initially_and_low_after_regrading(
    spark, land
):
    landing_dir = land(machine_condition_data=[state(1, at(), 60)])
    assert values(
        dashboard.failure_loss_diagnostic(spark, landing_dir),
        "criticality_level",
        "diagnosis",
    ) == [
        (
            "Critical",
            "OEE is unknown. No failures were traced. No losses were recorded.",
        )
    ]
    assert values(
        dashboard.station_action_plan(spark, landing_dir),
        "criticality_level",
        "action_rule",
    ) == [("Low", 11)]


def test_criticality_levels_change_exactly_at_thresholds(spark):
    boundary_cases = [
        (65.99, 0),
        (66, 0),
        (68, 0),
        (69, 20.99),
        (99, 21),
        (99, 23),
        (99, 24),
    ]
    plan_df = get_recommendations(
        spark, [(float(oee), "Idle", float(loss), None) for oee, loss in boundary_cases]
    )
    levels = [level for _, level in values(plan_df, "station_id", "criticality_level")]
    assert levels == ["Critical", "High", "Medium", "Low", "Medium", "High", "Critical"]


def test_first_matching_rule_determines_action(spark):
    rule_cases = [
        (60.0, "Waiting", 12.5, "Bridging"),
        (67.0, "Waiting", 12.5, "Bridging"),
        (90.0, "Rate Deviation & Others", 12.5, "Bridging"),
        (90.0, "Breakdown", 12.5, "Bridging"),
        (60.0, "Part Shortage", 12.5, "Solder Fillet"),
        (67.0, "Setup", 12.5, "Solder Fillet"),
        (68.5, "Waiting", 12.5, "Bridging"),
        (90.0, "Cleaning", 12.5, "Upside Down"),
        (68.5, "Setup", 12.5, "Solder Fillet"),
        (90.0, "Cleaning", 12.5, None),
        (90.0, "Waiting", 12.5, None),
        (60.0, "waiting", 12.5, None),
    ]
    plan_df = get_recommendations(spark, rule_cases)
    for station_id, rule, action in values(
        plan_df, "station_id", "action_rule", "recommended_action"
    ):
        assert rule == station_id
        assert ("12.50%" in action) == (rule <= 4)
        assert ("40.50%" in action) == (6 <= rule <= 8)


def test_triage_ranking_is_consistent_with_diagnostic_snapshot(spark):
    metrics = [
        (90.0, 5.0),
        (60.0, 30.0),
        (60.0, None),
        (60.0, 30.0),
        (60.0, 40.0),
        (67.0, 1.0),
    ]
    plan_df = get_recommendations(
        spark, [(oee, "Idle", loss_pct, None) for oee, loss_pct in metrics]
    )
    assert [
        station
        for _, station in values(
            diagnosis.rank_by_priority(plan_df), "triage_rank", "station_id"
        )
    ] == [3, 5, 2, 4, 6, 1]
    assert values(
        diagnosis.diagnostic_snapshot(plan_df), "critical_station", "main_loss_pct"
    ) == [("Press 3", None)]
    assert diagnosis.criticality_counts(plan_df).collect() == [
        ("Critical", 4),
        ("High", 1),
        ("Low", 1),
    ]
