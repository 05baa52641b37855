"""Tests that reconciliation detects missed and stale rows and that repairs keep refreshes incremental."""

import json

from plantkpi.operators.reconciliation import compare_by_key
from plantkpi.plans import dashboard, repairs
from plantkpi.plans.reconciliation import DISCREPANCIES_TABLE, kpi_reconciliation
from plantkpi.sources.sinks import upsert
from plantkpi.sources.warehouse import Warehouse
from tests.building import at, booking, create_df, state, station, values, write_file
from tests.test_refresh import assert_matches_full_refresh, make_three_day_tables

DAYS = [at(days=day).date() for day in range(3)]


def test_compare_by_key_is_null_safe_and_returns_one_finding_per_key(spark):
    stored_rows = [(1, None, "a", 7), (2, 5, None, 7), (3, None, None, 7)]
    stored_df = create_df(
        spark, "id INT, amount INT, name STRING, stamp INT", stored_rows
    )
    expected_df = create_df(
        spark,
        "id INT, amount INT, name STRING",
        [(1, None, "a"), (2, 5, "b"), (4, None, None)],
    )
    assert values(compare_by_key(stored_df, expected_df, ["id"])) == [
        (1, "equal", None, None),
        (2, "differing", '{"amount":5,"name":null}', '{"amount":5,"name":"b"}'),
        (3, "left_over", '{"amount":null,"name":null}', None),
        (4, "missing", None, '{"amount":null,"name":null}'),
    ]


def test_reconciliation_detects_and_drops_rows_made_stale_by_an_earlier_version(
    spark, land, output_dir
):
    def write_second_station_records(day: int, created_at) -> None:
        overrides = {"station_id": 2, "created_at": created_at}
        write_file(
            landing_dir,
            "bookings",
            [booking(7, "scrap", date_of_booking=at(8, day), **overrides)],
        )
        write_file(
            landing_dir,
            "machine_condition_data",
            [state(7, at(8, day), 60, "Breakdown", **overrides)],
        )

    landing_dir = land(**make_three_day_tables())
    write_second_station_records(1, at(9))
    dashboard.kpi_refresh(spark, landing_dir, output_dir)
    write_second_station_records(2, at(1))
    write_file(
        landing_dir,
        "bookings",
        [booking(8 + day, "fail", date_of_booking=at(8, day)) for day in (0, 1)],
    )

    counts_df = kpi_reconciliation(
        spark, landing_dir, output_dir, since=DAYS[1]
    ).filter("table_name = 'quality_kpi'")
    assert values(counts_df.drop("table_name")) == [
        (DAYS[1], 0, 1, 0, 1),
        (DAYS[2], 1, 0, 1, 0),
    ]
    discrepancies_df = (
        Warehouse(spark, output_dir)
        .read(DISCREPANCIES_TABLE)
        .filter("table_name = 'quality_kpi'")
    )
    (json_pair,) = values(
        discrepancies_df.filter("finding = 'differing'"),
        "stored_values",
        "expected_values",
    )
    assert [json.loads(row_json)["quality_pct"] for row_json in json_pair] == [100, 50]

    dashboard.kpi_refresh(spark, landing_dir, output_dir)
    before = Warehouse(spark, output_dir)
    counts_df = kpi_reconciliation(spark, landing_dir, output_dir, drop_left_over=True)
    mismatches_df = counts_df.filter(
        "differing_rows + missing_rows + left_over_rows > 0"
    ).drop("equal_rows")
    assert values(mismatches_df) == [
        (name, DAYS[1], 0, 0, 1) for name in sorted(dashboard.UPSERT_KEYS)
    ]
    after = Warehouse(spark, output_dir)
    for name in dashboard.UPSERT_KEYS:
        assert {
            day
            for day, _ in before.day_releases(name).items()
            ^ after.day_releases(name).items()
        } == {DAYS[1]}
    tables = [*dashboard.UPSERT_KEYS, dashboard.DIAGNOSIS_TABLE, "oee_control_checks"]
    assert_matches_full_refresh(spark, landing_dir, output_dir, tables)


def test_repairs_preserve_day_partitioning_and_backfill_rewrites_only_stale_partitions(
    spark, land, output_dir
):
    schema = "station_id BIGINT, station_name STRING, production_day DATE, loss_type STRING, loss_hours DOUBLE"
    rows = [(id, "Old name", DAYS[id], "Setup", 1.5, 1) for id in range(3)]
    tables = (repairs.PARETO_TABLE, "defect_rate_kpi")
    with Warehouse(spark, output_dir) as warehouse:
        for name in tables:
            upsert(
                warehouse,
                name,
                create_df(spark, f"{schema}, pareto_rank INT", rows),
                dashboard.UPSERT_KEYS[name],
            )

    landing_dir = land(stations=[station(1)])
    backfilled_df = repairs.backfill_station_names(spark, landing_dir, output_dir)
    assert values(backfilled_df, "station_id", "station_name") == [
        (0, "Old name"),
        (1, "Press 1"),
        (2, "Old name"),
    ]
    repairs.restamp_kpi_rows(spark, landing_dir, output_dir)
    releases = [
        list(Warehouse(spark, output_dir).day_releases(name).values())
        for name in tables
    ]
    assert releases == [[1, 2, 1], [3, 3, 3]]
