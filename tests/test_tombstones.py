"""Tests that tombstoned failure types stay deleted across subsequent loads and interrupted runs."""

import pytest

from plantkpi.plans import dashboard, facts, loads, repairs, staging
from plantkpi.sources.warehouse import Warehouse
from tests.building import booking, failure_type, station, values, write_file


@pytest.fixture
def folder(land) -> str:
    """Create a landing directory where type 2 clones type 1, 3 is an unused orphan, and 4 is a referenced orphan."""
    failure_types = [
        failure_type(1, "FT", "Dent", 1),
        failure_type(2, "GEN-2", "Generated Dent 7", 1),
    ]
    return land(
        failure_types=[
            *failure_types,
            failure_type(3, "GEN-3"),
            failure_type(4, "GEN-4"),
        ],
        failure_groups=[
            {"id": 1, "failure_group_name": "Shape", "failure_group_desc": ""}
        ],
        bookings=[booking(id, "fail", failed_id=id) for id in (2, 4)],
    )


def read_stored_ids(
    spark,
    output_dir: str,
    table: str = "failure_types",
    column: str = "failure_type_id",
) -> list[int]:
    return [id for (id,) in values(Warehouse(spark, output_dir).read(table), column)]


def stop(*_):
    raise InterruptedError


def test_loads_exclude_deleted_type_until_restored(spark, folder, output_dir):
    assert values(
        loads.load_failure_types(spark, folder, output_dir), "failure_type_id"
    ) == [(1,), (2,)]
    tombstones = [
        (2, "GEN-2", "merged_clone", 1, 1),
        (3, "GEN-3", "unused_orphan", None, 0),
    ]
    assert values(repairs.purge_failure_types(spark, folder, output_dir)) == tombstones

    write_file(folder, "failure_types", [failure_type(5, "FT", "Crack", 1)])
    staging.staging_build(spark, folder, output_dir)
    assert read_stored_ids(spark, output_dir) == [1, 4, 5]
    assert values(
        loads.load_failure_types(spark, folder, output_dir), "failure_type_id"
    ) == [(1,), (5,)]
    assert values(repairs.purge_failure_types(spark, folder, output_dir)) == tombstones

    with Warehouse(spark, output_dir) as warehouse:
        facts.restore_failure_types(warehouse, [2])
    write_file(folder, "bookings", [booking(9, "fail", failed_id=2)])
    staging.staging_build(spark, folder, output_dir)
    assert read_stored_ids(spark, output_dir) == [1, 2, 4, 5]
    assert read_stored_ids(spark, output_dir, "bookings", "failed_id") == [1, 2, 4]


def test_deletes_survive_repaired_refresh_and_rerun_interrupted_after_staging(
    spark, folder, output_dir, monkeypatch
):
    repairs.merge_failure_clones(spark, folder, output_dir)
    dashboard.repaired_staging_refresh(spark, folder, output_dir)
    assert read_stored_ids(spark, output_dir) == [1, 4]

    monkeypatch.setattr(repairs, "normalize_machine_conditions", stop)
    with pytest.raises(InterruptedError):
        dashboard.repaired_staging_refresh(spark, folder, output_dir)
    assert (
        read_stored_ids(spark, output_dir)
        == read_stored_ids(spark, output_dir, "bookings", "failed_id")
        == [1, 4]
    )


def test_repair_interrupted_before_publish_leaves_no_tombstone(
    spark, folder, output_dir, monkeypatch
):
    publish = Warehouse.publish
    monkeypatch.setattr(
        Warehouse,
        "publish",
        lambda self: (stop if facts.FAILURE_TYPE_TOMBSTONES.name in self else publish)(
            self
        ),
    )
    with pytest.raises(InterruptedError):
        repairs.merge_failure_clones(spark, folder, output_dir)
    assert facts.FAILURE_TYPE_TOMBSTONES.name not in Warehouse(spark, output_dir)
    assert read_stored_ids(spark, output_dir, "load_bookings", "failed_id") == [2, 4]


def test_validated_bookings_never_reference_merged_clone(spark, folder, output_dir):
    write_file(folder, "stations", [station(1)])
    write_file(folder, "bookings", [booking(9)])
    loads.load_bookings_checked(spark, folder, output_dir)
    repairs.merge_failure_clones(spark, folder, output_dir)
    assert read_stored_ids(
        spark, output_dir, facts.VALIDATED_BOOKINGS_TABLE, "failed_id"
    ) == ["1", "4", None]
    assert values(
        loads.load_bookings_checked(spark, folder, output_dir), "failed_id"
    ) == [("1",), ("4",), (None,)]


def test_orphan_referenced_only_by_validated_bookings_is_kept(
    spark, land, folder, output_dir
):
    earlier_landing_dir = land(
        bookings=[booking(1, "fail", failed_id=3)], stations=[station(1)]
    )
    loads.load_bookings_checked(spark, earlier_landing_dir, output_dir)
    repairs.repair_orphan_failure_types(spark, folder, output_dir)
    assert read_stored_ids(spark, output_dir) == [1, 2, 3, 4]


def test_remap_to_deleted_clone_resolves_to_its_original(spark, folder, output_dir):
    repairs.merge_failure_clones(spark, folder, output_dir)
    assert (
        values(
            repairs.remap_booking_failures(spark, folder, output_dir, {4: 2}),
            "failed_id",
        )
        == [(1,)] * 2
    )
    write_file(folder, "bookings", [booking(9, "fail", failed_id=4)])
    assert (
        values(loads.load_bookings(spark, folder, output_dir), "failed_id")
        == [(1,)] * 3
    )
