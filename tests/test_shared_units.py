"""Tests that compare Theta sketch estimates of units shared between sites against exact counts."""

import pytest

from plantkpi.definitions import load_sql_definitions
from plantkpi.operators import units
from plantkpi.reports.mart import approx_shared_units
from tests.building import values
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_counts_are_exact_below_sketch_capacity(request, spark, tables):
    landing_dir = request.getfixturevalue(tables)
    assert_same_rows(
        approx_shared_units(spark, landing_dir),
        run_sql(load_sql_definitions()["exact_shared_units"], landing_dir),
    )


def test_estimates_for_millions_of_units_are_within_four_standard_errors(spark):
    serial_ranges = {
        1: (0, 2_000_000),
        2: (1_500_000, 3_000_000),
        3: (1_990_000, 2_000_100),
        4: (-50, 0),
        None: (0, 200_000),
    }
    ranges_sql = ", ".join(
        f"({site or 99}L, {start}L, {end}L)"
        for site, (start, end) in serial_ranges.items()
    )
    bookings_df = spark.sql(
        f"""SELECT id, station_id, id AS serial_number_id
            FROM range(-50, 3000000) JOIN VALUES {ranges_sql} AS spans(station_id, start, end) ON id >= start AND id < end"""
    )
    sketches_df = units.build_site_sketches(
        bookings_df, spark.range(9).selectExpr("id", "id AS site_id")
    )
    estimates_by_pair = {
        row[:2]: row[2:] for row in values(units.shared_units(sketches_df))
    }

    assert len(estimates_by_pair) == len(serial_ranges) ** 2
    for (site, other_site), estimates in estimates_by_pair.items():
        (start, end), (other_start, other_end) = (
            serial_ranges[site],
            serial_ranges[other_site],
        )
        intersection = max(min(end, other_end) - max(start, other_start), 0)
        difference = end - start - intersection
        union = end - start + other_end - other_start - intersection
        for estimate, exact in zip(estimates, (intersection, difference, union)):
            assert (
                abs(estimate - exact)
                <= 4 * (exact * union / 2**units.THETA_PRECISION) ** 0.5
            )
        assert estimates[::2] == estimates_by_pair[other_site, site][::2]
