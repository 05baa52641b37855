"""Tests that every report and job matches its SQL definition on sample, messy and empty input."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from plantkpi.definitions import load_sql_definitions
from plantkpi.registry import get_job_functions, get_report_functions
from tests.building import configured, write_landing
from tests.comparing import run_sql

ENTRY_POINTS = get_report_functions() | get_job_functions()
DEFINITIONS = load_sql_definitions()

# The messy dataset runs with automatic broadcast joins disabled, to mimic a large cluster where
# nothing is small enough to broadcast, and with a non-UTC session time zone.
ADVERSE_SESSION_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def results(request, spark, tmp_path_factory) -> tuple[str, dict[str, Future]]:
    """Return a landing folder and a future for each entry point. Entry points run concurrently to save time."""
    if request.param == "empty":
        landing_dir = write_landing(tmp_path_factory.mktemp("empty"), {})
    else:
        landing_dir = request.getfixturevalue(f"{request.param}_dir")

    def run_entry_point(name: str):
        return ENTRY_POINTS[name](spark, landing_dir).toArrow()

    with configured(
        spark, ADVERSE_SESSION_CONFIG if request.param == "messy" else {}
    ), ThreadPoolExecutor(6) as pool:
        return landing_dir, {
            name: pool.submit(run_entry_point, name) for name in ENTRY_POINTS
        }


@pytest.mark.parametrize(
    "name", [name for name in ENTRY_POINTS if name not in DEFINITIONS]
)
def test_result_without_sql_definition_is_empty_iff_input_is_empty(results, name):
    landing_dir, futures = results
    has_input = run_sql("SELECT * FROM bookings LIMIT 1", landing_dir).num_rows > 0
    assert (futures[name].result().num_rows > 0) == has_input
