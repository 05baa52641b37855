"""Random plant test data with ties, duplicates, nulls, orphaned foreign keys and unparseable strings.

All names and corrupted values are synthetic.
"""

from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from tests.building import booking, condition_rows, order, reading, state, station

FIRST_DAY = datetime(2025, 1, 24, tzinfo=UTC)
STATION_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 10, 99, None]
LABELS = [
    *["Running"] * 6,
    *(
        "Micro Stop",
        "Breakdown",
        "Breakdown",
        "Waiting",
        "Setup",
        "Cleaning",
        "Part Shortage",
        "Meeting",
    ),
    *("Rate Deviation & Others", "running", "Running ", "Überholung", "", None),
]
BOOKING_STATES = [
    *["pass"] * 10,
    "fail",
    "fail",
    "scrap",
    "scrap",
    "PASS",
    " pass ",
    "Fail",
    "SCRAP",
    "scrap\t",
    "",
    None,
]
CYCLE_TIMES = [
    "30",
    "28.705",
    " 41.2 ",
    "1.005",
    "0.004",
    "0.005",
    "0",
    "-3.125",
    "9999999.999",
    "28,7",
    "NaN",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "NULL",
    " NULL ",
    "",
    None,
    "soon",
    "2025-02-30 08:00:00",
    "2025-01-25 8:00",
    "2025-01-25 24:00:00",
]

# Boundary values for each data type, and timestamps before and after the Unix epoch.
LARGEST_ID, LARGEST_COUNT = 2**63 - 1, 2**31 - 1
EXTREME_BOOKINGS = [
    booking(
        LARGEST_ID,
        station_id=LARGEST_ID,
        workorder_id=-LARGEST_ID,
        serial_number_id=LARGEST_ID,
    ),
    booking(-LARGEST_ID - 1, "fail", station_id=-LARGEST_ID - 1),
    booking(-1, date_of_booking=datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)),
    booking(-2, date_of_booking=datetime(2999, 12, 31, 23, 59, tzinfo=UTC)),
]
EXTREME_STATES = [
    state(
        LARGEST_ID,
        FIRST_DAY,
        0,
        date_from="1900-01-01 00:00:00+14",
        date_to="1900-01-02",
    ),
    state(-1, datetime(1969, 12, 31, 23, 59, 59, 250_000, UTC), 1),
    state(
        -2,
        FIRST_DAY,
        0,
        "Breakdown",
        date_from="2999-12-31 23:59:59-14:00",
        date_to="1900-01-01",
        station_id=9,
    ),
]
EXTREME_READINGS = [
    reading(-id, LARGEST_COUNT, -LARGEST_COUNT, LARGEST_COUNT, workorder_id=id)
    for id in (1, 2)
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    pick = random.choice
    return {
        "bookings": _generate_rows_with_duplicates(random, _random_booking, 1500)
        + EXTREME_BOOKINGS,
        "machine_condition_data": _generate_rows_with_duplicates(random, _state, 900)
        + EXTREME_STATES,
        "quality_data": [_random_reading(random, id) for id in range(400)]
        + EXTREME_READINGS,
        "work_orders": _generate_rows_with_duplicates(random, _random_order, 20),
        "active_workorders": _generate_rows_with_duplicates(
            random, _random_assignment, 60
        ),
        "stations": [_random_station(random, id) for id in range(1, 11)],
        "part_master": [_random_part(random, id) for id in range(24)],
        "workplans": [_random_workplan(random, id) for id in range(30)],
        "sites": [
            {"id": id, "company_code_id": pick([7, 8, None]), "site_number": f"S{id}"}
            for id in (1, 2, 3)
        ],
        "machine_conditions": [
            row
            | {
                "condition_name": pick(["106", "1000", "2100", "3004", " 1000"]),
                "group_id": pick([1, 4]),
            }
            for row in condition_rows()
        ],
        "failure_groups": [
            _random_failure_group(random, id) for id in (1, 2, 3, 4, 9, 10, 26)
        ],
        "failure_types": [_random_failure_type(random, id) for id in range(1, 41)],
    }


def _generate_rows_with_duplicates(random: Random, make_row, count: int) -> list[dict]:
    """Generate shuffled rows for ``count`` ids, many with exact duplicates or multiple versions."""
    rows = []
    for id in range(1, count + 1):
        for hours in random.sample(range(200), random.choice([1, 1, 1, 2, 3])):
            version = make_row(random, id) | {
                "created_at": FIRST_DAY + timedelta(hours=hours)
            }
            rows += [version] * random.choice([1, 1, 1, 1, 2, 3])
    random.shuffle(rows)
    return rows


def _random_timestamp(random: Random) -> datetime:
    """Return a timestamp from a coarse grid, so ties and hour or day boundaries are common."""
    hours = random.choice([0, 0.5, 7, 7.25, 7.5, 8, 23, 23.75])
    return FIRST_DAY + timedelta(
        days=random.randrange(16),
        hours=hours,
        microseconds=random.choice([0, 0, 0, 500_000]),
    )


def _format_timestamp(
    random: Random, timestamp: datetime, unreadable: float
) -> str | None:
    if random.random() < unreadable:
        return random.choice(INVALID_TIMESTAMPS)
    naive = timestamp.replace(tzinfo=None)
    aware = timestamp.astimezone(
        timezone(timedelta(hours=random.choice([-14, -3.5, 1, 14])))
    )
    return random.choice(
        [
            str(naive),
            f" {naive}  ",
            f"{naive.isoformat()}Z",
            aware.isoformat(),
            str(aware),
        ]
    )


def _random_booking(random: Random, id: int) -> dict:
    pick = random.choice
    return {
        "id": id,
        "workorder_id": pick([1, 1, 2, 3, 4, 77, None]),
        "station_id": pick([*STATION_IDS, 7]),
        "failed_id": pick([None, None, 1, 2, 3, 9, 10, 17, 31, 52]),
        "serial_number_id": pick([*range(60), None]),
        "process_layer": pick([0, 1, None]),
        "date_of_booking": (
            None if random.random() < 0.05 else _random_timestamp(random)
        ),
        "state": pick(BOOKING_STATES),
        "mesure_id": pick([5, None]),
        "real_cycle_time": pick(CYCLE_TIMES),
        "booking_type": pick(["test", None]),
    }


def _state(random: Random, id: int) -> dict:
    start = _random_timestamp(random)
    seconds = random.choice(
        [-900, -18, 0, 0.5, 18, 54, 900, 900, 1800, 3600, 3600, 3 * 86_400]
    )
    return {
        "id": id,
        "station_id": random.choice([*STATION_IDS, 8]),
        "condition_id": random.choice([17, 17, 17, 17, 10, *range(5, 19), 99, None]),
        "date_from": _format_timestamp(random, start, unreadable=0.05),
        "date_to": _format_timestamp(
            random, start + timedelta(seconds=seconds), unreadable=0.3
        ),
        "condition_type": random.choice(LABELS),
    }


def _random_reading(random: Random, id: int) -> dict:
    pick = random.choice
    return {
        "quality_id": id,
        "station_id": pick(STATION_IDS) if id > 1 else 9,
        "workorder_id": pick([*range(1, 25), None]),
        "event_time": (
            None
            if random.random() < 0.03
            else _random_timestamp(random).replace(tzinfo=None)
        ),
        "total_qty": 200_000 if id == 7 else pick([100, 100, 80, 200, 0, -100, None]),
        "scrap_qty": pick([0, 1, 1, 3, 150, None]),
        "rework_qty": pick([0, 1, 2, None]) if id > 1 else None,
    }


def _random_order(random: Random, id: int) -> dict:
    return order(
        id,
        part_number=random.choice(
            [*(f"P{number}" for number in range(20)), "p1", "unknown"]
        ),
        workorder_qty=random.choice([Decimal(1000), Decimal("12.5"), Decimal(0), None]),
        startdate=random.choice(
            [
                "2025-01-20",
                "1899-12-31",
                "2025-01-20T06:00:00+14:30",
                "2025-01-20 06:00:00+02",
            ]
        ),
        deliverydate=_format_timestamp(
            random, _random_timestamp(random) + timedelta(days=9), unreadable=0.2
        ),
        aps_planning_stamp=_format_timestamp(
            random, _random_timestamp(random), unreadable=0.5
        ),
        site_id=random.choice(["1", " 2 ", "44", "", "NULL", "-1", None]),
    )


def _random_assignment(random: Random, id: int) -> dict:
    workorder_id = random.choice([*range(1, 23), None])
    return {
        "id": id,
        "workorder_id": workorder_id,
        "station_id": random.choice(STATION_IDS),
        "state": id % 3,
    }


def _random_list(random: Random, make_entry, max_size: int) -> list | None:
    """Return a list that may be null, be empty or contain null entries."""
    entries = [
        None if random.random() < 0.1 else make_entry()
        for _ in range(random.randint(0, max_size))
    ]
    return None if random.random() < 0.1 else entries


def _random_station(random: Random, id: int) -> dict:
    pick = random.choice
    return station(
        id,
        name=pick(["Oven", "oven", "Oven ", "Presse à chaud"]),
        is_active=pick([True, False, None]),
        machine_group_id=pick([1, 2, None]),
        cell_id=pick([1, 2, None]),
        site_id=pick([1, 2, 3, 44, None]),
        nominal_rate_pph=pick(
            [Decimal(100), Decimal("112.5"), Decimal(7), Decimal(0), None]
        ),
        on_lines=_random_list(
            random,
            lambda: {
                "line_id": pick([1, 2, 3, None]),
                "line_name": pick(["a", "B", None]),
            },
            4,
        ),
    )


def _random_part(random: Random, id: int) -> dict:
    def make_bom_item() -> dict:
        component = f"P{random.randrange(24) if random.random() < 0.06 else random.randint(id + 1, 26)}"
        quantity = random.choice([Decimal(1), Decimal(4), Decimal("0.25"), None])
        return {
            "component_number": None if random.random() < 0.05 else component,
            "quantity": quantity,
        }

    return {
        "id": id,
        "part_number": f"P{id}",
        "description": f"Part {id}",
        "bom_items": _random_list(random, make_bom_item, 5),
    }


def _random_workplan(random: Random, id: int) -> dict:
    return {
        "id": id,
        "part_no": random.choice(
            [*(f"P{number}" for number in range(12)), "unknown", None]
        ),
        "is_current": random.choice([True, True, False, None]),
        "worksteps": _random_list(
            random,
            lambda: {"workstep_id": random.randrange(9), "setup_time": Decimal("1.5")},
            3,
        ),
    }


def _random_failure_group(random: Random, id: int) -> dict:
    names = [
        "Bridging",
        "Solder Fillet",
        "Upside Down",
        "GEN-PCB Defects-7",
        "GEN-PCB Defects",
        "gen-PCB Defects-7",
    ]
    descriptions = [
        "plain",
        "Generated PCB defects set 7",
        "Generated solder defects",
        "Generated by hand",
    ]
    return {
        "id": id,
        "failure_group_name": random.choice(names),
        "failure_group_desc": random.choice(descriptions),
    }


def _random_failure_type(random: Random, id: int) -> dict:
    pick = random.choice
    base_names = ["Insufficient Solder", "Short Shot (Incomplete fill)", "Two\nlines"]
    return {
        "failure_type_id": id,
        "failure_type_code": pick(
            [
                "2001",
                "FT-EL02",
                "FT-CS01",
                "GEN-FT-IS-4",
                "GEN-FT-IS",
                "GEN-X",
                "gen-FT-SB-1",
            ]
        ),
        "failure_type_desc": pick(
            [
                *base_names,
                *(f"Generated {name} 12" for name in base_names),
                "Generated Dent 3\n",
            ]
        ),
        "site_id": pick(["1", " 3 ", "44", "", "NULL", None]),
        "failure_group_id": pick([1, 2, 3, 4, 26, 55, None]),
        "updated_at": pick([FIRST_DAY, None]),
    }
