"""Declared schemas for the landing zone tables and the model results that dashboards read."""

LANDED_SCHEMAS = {
    "bookings": """
        id BIGINT, workorder_id BIGINT, station_id BIGINT, failed_id BIGINT, serial_number_id BIGINT,
        process_layer INT, date_of_booking TIMESTAMP, state STRING, mesure_id BIGINT,
        real_cycle_time STRING, booking_type STRING, booked_by STRING, created_at TIMESTAMP""",
    "machine_condition_data": """
        id BIGINT, station_id BIGINT, condition_id BIGINT, date_from STRING, date_to STRING,
        condition_type STRING, condition_level STRING, created_at TIMESTAMP""",
    "quality_data": """
        quality_id BIGINT, station_id BIGINT, workorder_id BIGINT, event_time TIMESTAMP_NTZ,
        total_qty INT, scrap_qty INT, rework_qty INT""",
    "work_orders": """
        id BIGINT, workorder_no STRING, workorder_type STRING, part_number STRING,
        workorder_qty DECIMAL(14, 3), startdate STRING, deliverydate STRING, unit STRING,
        bom_version INT, workplan_type STRING, backflush INT, order_source INT, workplan_version INT,
        workorder_desc STRING, workplan_valid_from STRING, status STRING, site_id STRING,
        client_id BIGINT, company_id BIGINT, workorder_state STRING, aps_planning_start_date STRING,
        aps_planning_stamp STRING, aps_planning_end_date STRING, aps_order_fixation INT,
        created_at TIMESTAMP""",
    "active_workorders": "id BIGINT, workorder_id BIGINT, station_id BIGINT, state INT, created_at TIMESTAMP",
    "stations": """
        id BIGINT, name STRING, description STRING, is_active BOOLEAN, info STRING,
        machine_group_id BIGINT, cell_id BIGINT, site_id BIGINT, nominal_rate_pph DECIMAL(10, 2),
        on_lines ARRAY<STRUCT<line_id: BIGINT, line_name: STRING>>""",
    "part_master": """
        id BIGINT, part_number STRING, description STRING, part_type STRING, part_group STRING,
        part_group_type STRING,
        bom_items ARRAY<STRUCT<component_number: STRING, quantity: DECIMAL(14, 3)>>""",
    "workplans": """
        id BIGINT, part_no STRING, workplan_version INT, is_current BOOLEAN, workplan_desc STRING,
        workplan_type STRING, workplan_status STRING,
        worksteps ARRAY<STRUCT<
            workstep_id: BIGINT, workstep_no: INT, step: INT, workstep_desc: STRING, erp_grp_no: STRING,
            erp_grp_desc: STRING, setup_time: DECIMAL(10, 2), te_person: DECIMAL(10, 2),
            te_machine: DECIMAL(10, 2), transport_time: DECIMAL(10, 2), wait_time: DECIMAL(10, 2),
            time_unit: STRING, step_type: STRING>>""",
    "sites": "id BIGINT, company_code_id BIGINT, site_number STRING, description STRING",
    "machine_conditions": """
        id BIGINT, condition_name STRING, condition_description STRING, group_id BIGINT,
        group_name STRING, group_description STRING, updated_at TIMESTAMP""",
    "failure_groups": "id BIGINT, failure_group_name STRING, failure_group_desc STRING, updated_at TIMESTAMP",
    "failure_types": """
        failure_type_id BIGINT, failure_type_code STRING, failure_type_desc STRING, site_id STRING,
        failure_group_id BIGINT, updated_at TIMESTAMP""",
}

# Non-nullable columns of each loaded table. The first column is the primary key.
REQUIRED_COLUMNS = {
    "bookings": ("id", "station_id", "date_of_booking", "created_at"),
    "machine_condition_data": (
        "id",
        "station_id",
        "condition_id",
        "date_from",
        "date_to",
    ),
    "work_orders": (
        "id",
        "workorder_no",
        "workorder_type",
        "part_number",
        "workplan_type",
        "workorder_desc",
        "status",
        "client_id",
        "company_id",
    ),
    "stations": ("id", "name", "description"),
    "part_master": ("id", "part_number"),
    "workplans": ("id",),
    "sites": ("id",),
    "machine_conditions": ("id", "condition_name", "group_id", "group_name"),
    "failure_groups": ("id", "failure_group_name", "failure_group_desc"),
    "failure_types": ("failure_type_id", "failure_type_code", "failure_type_desc"),
}

_STATION_DAY_DDL = "production_day DATE, station_id STRING, station_name STRING"
_KPI_DDL = f"{_STATION_DAY_DDL}, kpi_name STRING, kpi_value DOUBLE"

MODEL_RESULT_SCHEMAS = {
    "zscore_results": f"{_KPI_DDL}, zscore DOUBLE, severity STRING",
    "iqr_results": f"{_KPI_DDL}, lower_bound DOUBLE, upper_bound DOUBLE, severity STRING",
    "ma_results": f"{_KPI_DDL}, ma_value DOUBLE, deviation_pct DOUBLE, severity STRING",
    "forecast_results": f"""
        {_STATION_DAY_DDL}, model_name STRING, actual DOUBLE, predicted DOUBLE, mae DOUBLE, mape DOUBLE""",
    "iforest_results": f"""
        {_STATION_DAY_DDL}, oee_pct DOUBLE, defect_rate_pct DOUBLE, downtime_minutes DOUBLE,
        mtbf_hours DOUBLE, mttr_hours DOUBLE, anomaly_score DOUBLE, is_anomaly BOOLEAN""",
}
