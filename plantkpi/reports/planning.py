"""Production planning reports: delivery dates, order progress, routings and material requirements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plantkpi.operators import bom, lead_times, orders, routing
from plantkpi.plant import Plant
from plantkpi.settings import TODAY


def workorder_status(
    spark: SparkSession, input_dir: str, today: date = TODAY
) -> DataFrame:
    """Return every order-to-station assignment with the order's overdue status and delay."""
    plant = Plant(spark, input_dir)
    return orders.with_delivery_status(
        orders.join_order_assignments(plant.orders, plant.assignments), today
    )


def schedule_adherence(
    spark: SparkSession, input_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the share of assigned orders that are not overdue, per station and plant-wide."""
    return orders.schedule_adherence(workorder_status(spark, input_dir, today))


def workorder_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the progress of each assigned order, based on its latest counter reading."""
    plant = Plant(spark, input_dir)
    return orders.order_progress(
        plant.orders, plant.assignments, plant.landed("quality_data")
    )


def routing_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each work order's routing steps from its product's current work plan."""
    plant = Plant(spark, input_dir)
    return routing.order_routings(
        plant.orders, plant.landed("workplans"), plant.landed("part_master")
    )


def work_center_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the setup, machine and labour hours required by orders, per ERP group and week."""
    plant = Plant(spark, input_dir)
    return routing.work_center_load(plant.orders, plant.landed("workplans"))


def bom_explosion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode each ordered product's bill of materials into components and quantities at every level."""
    plant = Plant(spark, input_dir)
    return bom.explode_boms(plant.landed("part_master"), plant.orders)


def material_requirements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the quantity of each component to make or buy to fulfil all orders."""
    plant = Plant(spark, input_dir)
    return bom.material_requirements(plant.landed("part_master"), plant.orders)


def critical_lead_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each ordered product's critical-path lead time: the minimum time to build one unit with no stock."""
    plant = Plant(spark, input_dir)
    return lead_times.critical_lead_times(
        plant.landed("part_master"), plant.orders, plant.landed("workplans")
    )
