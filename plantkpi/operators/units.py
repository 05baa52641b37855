"""Yield and distinct-count metrics for serial-numbered units, each of which is booked at several stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.clock import week_start
from plantkpi.functions.exact import percent
from plantkpi.operators.bookings import MatchMode
from plantkpi.operators.lookups import join_lookup
from plantkpi.sources.scratch import stored

# A theta sketch retains about 2 ** THETA_PRECISION hashes (under 1 MB) and is exact below that cardinality.
THETA_PRECISION = 16


def first_pass_yield(bookings: DataFrame) -> DataFrame:
    """Compute, per work order, the share of units whose first booking passed at every station they visited."""
    state = MatchMode.TRIMMED_ANY_CASE.state
    unit_bookings = bookings.filter(
        "workorder_id IS NOT NULL AND serial_number_id IS NOT NULL"
    )
    visits = unit_bookings.groupBy(
        "serial_number_id", "workorder_id", "station_id"
    ).agg(
        F.expr(
            f"min_by({state} <=> 'pass', struct(date_of_booking, id)) AS passed_first"
        ),
        F.expr("count(*) > 1 AS retested"),
        F.expr(f"bool_or({state} = 'scrap') AS scrapped"),
    )
    units = visits.groupBy("serial_number_id", "workorder_id").agg(
        F.expr("bool_and(passed_first) AS passed_first"),
        F.expr("bool_or(retested) AS retested"),
        F.expr("bool_or(scrapped) AS scrapped"),
    )
    orders = units.groupBy("workorder_id").agg(
        F.expr("count(*) AS unit_count"),
        F.expr("count_if(passed_first) AS first_pass_units"),
        F.expr("count_if(retested) AS retested_units"),
        F.expr("count_if(scrapped) AS scrapped_units"),
    )
    return orders.withColumn(
        "first_pass_yield_pct", percent("first_pass_units", "unit_count")
    )


def distinct_units_by_site(
    bookings: DataFrame, stations: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate the distinct units per site and week, plus a total row per site with a null week.

    The estimates come from HyperLogLog sketches with ``2 ** precision`` registers; the default has a
    standard error of about 0.8%. The site total is computed by merging the weekly sketches.
    """
    unit_bookings = _with_sites(bookings, stations)
    weekly_sketches = unit_bookings.groupBy(
        "site_id", week_start("production_day").alias("production_week")
    ).agg(
        F.count("*").alias("bookings"),
        F.hll_sketch_agg("serial_number_id", precision).alias("units"),
    )
    grouping_sets = [["site_id", "production_week"], ["site_id"]]
    return weekly_sketches.groupingSets(
        grouping_sets, "site_id", "production_week"
    ).agg(
        F.sum("bookings").alias("total_bookings"),
        F.hll_sketch_estimate(F.hll_union_agg("units")).alias("distinct_units"),
    )


def build_site_sketches(
    bookings: DataFrame, stations: DataFrame, precision: int = THETA_PRECISION
) -> DataFrame:
    """Build a theta sketch of the ``units`` at each site. Stations without a known site are grouped under null.

    Partial aggregation means only sketches are shuffled, not individual units. Sketches can be stored and
    merged across periods with ``theta_union_agg``.
    """
    unit_sketch = F.theta_sketch_agg("serial_number_id", precision).alias("units")
    return _with_sites(bookings, stations).groupBy("site_id").agg(unit_sketch)


def shared_units(sketches: DataFrame, precision: int = THETA_PRECISION) -> DataFrame:
    """Estimate unit intersection, difference and union sizes for each ordered site pair from ``build_site_sketches``.

    A count that is a fraction f of the pair's union has a standard error of sqrt(f / 2 ** precision) relative to
    that union, at most 0.4% by default. The number of pairs stays small, since it depends on sites and not on units.
    """
    sketches = stored(sketches)
    sites = F.collect_list(F.struct(F.col("site_id").alias("other_site_id"))).alias(
        "sites"
    )
    exploded = sketches.withColumn("sites", sketches.agg(sites).scalar()).select(
        "site_id", "units", F.inline("sites")
    )
    pairs = exploded.join(
        sketches.toDF("partner", "others"), F.expr("other_site_id <=> partner")
    )
    set_operations = {
        "shared_units": F.theta_intersection("units", "others"),
        "only_site_units": F.theta_difference("units", "others"),
        "combined_units": F.theta_union("units", "others", precision),
    }
    estimates = (
        F.theta_sketch_estimate(sketch).alias(name)
        for name, sketch in set_operations.items()
    )
    return pairs.select("site_id", "other_site_id", *estimates)


def _with_sites(bookings: DataFrame, stations: DataFrame) -> DataFrame:
    sites = stations.selectExpr("id AS station_id", "site_id")
    return join_lookup(
        bookings.filter("serial_number_id IS NOT NULL"), sites, "station_id", "left"
    )
