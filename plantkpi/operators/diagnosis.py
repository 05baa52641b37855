"""Station diagnostics: top failure group, top time loss, criticality level and recommended action."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.exact import hours, to_hundredths, mean_of_rounded, percent
from plantkpi.functions.rules import first_match, map_values
from plantkpi.operators.bookings import MatchMode, aggregate_outcome_counts
from plantkpi.operators.numbering import with_row_number
from plantkpi.operators.oee import PRODUCTIVE_LABELS
from plantkpi.operators.quality import DEFECT_COUNT_SQL

CRITICALITY_LEVELS = ("Critical", "High", "Medium", "Low")

# Minimum mean OEE for each level in the initial diagnosis. Anything lower is Critical.
OEE_THRESHOLDS = {"Low": 75, "Medium": 60, "High": 40}
# Stricter regrading thresholds: (exclusive max mean OEE, inclusive min top loss percentage).
# Either condition triggers the level; stations that match no level are Low.
REGRADE_THRESHOLDS = {"Critical": (66, 24), "High": (68, 23), "Medium": (69, 21)}
# Exclusive upper bounds on MTBF, in hours: one hour, half a shift and a full shift.
MTBF_THRESHOLDS = {"Critical": 1, "High": 4, "Medium": 8}


class ActionRule(NamedTuple):
    """A recommendation for stations matching a SQL condition. The ``quotes`` column fills ``%s`` in ``advice``."""

    condition: str
    advice: str
    quotes: str | None = None

    def worded(self) -> Column:
        """Return the recommendation text, formatted with the station's percentage."""
        if self.quotes is None:
            return F.lit(self.advice)
        return F.format_string(
            self.advice,
            F.expr(
                f"coalesce({_format_decimal_sql(self.quotes)} || '%', 'an unknown share')"
            ),
        )


# The first matching rule applies. Its 1-based index is the station's action_rule.
ACTION_RULES = (
    ActionRule(
        "criticality_level = 'Critical' AND top_loss_type = 'Waiting'",
        "Act today: waiting is %s of lost time. Review the schedule, staffing and supply.",
        "top_loss_pct",
    ),
    ActionRule(
        "criticality_level = 'High' AND top_loss_type = 'Waiting'",
        "Waiting is %s of lost time. Smooth the flow to this station with pull signals.",
        "top_loss_pct",
    ),
    ActionRule(
        "top_loss_type = 'Rate Deviation & Others'",
        "Running off pace is %s of lost time. Check the settings and coach the operators.",
        "top_loss_pct",
    ),
    ActionRule(
        "top_loss_type = 'Breakdown'",
        "Breakdowns are %s of lost time. Inspect the machine and service it more often.",
        "top_loss_pct",
    ),
    ActionRule(
        "top_loss_type = 'Part Shortage'",
        "Parts run out here. Raise reorder points and chase suppliers.",
    ),
    ActionRule(
        "criticality_level IN ('Critical', 'High') AND top_failure_group = 'Solder Fillet'",
        "Poor solder joints are %s of failures. Check the reflow profile and the paste.",
        "top_failure_pct",
    ),
    ActionRule(
        "top_failure_group = 'Bridging'",
        "Solder bridges are %s of failures. Check the stencil and the print alignment.",
        "top_failure_pct",
    ),
    ActionRule(
        "top_failure_group = 'Upside Down'",
        "Flipped parts are %s of failures. Check the feeders and the placement program.",
        "top_failure_pct",
    ),
    ActionRule(
        "top_loss_type = 'Setup'",
        "Changeovers take long. Prepare them while the machine still runs.",
    ),
    ActionRule(
        "top_loss_type = 'Cleaning'",
        "Cleaning takes long. Review how often and how it is done.",
    ),
    ActionRule(
        "criticality_level = 'Low'",
        "Running well. Share its practice with the other stations.",
    ),
    ActionRule("true", "No single cause stands out. Keep watching the trend."),
)

_TOP_CAUSE_COLUMNS = [
    "top_failure_group",
    "top_failure_pct",
    "top_loss_type",
    "top_loss_pct",
]


def diagnose_stations(
    daily_oee: DataFrame,
    failure_totals: DataFrame,
    label_totals: DataFrame,
    failure_types: DataFrame,
    failure_groups: DataFrame,
    oee_thresholds: Mapping[str, float] = OEE_THRESHOLDS,
) -> DataFrame:
    """Return each station's mean OEE, top failure group, top time loss and OEE-based criticality level.

    ``failure_totals`` is ``aggregate_bookings`` output whose grouping keys include ``station_id`` and ``failed_id``.
    """
    stations = daily_oee.groupBy("station_id").agg(
        F.expr("max_by(station_name, production_day) AS station_name"),
        mean_of_rounded("oee_pct").alias("mean_oee"),
    )
    level = first_match(
        (
            (F.col("mean_oee") >= min_oee, name)
            for name, min_oee in oee_thresholds.items()
        ),
        "Critical",
    )
    failure_sql = f"top_failure_group || {_share('top_failure_pct')}"
    loss_sql = f"top_loss_type || ', ' || {_format_decimal_sql('top_loss_hours')} || ' hours' || {_share('top_loss_pct')}"
    summary = _concat_sentences(
        (
            f"'Mean OEE is ' || {_format_decimal_sql('mean_oee')} || '%.'",
            "OEE is unknown.",
        ),
        (
            f"'Its commonest failure is ' || {failure_sql} || '.'",
            "No failures were traced.",
        ),
        (f"'Its largest loss is ' || {loss_sql} || '.'", "No losses were recorded."),
    )
    return (
        stations.join(
            top_failure_groups(failure_totals, failure_types, failure_groups),
            "station_id",
            "left",
        )
        .join(top_time_losses(label_totals), "station_id", "left")
        .withColumns({"criticality_level": level, "diagnosis": summary})
    )


def top_failure_groups(
    failure_totals: DataFrame, failure_types: DataFrame, failure_groups: DataFrame
) -> DataFrame:
    """Return the failure group name with the most defects per station, ignoring defects with no matching group."""
    defects = aggregate_outcome_counts(
        failure_totals, ["station_id", "failed_id"], MatchMode.EXACT
    ).filter(f"{DEFECT_COUNT_SQL} > 0")
    types = failure_types.selectExpr("failure_type_id AS failed_id", "failure_group_id")
    groups = failure_groups.selectExpr("id AS failure_group_id", "failure_group_name")
    matched_defects = defects.join(types, "failed_id").join(groups, "failure_group_id")
    return _get_top_per_station(
        matched_defects, "failure_group_name", F.expr(DEFECT_COUNT_SQL)
    ).select(
        "station_id",
        F.expr("name AS top_failure_group"),
        F.expr("amount AS top_failure_count"),
        percent("amount", "total").alias("top_failure_pct"),
    )


def top_time_losses(
    label_totals: DataFrame, productive_labels: Collection[str] = PRODUCTIVE_LABELS
) -> DataFrame:
    """Return the non-productive label with the longest total duration per station."""
    losses = label_totals.filter(~F.col("condition_type").isin(*productive_labels))
    return _get_top_per_station(losses, "condition_type", F.col("duration_us")).select(
        "station_id",
        F.expr("name AS top_loss_type"),
        hours("amount").alias("top_loss_hours"),
        percent("amount", "total").alias("top_loss_pct"),
    )


def regrade_criticality(
    diagnosis: DataFrame,
    thresholds: Mapping[str, tuple[float, float]] = REGRADE_THRESHOLDS,
) -> DataFrame:
    """Recompute criticality from both mean OEE and top loss percentage. Stations with null metrics are Low."""
    rules = (
        (
            F.expr(f"mean_oee < {oee_threshold} OR top_loss_pct >= {loss_threshold}"),
            level,
        )
        for level, (oee_threshold, loss_threshold) in thresholds.items()
    )
    return diagnosis.withColumn("criticality_level", first_match(rules, "Low"))


def recommend_actions(
    diagnosis: DataFrame, rules: Sequence[ActionRule] = ACTION_RULES
) -> DataFrame:
    """Add ``action_rule`` and ``recommended_action`` from the first matching rule."""
    rules_by_id = dict(enumerate(rules, start=1))
    matched_rule_id = first_match(
        (F.expr(rule.condition), rule_id) for rule_id, rule in rules_by_id.items()
    )
    actions = {rule_id: rule.worded() for rule_id, rule in rules_by_id.items()}
    return diagnosis.withColumn("action_rule", matched_rule_id).withColumn(
        "recommended_action", map_values("action_rule", actions)
    )


def rank_by_priority(recommendations: DataFrame) -> DataFrame:
    """Rank stations by severity, most critical first, then by top loss percentage descending, nulls first."""
    action_plan = recommendations.select(
        "station_id",
        "station_name",
        "criticality_level",
        *_TOP_CAUSE_COLUMNS,
        "action_rule",
        "recommended_action",
    )
    return with_row_number(action_plan, _priority_order(), "triage_rank")


def criticality_counts(diagnosis: DataFrame) -> DataFrame:
    """Count stations per criticality level, most critical first. Levels with no stations are omitted."""
    return (
        diagnosis.groupBy("criticality_level")
        .agg(F.count("*").alias("nb_stations"))
        .orderBy(_severity_rank())
    )


def diagnostic_snapshot(recommendations: DataFrame) -> DataFrame:
    """Return exactly one row with the highest-priority station and the station count per criticality level."""
    station_summary = F.expr(
        """struct(station_name AS critical_station, top_loss_type AS main_loss, top_loss_pct AS main_loss_pct,
                  top_failure_group AS main_failure_group, top_failure_pct AS main_failure_pct,
                  criticality_level AS criticality, action_rule, recommended_action)"""
    )
    count_exprs = {
        f"nb_{level.lower()}": f"count_if(criticality_level = '{level}')"
        for level in CRITICALITY_LEVELS
    }
    return recommendations.agg(
        F.min_by(station_summary, F.struct(*_priority_order())).alias("worst"),
        *(F.expr(f"{count_sql} AS {name}") for name, count_sql in count_exprs.items()),
    ).select("worst.*", *count_exprs)


def reliability_diagnostic(
    reliability: DataFrame,
    mixed_losses: DataFrame,
    mtbf_thresholds: Mapping[str, float] = MTBF_THRESHOLDS,
) -> DataFrame:
    """Return each station's MTBF, top loss across all days and MTBF-based criticality (Low if it never failed)."""
    top_losses = _get_top_per_station(
        mixed_losses, "loss_type", to_hundredths("loss_hours")
    ).select(
        "station_id",
        F.expr("name AS top_loss_type"),
        percent("amount", "total").alias("top_loss_pct"),
        F.expr("1 AS pareto_rank"),
    )
    level = first_match(
        (
            (F.col("mtbf_hours") < threshold, name)
            for name, threshold in mtbf_thresholds.items()
        ),
        "Low",
    )
    loss_sql = f"top_loss_type || {_share('top_loss_pct')}"
    summary = _concat_sentences(
        (
            f"'Runs ' || {_format_decimal_sql('mtbf_hours')} || ' hours between failures.'",
            "Has never failed.",
        ),
        (f"'Its largest loss is ' || {loss_sql} || '.'", "No losses were recorded."),
    )
    stations = reliability.select("station_id", "mtbf_hours").join(
        top_losses, "station_id", "left"
    )
    return stations.withColumns({"criticality_level": level, "diagnosis": summary})


def _get_top_per_station(rows: DataFrame, name: str, amount: Column) -> DataFrame:
    """Return each station's total and its top ``name`` by summed ``amount``, breaking ties by ascending name."""
    sums = rows.groupBy("station_id", F.expr(f"{name} AS name")).agg(
        F.sum(amount).alias("summed")
    )
    return sums.groupBy("station_id").agg(
        F.expr("min_by(name, struct(-summed, name)) AS name"),
        F.expr("max(summed) AS amount"),
        F.expr("sum(summed) AS total"),
    )


def _severity_rank() -> Column:
    return F.find_in_set("criticality_level", F.lit(",".join(CRITICALITY_LEVELS)))


def _priority_order() -> list[Column]:
    return [_severity_rank(), F.negative("top_loss_pct"), F.col("station_id")]


def _concat_sentences(*sentences: tuple[str, str]) -> Column:
    """Concatenate sentences given as (SQL expression, fallback text), using the fallback if the expression is null."""
    return F.concat_ws(
        " ",
        *(
            F.expr(f"coalesce({sentence_sql}, '{fallback}')")
            for sentence_sql, fallback in sentences
        ),
    )


def _format_decimal_sql(column: str) -> str:
    return f"string(try_cast({column} AS DECIMAL(38, 2)))"


def _share(column: str) -> str:
    return f"coalesce(' (' || {_format_decimal_sql(column)} || '%)', '')"
