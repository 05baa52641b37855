"""Skew-resistant joins between fact tables and master data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 16


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark sizes ``rows`` within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, how: str, spread_by: str = "id"
) -> DataFrame:
    """Run an inner, left or left semi join on ``key`` without sending all of a hot key's facts to one task.

    A small lookup is broadcast, and a small fact table is joined directly. Otherwise the lookup is replicated
    once per salt bucket. Each fact is salted with the hash of ``spread_by`` plus its partition id, which also
    distributes duplicate rows and is stable across task retries. Downstream steps cannot reuse that
    partitioning, so adaptive query execution remains free to split a hot key further.
    """
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    if can_broadcast(facts):
        return facts.join(lookup, key, how)
    salted = facts.withColumn(
        "_salt",
        F.expr(
            f"pmod(bigint(hash({spread_by})) + spark_partition_id(), {NUM_SALT_BUCKETS})"
        ),
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {NUM_SALT_BUCKETS - 1}L))")
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def filter_by_foreign_key(
    facts: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return the facts whose ``foreign_key`` matches an ``id`` in ``parents``."""
    return join_lookup(
        facts, parents.selectExpr(f"id AS {foreign_key}"), foreign_key, "left_semi"
    )


def with_station_name(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``station_name`` to aggregated rows, defaulting to ``Station <id>`` for unknown stations."""
    joined = df.join(
        stations.selectExpr("id AS station_id", "name AS station_name"),
        "station_id",
        "left",
    )
    return joined.withColumn(
        "station_name", F.expr("coalesce(station_name, 'Station ' || station_id)")
    )


def salt(df: DataFrame, *spread_by: str) -> Column:
    """Return a salt that distributes a key's rows over all shuffle partitions and is stable across task retries."""
    return F.pmod(
        F.xxhash64(*spread_by),
        F.lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str], how: str
) -> DataFrame:
    """Run a salted inner or left join, replicating each lookup row only for the salt values its key uses."""
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    salted = df.withColumn("_salt", salt(df, *spread_by))
    replicated_lookup = lookup.join(salted.select(key, "_salt").distinct(), key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
