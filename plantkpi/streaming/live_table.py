"""Tables partitioned into bounded-size shards, so that a batch reads and rewrites only the affected shards."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.sources.scratch import materialize
from plantkpi.sources.warehouse import DAY_COLUMN, SHARD_COLUMN, Warehouse

# These determine which shard a row belongs to, so they must not change for an existing output directory.
IDS_PER_SHARD = 1 << 20
STATIONS_PER_SHARD = 1 << 10


@dataclass(frozen=True)
class LiveTable:
    """A streaming output table, partitioned by day if ``by_day``, then by ``shard``, a SQL expression over the key."""

    name: str
    shard: str
    by_day: bool = True

    def matches(
        self, warehouse: Warehouse, keys_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Return the stored rows whose key appears in ``keys_df``."""
        existing_df = self.near(warehouse, keys_df)
        return existing_df.join(keys_df, list(key), "left_semi").select(
            existing_df.columns
        )

    def near(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Read the shards that the rows of ``df`` map to."""
        return warehouse.read(self.name, self._partitions(df))

    def append(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Append rows, creating the table if needed."""
        warehouse.append(self.name, self._sharded(df), self.by_day)

    def revise(
        self,
        warehouse: Warehouse,
        deletes_df: DataFrame,
        key: Sequence[str],
        inserts_df: DataFrame,
    ) -> None:
        """Delete rows whose key is in ``deletes_df`` and insert ``inserts_df``, which must map to the same shards."""
        if partitions := self._partitions(deletes_df):
            existing_df = warehouse.read(self.name, partitions)
            merged_df = (
                existing_df.join(deletes_df, list(key), "left_anti")
                .unionByName(inserts_df)
                .select(existing_df.columns)
            )
            warehouse.replace_partitions(
                self.name, self._sharded(merged_df), partitions, self.by_day
            )

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SHARD_COLUMN, F.expr(self.shard).cast("string"))

    def _partitions(self, df: DataFrame) -> list[str]:
        partition_rows = (
            self._sharded(df)
            .select([DAY_COLUMN] * self.by_day + [SHARD_COLUMN])
            .distinct()
            .collect()
        )
        return [
            "/".join(f"{column}={value}" for column, value in row.asDict().items())
            for row in partition_rows
        ]


@dataclass(frozen=True)
class StationSeries:
    """A per-station time series table whose rows depend on adjacent periods with data, regardless of gaps.

    ``period`` is a SQL expression for a row's period number since the epoch. Each row depends on the station's
    previous ``looks_back`` and next ``looks_ahead`` periods. An index table lists the periods, one row per station.
    """

    name: str
    key: Sequence[str]
    period: str
    periods_per_day: int = 1
    looks_back: int = 0
    looks_ahead: int = 0

    def absorb(
        self,
        warehouse: Warehouse,
        batch_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``batch_df``. ``transform`` builds output rows from the batch plus stored rows in the batch's schema."""
        station_shard = f"station_id div {STATIONS_PER_SHARD}"
        shard_template = (
            f"concat_ws('_', {station_shard}, pmod({{}}, {self.periods_per_day}))"
        )
        table, table_by_period = (
            LiveTable(self.name, shard_template.format(period))
            for period in (self.period, "period")
        )
        index = LiveTable(f"{self.name}_periods", station_shard, by_day=False)

        batch_df = materialize(batch_df)
        periods_df = batch_df.groupBy("station_id").agg(
            F.expr(f"sort_array(collect_set({self.period})) AS touched")
        )
        if self.name not in warehouse:
            table.append(warehouse, transform(batch_df))
            index.append(warehouse, periods_df.withColumnRenamed("touched", "periods"))
            return

        periods_df = periods_df.join(
            index.near(warehouse, batch_df), "station_id", "left"
        )
        all_periods = F.expr(
            "sort_array(array_union(touched, coalesce(periods, touched)))"
        )
        periods_df = materialize(periods_df.withColumn("periods", all_periods))
        span = self.looks_back + self.looks_ahead
        required_df = self._around(periods_df, span, span)
        affected_df = self._around(periods_df, self.looks_ahead, self.looks_back)

        existing_df = self._within(
            table_by_period.near(warehouse, required_df), required_df
        )
        recomputed_df = transform(
            existing_df.select(batch_df.columns).unionByName(batch_df)
        )
        changes_df = materialize(
            self._within(recomputed_df, affected_df)
            .select(existing_df.columns)
            .subtract(existing_df)
        )
        table.revise(warehouse, changes_df, self.key, changes_df)
        index.revise(warehouse, periods_df, ["station_id"], periods_df.drop("touched"))

    def _around(
        self, periods_df: DataFrame, preceding: int, following: int
    ) -> DataFrame:
        """Return each station's updated periods, plus ``preceding`` periods before and ``following`` after each."""
        positions_df = periods_df.selectExpr(
            "*",
            "explode(transform(touched, own -> array_position(periods, own))) AS place",
        )
        start_expr = f"greatest(place - {preceding}, 1)"
        period_expr = f"explode(slice(periods, int({start_expr}), int(place + {following + 1} - {start_expr}))) AS period"
        day = F.date_from_unix_date(F.floor(F.col("period") / self.periods_per_day))
        return positions_df.selectExpr("station_id", period_expr).withColumn(
            DAY_COLUMN, day
        )

    def _within(self, df: DataFrame, periods_df: DataFrame) -> DataFrame:
        with_period_df = df.withColumn("period", F.expr(self.period))
        return with_period_df.join(
            periods_df, ["station_id", "period"], "left_semi"
        ).select(df.columns)
