"""Tombstones that prevent deleted rows from being re-ingested when the source resends them."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.sources.sinks import insert_if_absent
from plantkpi.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TombstoneTable:
    """A tombstone table called ``name``, with one row per ``key`` deleted from the warehouse ``tables``.

    A tombstone and its delete are published atomically in the same release, so readers and later runs never see
    one without the other. Any job that loads those tables must filter its rows through ``survivors``.
    """

    name: str
    key: str
    tables: Sequence[str]

    def delete(self, warehouse: Warehouse, deletes_df: DataFrame) -> None:
        """Delete the keys in ``deletes_df``, whose other columns record the reason. Existing tombstones are kept."""
        insert_if_absent(warehouse, self.name, deletes_df, [self.key])
        for table in (table for table in self.tables if table in warehouse):
            warehouse.replace(table, self.survivors(warehouse, warehouse.read(table)))

    def survivors(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key has no tombstone."""
        if self.name not in warehouse:
            return df
        return df.join(warehouse.read(self.name), self.key, "left_anti").select(
            df.columns
        )

    def lift(self, warehouse: Warehouse, keys: Collection[int]) -> None:
        """Remove the tombstones for ``keys`` so that the next load restores their rows."""
        if self.name in warehouse:
            warehouse.replace(
                self.name,
                warehouse.read(self.name).filter(~F.col(self.key).isin(*keys)),
            )
