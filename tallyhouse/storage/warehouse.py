"""Access to stored tables by layer and name."""

from __future__ import annotations

from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import LAYERS, Config
from tallyhouse.session import configure_session
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.tables import Table, TableGroup
from tallyhouse.storage.views import renew_views


class MissingTableError(LookupError):
    """Raised when a table is read before the job that writes it has run."""


class LayerReader(Protocol):
    """Interface for reading tables from the bronze, silver or gold layer."""

    spark: SparkSession

    def read(self, layer: str, name: str) -> DataFrame: ...


class Warehouse:
    """The landing zone and the bronze, silver and gold layers defined by a configuration."""

    def __init__(self, spark: SparkSession, config: Config) -> None:
        self.spark = configure_session(spark)
        self.config = config
        root = Folder(
            spark, config.warehouse_path or spark.conf.get("spark.sql.warehouse.dir")
        )
        self.root = root / config.catalog if config.catalog else root
        self.landing = Folder(
            spark, config.landing_path or (self.root / "landing").path
        )

    def create(self) -> None:
        """Create the landing and layer folders if they do not exist."""
        for folder in (self.landing, *map(self._layer, LAYERS)):
            folder.create()

    def group(self, layer: str, name: str, version: int | None = None) -> TableGroup:
        """Open the table group ``name`` in the given layer."""
        on_commit = (
            partial(renew_views, self.config.schema_of(layer))
            if self.config.views
            else None
        )
        return TableGroup(self._layer(layer) / name, version, on_commit)

    def groups(self, layer: str) -> dict[str, TableGroup]:
        """Open every table group in a layer, keyed by name."""
        return {name: self.group(layer, name) for name in self._layer(layer).names()}

    def tables(self, layer: str) -> dict[str, Table]:
        """Return the current version of every table in a layer, keyed by name."""
        groups = self.groups(layer).values()
        return {name: table for group in groups for name, table in group.tables.items()}

    def exists(self, layer: str, name: str) -> bool:
        return name in self.tables(layer)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the returned DataFrame."""
        table = self.group(layer, name).tables.get(name) or self.tables(layer).get(name)
        if table is None:
            raise MissingTableError(
                f"there is no table {layer}.{name} in {self.root.path}"
            )
        return table.read()

    def replace(self, layer: str, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a standalone table and read it back from storage."""
        group = self.group(layer, name)
        group.commit({name: group.write(rows)})
        return group.tables[name].read()

    def _layer(self, layer: str) -> Folder:
        return self.root / self.config.schema_of(layer)
