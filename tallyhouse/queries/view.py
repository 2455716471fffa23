"""Data access for reports: the medallion layers and raw deliveries, stored or derived."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.columns import INGEST_TS
from tallyhouse.config import Config, SourceSpec, load_config
from tallyhouse.frames import union_with_label
from tallyhouse.jobs.bronze import filter_retained_loads
from tallyhouse.operators import versions
from tallyhouse.operators.cleaning import (
    clean_and_validate,
    conform_to_schema,
    align_columns,
)
from tallyhouse.operators.joins import estimate_salt_counts
from tallyhouse.plans import marts
from tallyhouse.session import parallel_map, configure_session
from tallyhouse.sources.archive import get_archive_session, read_archived_rows
from tallyhouse.sources.landing import DELIVERED_AT
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse

# Where a report reads its tables from: a warehouse or the path of a delivery archive.
DataLocation = Warehouse | str


class View(ABC):
    """Read access to one bank's tables by layer and source name."""

    def __init__(self, spark: SparkSession, config: Config) -> None:
        self.spark = configure_session(spark)
        self.config = config

    @abstractmethod
    def raw(self, name: str) -> DataFrame:
        """Return the raw rows of all deliveries with their load times."""

    @abstractmethod
    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table from the bronze, silver or gold layer."""

    def bronze(self, name: str) -> DataFrame:
        return self.read("bronze", name)

    def silver(self, name: str) -> DataFrame:
        return self.read("silver", name)

    def gold(self, name: str) -> DataFrame:
        return self.read("gold", name)

    def typed(self, name: str) -> DataFrame:
        """Return the rows of all deliveries, cleaned and cast, including invalid rows."""
        return conform_to_schema(self.raw(name), self.config.source(name))

    def accepted(self, name: str) -> DataFrame:
        """Return all valid rows, cleaned and cast, including superseded versions."""
        return clean_and_validate(self.raw(name), self.config.source(name))

    def per_load(self, name: str) -> DataFrame:
        """Return valid rows, deduplicated by key within each delivery."""
        return versions.deduplicate_per_load(self.typed(name), self.config.source(name))

    def salts(self, name: str, join_key: str) -> Column:
        """Estimate the salt count for each ``join_key`` value when joining the silver table."""
        return estimate_salt_counts(self.silver(name), [join_key])

    def reusable(self, df: DataFrame) -> DataFrame:
        """Return a table projection in a form that is cheap to read repeatedly."""
        return df

    def per_source(
        self,
        build_report: Callable[[SourceSpec], DataFrame],
        specs: Sequence[SourceSpec] | None = None,
    ) -> DataFrame:
        """One report over several sources, by default all enabled, told apart by ``source``."""
        specs = self.config.enabled_sources if specs is None else specs
        reports = parallel_map(self.spark, build_report, specs)
        return union_with_label(
            "source", {spec.name: df for spec, df in zip(specs, reports, strict=True)}
        )


class StoredView(View):
    """A view of the tables that the jobs have written to a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.config)
        self._warehouse = warehouse

    def raw(self, name: str) -> DataFrame:
        spec = self.config.source(name)
        return align_columns(self.bronze(spec.history_table), spec)

    def read(self, layer: str, name: str) -> DataFrame:
        return self._warehouse.read(layer, name)


class ArchiveView(View):
    """A view that derives tables from a delivery archive without persisting them.

    The tables are lazy, so Spark reads only the sources that a report's columns depend on.
    The shuffle partition count scales with the archive size, so larger archives use more tasks.
    """

    def __init__(
        self, spark: SparkSession, archive: str, config: Config | None = None
    ) -> None:
        config = config or load_config()
        super().__init__(get_archive_session(spark, archive, config.sources), config)
        self._archive = archive
        self._tables: dict[tuple[str, str], DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        archived_df = read_archived_rows(
            self.spark, self._archive, self.config.source(name)
        )
        return archived_df.withColumnRenamed(DELIVERED_AT, INGEST_TS)

    def read(self, layer: str, name: str) -> DataFrame:
        if (layer, name) not in self._tables:
            self._tables[layer, name] = self._derive(layer, name)
        return self._tables[layer, name]

    def _derive(self, layer: str, name: str) -> DataFrame:
        if layer == "bronze":
            return filter_retained_loads(self.raw(name), self.config.source(name))
        if layer == "silver":
            return versions.get_current_versions(
                self.typed(name), self.config.source(name)
            )
        return marts.build_mart(self, name)

    def salts(self, name: str, join_key: str) -> Column:
        """Estimate salt counts from the raw column to avoid computing silver twice."""
        return estimate_salt_counts(self.raw(name), [join_key])

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to scratch storage to avoid recomputing it on every read."""
        return materialize(df)


def get_view(spark: SparkSession, location: DataLocation) -> View:
    """Return the view for a warehouse or an archive path."""
    return (
        StoredView(location)
        if isinstance(location, Warehouse)
        else ArchiveView(spark, location)
    )
