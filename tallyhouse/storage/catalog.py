"""SQL access to warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.config import LAYERS
from tallyhouse.storage.views import renew_views
from tallyhouse.storage.warehouse import LayerReader, Warehouse


def register_views(warehouse: Warehouse) -> list[str]:
    """Register a view such as ``gold.customer_360`` for each stored table and return the names.

    Commits keep the views up to date, so this is needed only if the catalog has missed commits.
    """
    view_names = []
    for layer in LAYERS:
        schema, tables = warehouse.config.schema_of(layer), warehouse.tables(layer)
        renew_views(schema, tables)
        view_names += [f"{schema}.{name}" for name in tables]
    return view_names


class _LayerNamespace:
    """Exposes a layer's tables as attributes, which is how ``SparkSession.sql`` resolves them."""

    def __init__(self, reader: LayerReader, layer: str) -> None:
        self._layers, self._layer = reader, layer

    def __getattr__(self, name: str) -> DataFrame:
        return self._layers.read(self._layer, name)


def run_sql(reader: LayerReader, query: str) -> DataFrame:
    """Run a query that references tables as ``{layer.name}``, without registering views.

    The query can therefore also read unpublished tables. Escape literal braces by doubling them.
    """
    return reader.spark.sql(
        query, **{layer: _LayerNamespace(reader, layer) for layer in LAYERS}
    )
