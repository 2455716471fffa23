"""Typed, validated configuration, read from TOML or JSON."""

from __future__ import annotations

import hashlib
import json
import re
import tomllib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

BANK_CONFIG = files("tallyhouse") / "config" / "bank.toml"

FORMATS = ("csv", "parquet", "jdbc")
LOAD_TYPES = ("full", "incremental")
LAYERS = ("bronze", "silver", "gold")


class ConfigError(ValueError):
    """Raised when the configuration is invalid or a requested entry is missing."""


@dataclass(frozen=True)
class JdbcSpec:
    """A JDBC source table. Connection details are ``scope/key`` secret references, never inlined.

    If a numeric, date or timestamp ``partition_column`` is set, the table is read in parallel
    over ``partitions`` connections.
    """

    table: str
    url_secret: str
    user_secret: str
    password_secret: str
    partition_column: str | None = None
    partitions: int = 8

    def __post_init__(self) -> None:
        for setting in ("url_secret", "user_secret", "password_secret"):
            if not re.fullmatch(r"[\w.-]+/[\w./-]+", getattr(self, setting)):
                raise ConfigError(
                    f"{setting} of {self.table} must name a secret as 'scope/key'"
                )


@dataclass(frozen=True)
class SourceSpec:
    """Ingestion settings, cleaning rules and primary key for one source.

    Attributes:
        name: Name of the source's bronze and silver tables.
        source_system: Lineage label added to every row.
        format: ``csv``, ``parquet`` or ``jdbc``.
        load_type: ``full`` loads overwrite bronze; ``incremental`` loads append to it.
        primary_key: Columns that uniquely identify a row in silver.
        path: File, glob pattern or directory relative to the landing zone.
        jdbc: Table to read when the format is ``jdbc``.
        enabled: If false, every stage skips the source.
        options: Additional Spark reader options.
        mixed_headers: Whether CSV files in the same delivery may have different columns.
        columns: Mapping of column name to SQL type, in output order.
        keep_undeclared: Whether columns not listed in ``columns`` pass through to silver.
        required: Columns that must have a value; rows missing one are quarantined.
        trim: Columns to strip of leading and trailing spaces.
        lowercase: Columns to convert to lowercase.
        uppercase: Columns to convert to uppercase.
        watermark_column: Event-time column that breaks ties between versions in the same load.
        lookback_days: If set, skip rows this many days older than silver's high watermark.
    """

    name: str
    source_system: str
    format: str
    load_type: str
    primary_key: Sequence[str]
    path: str | None = None
    jdbc: JdbcSpec | None = None
    enabled: bool = True
    options: Mapping[str, Any] = field(default_factory=dict)
    mixed_headers: bool = False
    columns: Mapping[str, str] = field(default_factory=dict)
    keep_undeclared: bool = True
    required: Sequence[str] = ()
    trim: Sequence[str] = ()
    lowercase: Sequence[str] = ()
    uppercase: Sequence[str] = ()
    watermark_column: str | None = None
    lookback_days: int | None = None

    def __post_init__(self) -> None:
        self._demand(
            re.fullmatch(r"[A-Za-z]\w*", self.name), "the name must be an identifier"
        )
        self._demand(
            self.format in FORMATS, f"format {self.format!r} is not one of {FORMATS}"
        )
        self._demand(
            self.load_type in LOAD_TYPES,
            f"load_type {self.load_type!r} is not one of {LOAD_TYPES}",
        )
        location_field = "jdbc" if self.format == "jdbc" else "path"
        self._demand(
            getattr(self, location_field),
            f"format {self.format!r} needs {location_field!r}",
        )
        self._demand(self.primary_key, "primary_key is empty")
        for rule in ("primary_key", "required", "trim", "lowercase", "uppercase"):
            self._demand(
                not isinstance(getattr(self, rule), str), f"{rule} must be a list"
            )
        self._demand(
            self.lookback_days is None or (self.incremental and self.watermark_column),
            "lookback_days needs an incremental load and a watermark_column",
        )

    def _demand(self, condition: object, message: str) -> None:
        if not condition:
            raise ConfigError(f"source {self.name!r}: {message}")

    @classmethod
    def from_dict(cls, entry: Mapping[str, Any]) -> SourceSpec:
        """Build a source spec from a config entry, rejecting unknown settings."""
        try:
            jdbc = JdbcSpec(**entry["jdbc"]) if "jdbc" in entry else None
            return cls(**{**entry, "jdbc": jdbc})
        except TypeError as error:
            raise ConfigError(f"source {entry.get('name')!r}: {error}") from None

    @property
    def incremental(self) -> bool:
        return self.load_type == "incremental"

    @property
    def history_table(self) -> str:
        """Name of the bronze table holding every load, including superseded full loads."""
        return self.name if self.incremental else f"{self.name}_history"

    @property
    def files_table(self) -> str:
        """Name of the bronze table that tracks files ingested from dated deliveries."""
        return f"{self.name}_loaded_files"

    @property
    def quarantine_table(self) -> str:
        """Name of the silver table holding invalid rows."""
        return f"{self.name}_quarantine"

    @property
    def required_columns(self) -> list[str]:
        """The required columns plus the primary key, since a null key can never be matched."""
        return list(dict.fromkeys([*self.required, *self.primary_key]))

    @property
    def rules_fingerprint(self) -> str:
        """Hash of the settings that determine how bronze rows become silver or quarantine rows."""
        schema_rules = self.columns.items(), self.primary_key, self.required_columns
        text_rules = map(sorted, (self.trim, self.lowercase, self.uppercase))
        rules = [
            *map(list, schema_rules),
            *text_rules,
            self.keep_undeclared,
            self.watermark_column,
        ]
        return hashlib.sha256(json.dumps(rules).encode()).hexdigest()

    @property
    def ruled_columns(self) -> list[str]:
        """All columns referenced by a rule."""
        time_cols = [self.watermark_column] if self.watermark_column else []
        return [
            *self.required_columns,
            *self.trim,
            *self.lowercase,
            *self.uppercase,
            *time_cols,
        ]


@dataclass(frozen=True)
class Config:
    """Pipeline configuration: landing zone, warehouse location and sources.

    Attributes:
        sources: All sources, including disabled ones.
        landing_path: Landing zone. Defaults to a ``landing`` directory alongside the layers.
        warehouse_path: Table storage root. Defaults to the session's ``spark.sql.warehouse.dir``.
        catalog: Optional subdirectory of ``warehouse_path`` that contains the layers.
        schemas: Overrides for each layer's directory and SQL schema name.
        views: Whether each commit refreshes its tables' catalog views, e.g. ``gold.customer_360``.
        checks: Custom data quality checks by name. Each is a query that counts violations and
            references tables as ``{layer.name}``.
    """

    sources: Sequence[SourceSpec]
    landing_path: str | None = None
    warehouse_path: str | None = None
    catalog: str | None = None
    schemas: Mapping[str, str] = field(default_factory=dict)
    views: bool = True
    checks: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        table_counts = Counter(
            table
            for spec in self.sources
            for table in {
                spec.name,
                spec.history_table,
                spec.files_table,
                spec.quarantine_table,
            }
        )
        if duplicates := [table for table, count in table_counts.items() if count > 1]:
            raise ConfigError(
                f"several sources would write to the tables {sorted(duplicates)}"
            )
        if unknown_layers := set(self.schemas) - set(LAYERS):
            raise ConfigError(f"schemas names unknown layers: {sorted(unknown_layers)}")

    @property
    def enabled_sources(self) -> list[SourceSpec]:
        return [spec for spec in self.sources if spec.enabled]

    @property
    def full_sources(self) -> list[SourceSpec]:
        """The enabled sources that deliver a full snapshot on every load."""
        return [spec for spec in self.enabled_sources if not spec.incremental]

    def schema_of(self, layer: str) -> str:
        """Return the directory and SQL schema name for a layer."""
        if layer not in LAYERS:
            raise ConfigError(f"layer {layer!r} is not one of {LAYERS}")
        return self.schemas.get(layer, layer)

    def source(self, name: str) -> SourceSpec:
        """Look up a source by name, even if it is disabled."""
        for spec in self.sources:
            if spec.name == name:
                return spec
        raise ConfigError(f"no source is named {name!r}")

    def only(self, *names: str) -> Config:
        """Return a copy of this config with only the named sources, all enabled."""
        return replace(
            self, sources=[replace(self.source(name), enabled=True) for name in names]
        )


def load_config(file: str | Traversable = BANK_CONFIG, **overrides: str) -> Config:
    """Read a ``.toml`` or ``.json`` configuration; ``overrides`` replace its top-level settings."""
    file = Path(file) if isinstance(file, str) else file
    parse = json.loads if file.name.endswith(".json") else tomllib.loads
    settings = {**parse(file.read_text(encoding="utf-8")), **overrides}
    sources = [SourceSpec.from_dict(entry) for entry in settings.pop("sources", [])]
    try:
        return Config(sources=sources, **settings)
    except TypeError as error:
        raise ConfigError(f"{file.name}: {error}") from None
