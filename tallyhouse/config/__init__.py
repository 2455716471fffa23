"""Declarative source configuration. Adding a source requires a config entry but no code."""

from tallyhouse.config.specs import (
    BANK_CONFIG,
    LAYERS,
    Config,
    ConfigError,
    JdbcSpec,
    SourceSpec,
    load_config,
)

__all__ = [
    "BANK_CONFIG",
    "LAYERS",
    "Config",
    "ConfigError",
    "JdbcSpec",
    "SourceSpec",
    "load_config",
]
