"""Config-driven bronze, silver and gold layers for retail-banking data on Apache Spark."""

from tallyhouse.config import Config, ConfigError, SourceSpec, load_config
from tallyhouse.jobs.run import run
from tallyhouse.operators.checks import QualityError
from tallyhouse.session import build_session
from tallyhouse.storage.warehouse import MissingTableError, Warehouse

__all__ = [
    "Config",
    "ConfigError",
    "MissingTableError",
    "QualityError",
    "SourceSpec",
    "Warehouse",
    "build_session",
    "load_config",
    "run",
]
