"""Tests for loading and validating configuration."""

from __future__ import annotations

import json

import pytest

from tallyhouse import Config, SourceSpec, load_config
from tests.support import write_file

SOURCE_ENTRY = {
    "name": "cards",
    "source_system": "issuer",
    "format": "csv",
    "path": "cards.csv",
    "load_type": "full",
    "primary_key": ["card_id"],
}
# Dummy password, used only for testing.
INLINE_PASSWORD = {
    "url_secret": "db/url",
    "user_secret": "db/user",
    "password_secret": "hunter2",
}


def test_default_config_has_five_enabled_sources():
    names = [spec.name for spec in load_config().enabled_sources]
    assert names == ["customers", "accounts", "transactions", "loans", "credit_bureau"]


def test_loads_json_config_and_applies_overrides(tmp_path):
    settings = {
        "landing_path": "/in",
        "schemas": {"gold": "marts"},
        "sources": [SOURCE_ENTRY],
    }
    config = load_config(
        write_file(tmp_path / "c.json", json.dumps(settings)), landing_path="/new"
    )
    assert config.landing_path == "/new"
    assert (config.schema_of("gold"), config.schema_of("silver")) == ("marts", "silver")
    assert config.source("cards").required_columns == ["card_id"]


def test_selecting_disabled_source_enables_it():
    assert [spec.name for spec in load_config().only("branches").enabled_sources] == [
        "branches"
    ]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"format": "xml"}, "format 'xml'"),
        ({"load_type": "incremnetal"}, "load_type"),
        ({"name": "../cards"}, "identifier"),
        ({"path": None}, "needs 'path'"),
        ({"format": "jdbc"}, "needs 'jdbc'"),
        ({"primary_key": []}, "primary_key is empty"),
        ({"trim": "card_id"}, "must be a list"),
        ({"lookback_days": 3}, "lookback_days needs"),
        ({"requird": ["card_id"]}, "requird"),
        ({"jdbc": {"table": "cards", **INLINE_PASSWORD}}, "scope/key"),
    ],
)
def test_rejects_invalid_source_spec(change, complaint):
    with pytest.raises(ValueError, match=complaint) as exc_info:
        SourceSpec.from_dict(SOURCE_ENTRY | change)
    assert "hunter2" not in str(exc_info.value)


@pytest.mark.parametrize("other", ["cards", "cards_history", "cards_quarantine"])
def test_rejects_sources_with_conflicting_table_names(other):
    with pytest.raises(ValueError, match="several sources"):
        Config(
            [
                SourceSpec.from_dict(SOURCE_ENTRY),
                SourceSpec.from_dict(SOURCE_ENTRY | {"name": other}),
            ]
        )
