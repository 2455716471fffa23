"""Tests for reading CSV files, the landing area and JDBC sources. All data is synthetic."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tallyhouse import Warehouse, load_config, run
from tallyhouse.frames import create_small_df
from tallyhouse.sources import landing
from tallyhouse.sources.task_files import to_arrow_uri
from tallyhouse.storage.folders import Folder
from tests.archives import FEB, MAR
from tests.support import assert_same_rows, collect_rows, write_file

NOW = datetime(2030, 1, 1, tzinfo=UTC)
LOANS_SPEC = load_config().source("loans")
JDBC_SPEC = load_config().source("branches")
BRANCH_ROWS = [(1, " a ", FEB, None), (50, "", MAR, None), (None, "b", None, None)]


def test_deliveries_are_listed_oldest_first_and_undated_files_use_current_time(
    spark, tmp_path
):
    folders = ["delivered_at=20260301T020000", "delivered_at=20260201T040000+0200", "."]
    for i, folder in enumerate(folders):
        write_file(tmp_path / "loans" / folder / "part[1].csv", f"n\n{i}")
    write_file(tmp_path / "loans" / ".still_copying" / "part.csv", "n\n9")
    actual = [
        (
            delivery.loaded_at,
            collect_rows(landing.read_files(spark, LOANS_SPEC, delivery.paths), "n"),
        )
        for delivery in landing.list_landed_deliveries(
            Folder(spark, str(tmp_path)), LOANS_SPEC, NOW
        )
    ]
    feb_utc = FEB.replace(tzinfo=UTC)
    mar_utc = MAR.replace(tzinfo=UTC)
    assert actual == [(feb_utc, [("1",)]), (mar_utc, [("0",)]), (NOW, [("2",)])]


def test_landed_rows_round_trip_unchanged(spark, tmp_path):
    values = [
        None,
        " ",
        ' "quoted", ',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#",
        "Ørjan",
    ]
    rows = [(a, b, FEB) for a in values for b in values]
    input_df = create_small_df(
        spark, rows, "a string, b string, delivered_at timestamp"
    )
    landing_dir = Folder(spark, str(tmp_path))
    spec = replace(LOANS_SPEC, options={"multiLine": True})
    landing.land_rows(input_df, landing_dir / spec.path)
    (delivery,) = landing.list_landed_deliveries(landing_dir, spec, NOW)
    raw_df = landing.read_files(spark, spec, delivery.paths)
    result_df = landing.with_lineage_columns(raw_df, spec, delivery.loaded_at)
    assert_same_rows(collect_rows(result_df, "a", "b", "_ingest_ts"), rows)


def test_land_files_preserves_file_names_and_bytes(spark, tmp_path):
    files = [("1.csv", "a\r\nø", FEB), ("2.csv", "", MAR)]
    files_df = create_small_df(
        spark, files, "name string, content string, delivered_at timestamp"
    )
    landing.land_files(files_df, Folder(spark, str(tmp_path / "with space")))
    actual = [
        (path.name, path.read_bytes().decode(), landing.parse_delivery_time(str(path)))
        for path in tmp_path.rglob("*")
        if path.is_file()
    ]
    assert sorted(actual) == [
        (name, content, ts.replace(tzinfo=UTC)) for name, content, ts in files
    ]


def test_to_arrow_uri_converts_hadoop_scheme():
    assert to_arrow_uri("s3a://bucket/s3a:") == "s3://bucket/s3a:"


@pytest.fixture(scope="module")
def vault(spark, tmp_path_factory) -> dict[str, str]:
    """Create a branches table in an in-memory Derby database and return its connection secrets."""
    log_path = tmp_path_factory.mktemp("database") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    # Dummy credentials, for testing only.
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    secrets = {"url": url, "user": "reader", "password": "not-a-real-password"}
    branches_df = create_small_df(
        spark, BRANCH_ROWS, "branch_id bigint, name string, at timestamp, unknown int"
    )
    branches_df.write.save(format="jdbc", dbtable=JDBC_SPEC.jdbc.table, **secrets)
    return secrets


def test_jdbc_load_overwrites_bronze_and_updates_silver_without_storing_secrets(
    spark, warehouse, vault
):
    warehouse = Warehouse(spark, warehouse.config.only("branches"))
    for now in (FEB, MAR):
        run(
            warehouse,
            ["bronze", "silver"],
            now=now,
            resolve=lambda scope, key: vault[key],
        )
    assert (
        collect_rows(warehouse.read("bronze", "branches"), "_ingest_ts") == [(MAR,)] * 3
    )
    branch_names = collect_rows(
        warehouse.read("silver", "branches"), "branch_id", "name"
    )
    assert dict(branch_names) == {1: " a ", 50: None}
    file_contents = [
        path.read_bytes() for path in Path(warehouse.root.path).rglob("*.*")
    ]
    assert not any(
        vault[key].encode() in content
        for content in file_contents
        for key in ("url", "password")
    )
