"""Tests for table storage: commit visibility through DataFrames and SQL views."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse import Warehouse
from tallyhouse.frames import create_small_df
from tallyhouse.session import get_shuffle_partitions, sized_shuffles
from tallyhouse.storage.catalog import register_views
from tallyhouse.storage.scratch import materialize, create_scratch_folder
from tests.support import assert_same_rows, collect_rows


def test_reads_use_snapshot_isolation(spark, warehouse):
    snapshot_df = warehouse.replace("gold", "numbers", spark.range(1))
    group = warehouse.group("gold", "numbers")
    staged_table = group.write(spark.range(5))
    assert warehouse.read("gold", "numbers").count() == 1
    group.commit({"numbers": staged_table})
    assert (snapshot_df.count(), warehouse.read("gold", "numbers").count()) == (1, 5)


def test_conflicting_concurrent_commit_fails(warehouse):
    first_writer, second_writer = (warehouse.group("gold", "numbers") for _ in range(2))
    first_writer.commit({}, {"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.commit({}, {"writer": 2})
    assert warehouse.group("gold", "numbers").progress == {"writer": 1}


def test_group_defaults_to_latest_version_and_supports_time_travel(warehouse):
    for version in range(20):
        group = warehouse.group("gold", "numbers")
        assert group.version == version
        group.commit({}, {"number": version + 1})
    assert warehouse.group("gold", "numbers", version=7).progress == {"number": 7}


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    group = warehouse.group("bronze", "cards")
    old_table = group.write(create_small_df(spark, [(1,)], "id int"))
    new_table = group.write(
        create_small_df(spark, [("EUR", 2)], "currency string, ID int")
    )
    assert_same_rows(
        collect_rows((old_table + new_table).read()), [(1, None), (2, "EUR")]
    )
    with pytest.raises(ValueError, match="stored as int, not string"):
        old_table + group.write(create_small_df(spark, [("3",)], "id string"))


def test_sized_shuffles_scales_and_restores_partition_count(spark):
    session = spark.newSession()
    for size_bytes, expected_partitions in [
        (2**20, 8),
        (2**40, 16_384),
        (2**30, 16),
        (2**50, 100_000),
    ]:
        with sized_shuffles(session, size_bytes):
            assert get_shuffle_partitions(session) == expected_partitions
        assert get_shuffle_partitions(session) == 8


def test_reading_large_table_does_not_change_shuffle_partitions(spark, warehouse):
    table = warehouse.group("gold", "numbers").write(spark.range(1))
    replace(table, parts=dict.fromkeys(table.parts, 2**40)).read()
    assert get_shuffle_partitions(spark) == 8


def test_missing_table_error_includes_table_name(warehouse):
    assert not warehouse.exists("silver", "cards")
    with pytest.raises(LookupError, match="silver.cards"):
        warehouse.read("silver", "cards")


def test_views_support_schema_evolution_partitions_and_empty_tables(spark, warehouse):
    warehouse = Warehouse(
        spark, replace(warehouse.config, schemas={"gold": "showroom"})
    )
    group = warehouse.group("gold", "cards")
    old_table = group.write(create_small_df(spark, [(1,), (2,)], "id int"), F.col("id"))
    new_table = group.write(
        create_small_df(spark, [(3, "EUR")], "id int, currency string"), F.col("id")
    )
    group.commit({"cards": old_table + new_table, "no_cards": old_table.only([])})
    assert register_views(warehouse) == ["showroom.cards", "showroom.no_cards"]
    assert dict(collect_rows(spark.table("showroom.cards"))) == {
        1: None,
        2: None,
        3: "EUR",
    }
    assert spark.table("showroom.no_cards").dtypes == [("id", "int")]
    assert spark.table("showroom.no_cards").isEmpty()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert sorted(collect_rows(materialized_df)) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
