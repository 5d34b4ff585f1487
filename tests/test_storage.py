"""Tests for tables, cursors, scratch space and the catalog, with a focus on write failures."""

from __future__ import annotations

import os
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from playlake.gold.wide import write_partitioned_by_date
from playlake.runtime.files import move
from playlake.runtime.scratch import (
    scratch_scope,
    shared_folder,
    materialize,
    materialize_with_cleanup,
)
from playlake.silver.maintenance import files_per_date
from playlake.sources import tables
from playlake.sources.arrivals import arrivals_since
from playlake.sources.catalog import Warehouse
from playlake.sources.cursor import Cursor
from playlake.sources.tables import DatePartitionedTable
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    SimulatedCrash,
    to_multiset,
    collect_as_map,
    inject_task_failure,
    get_file_mtimes,
    corrupt_data_files,
    stop,
)

ROWS = {1: DAY_1, 2: DAY_2, 3: DAY_3, 4: None}


@pytest.fixture
def dated(spark, lake):
    table = lake.dated_table("silver", "plays", {"id": "bigint", "watch_date": "date"})
    table.append(
        spark.createDataFrame(list(ROWS.items()), "id bigint, watch_date date")
    )
    return table


def test_table_can_be_overwritten_from_itself_with_new_columns(spark, lake):
    table = lake.table("silver", "numbers")
    assert not table.exists()
    table.overwrite(spark.range(3))
    table.overwrite(
        table.read().filter("id > 0").withColumn("twice", col("id") * 2), files=1
    )
    assert to_multiset(spark.read.parquet(table.path)) == {(1, 2): 1, (2, 4): 1}
    assert len(list(Path(table.path).rglob("*.parquet"))) == 1
    (backup_path,) = Path(lake.path("silver", "_replaced"), "numbers").iterdir()
    assert to_multiset(spark.read.parquet(str(backup_path))) == to_multiset(
        spark.range(3)
    )


def test_failed_overwrite_leaves_table_unchanged(spark, lake):
    lake.warehouse.publish("numbers", spark.range(3))
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(PySparkException, match="made to fail"):
        lake.warehouse.publish("numbers", inject_task_failure(spark.range(5)))
    assert get_file_mtimes(lake.root) == mtimes_before
    assert (
        spark.read.parquet(lake.path("gold", "numbers")).count()
        == lake.warehouse.read("numbers").count()
        == 3
    )


def test_partitioned_gold_table_is_replaced_only_by_successful_rebuild(
    spark, lake, dated
):
    def rebuild(df):
        lake.warehouse.register_dated(
            "plays", write_partitioned_by_date(lake, "plays", df)
        )

    def read_via_path_and_catalog():
        dfs = (
            spark.read.parquet(lake.path("gold", "plays")),
            lake.warehouse.read("plays"),
        )
        return [collect_as_map(df, "id", "watch_date") for df in dfs]

    rebuild(dated.read())
    # Use an invalid Parquet writer version to fail the write without failing any earlier step.
    spark.conf.set("parquet.writer.version", "none")
    try:
        with pytest.raises((PySparkException, Py4JJavaError)):
            rebuild(dated.read().filter("id = 2"))
    finally:
        spark.conf.unset("parquet.writer.version")
    assert read_via_path_and_catalog() == [ROWS, ROWS]
    rebuild(dated.read().filter("id = 2"))
    assert read_via_path_and_catalog() == [{2: DAY_2}, {2: DAY_2}]


def test_overwrite_writes_data_only_once(spark, lake, monkeypatch):
    written_paths = []
    original_write = DataFrameWriter.parquet
    lake.warehouse.publish("numbers", spark.range(3))
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: [written_paths.append(path), original_write(self, path)],
    )
    lake.warehouse.publish("numbers", spark.range(5))
    assert len(written_paths) == 1 and lake.warehouse.read("numbers").count() == 5


@pytest.mark.parametrize(
    ("failing_moves", "rows_left"), [({0}, 3), ({1}, 3), ({2}, 3), ({2, 3}, 5)]
)
def test_failed_or_interrupted_directory_swap_loses_no_data(
    spark, lake, monkeypatch, failing_moves, rows_left
):
    table = lake.table("silver", "numbers")
    move_counter = count()
    table.overwrite(spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            tables,
            "move",
            lambda *paths: (
                stop() if next(move_counter) in failing_moves else move(*paths)
            ),
        )
        table.overwrite(spark.range(5))
    assert table.read().count() == rows_left
    if rows_left == 3:
        assert spark.read.parquet(table.path).count() == 3
    table.overwrite(table.read().filter("id > 0"))
    assert (
        spark.read.parquet(table.path).count() == table.read().count() == rows_left - 1
    )


@pytest.mark.parametrize(
    "small_write_bytes", [0, tables.SMALL_WRITE_BYTES], ids=["rebalanced", "small"]
)
def test_rebalanced_and_small_partitioned_writes_preserve_all_rows(
    spark, lake, configure, monkeypatch, small_write_bytes
):
    monkeypatch.setattr(tables, "SMALL_WRITE_BYTES", small_write_bytes)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = spark.range(100_000).withColumn(
        "watch_date", when(col("id") > 9, DAY_1).when(col("id") > 4, DAY_2)
    )
    table = lake.dated_table("silver", "plays", dict(df.dtypes))
    table.append(df)
    file_counts = collect_as_map(files_per_date(table), "watch_date", "files")
    assert (file_counts[DAY_2], file_counts[None], file_counts[DAY_1] > 1) == (
        1,
        1,
        small_write_bytes == 0,
    )
    assert to_multiset(table.read()) == to_multiset(df)


def test_missing_partitioned_table_reads_as_empty_with_declared_schema(lake):
    assert (
        lake.sessions.read().count()
        == lake.sessions.read_range(DAY_1, DAY_2).count()
        == 0
    )
    assert dict(lake.sessions.read().dtypes) == lake.sessions.schema


def test_reading_by_date_prunes_other_partitions(dated):
    # Simulate a corrupt Parquet file in a partition that should not be read.
    Path(dated.path, f"watch_date={DAY_3}", "broken.parquet").write_text("not parquet")
    assert collect_as_map(dated.read_range(DAY_1, DAY_2), "id", "watch_date") == {
        1: DAY_1,
        2: DAY_2,
    }
    assert collect_as_map(
        dated.read_dates([None, "1999-01-01"]), "id", "watch_date"
    ) == {4: None}
    assert dated.read_range(date(2030, 1, 1), date.max).count() == 0
    assert len(dated.read_range(DAY_1, DAY_2).inputFiles()) == 2


def test_rewrite_can_empty_partitions_and_leaves_others_unchanged(dated):
    day_3_mtimes = get_file_mtimes(f"{dated.path}/watch_date={DAY_3}")
    dates = [str(DAY_1), str(DAY_2), None]
    dated.rewrite(dates, dated.read_dates(dates).withColumn("watch_date", lit(DAY_2)))
    assert collect_as_map(dated.read(), "id", "watch_date") == {
        1: DAY_2,
        2: DAY_2,
        3: DAY_3,
        4: DAY_2,
    }
    assert get_file_mtimes(f"{dated.path}/watch_date={DAY_3}") == day_3_mtimes


def test_failed_rewrite_leaves_table_unchanged(lake, dated):
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(PySparkException, match="made to fail"):
        dated.rewrite([str(DAY_1)], inject_task_failure(dated.read_dates([str(DAY_1)])))
    assert get_file_mtimes(lake.root) == mtimes_before


def test_interrupted_rewrite_is_visible_to_reads_and_completed_by_next_write(
    spark, dated, monkeypatch
):
    def clear_partition_and_crash(self, writer):
        self._empty_dates([str(DAY_1)])
        raise SimulatedCrash

    new_date = date(2025, 4, 1)
    updated_df = dated.read_dates([str(DAY_1)]).withColumn("watch_date", lit(new_date))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DatePartitionedTable, "_replace_dates", clear_partition_and_crash)
        dated.rewrite([str(DAY_1), str(new_date)], updated_df)
    assert collect_as_map(dated.read(), "id", "watch_date") == {**ROWS, 1: new_date}
    assert collect_as_map(dated.read_range(DAY_3, new_date), "id", "watch_date") == {
        1: new_date,
        3: DAY_3,
    }

    dated.append(dated.read().filter("id = 1").withColumn("id", col("id") + 4))
    assert collect_as_map(spark.read.parquet(dated.path), "id", "watch_date") == {
        **ROWS,
        1: new_date,
        5: new_date,
    }


def test_overwrite_replaces_all_partitions_even_in_dynamic_overwrite_mode(
    spark, configure, dated
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    dated.overwrite(spark.createDataFrame([(9, DAY_1)], "id bigint, watch_date date"))
    assert to_multiset(dated.read()) == {(9, DAY_1): 1}


def test_incremental_read_opens_only_newly_appended_files(spark, dated):
    initial = arrivals_since(dated, None)
    assert initial.whole and initial.among(dated.read()).count() == len(ROWS)
    corrupt_data_files(dated.path)
    unchanged = arrivals_since(dated, initial.mark)
    assert (
        unchanged.among(dated.read()).count(),
        unchanged.anything,
        unchanged.mark,
    ) == (0, False, initial.mark)

    dated.append(spark.createDataFrame([(9, DAY_1)], "id bigint, watch_date date"))
    appended = arrivals_since(dated, initial.mark)
    dated.append(spark.createDataFrame([(10, DAY_1)], "id bigint, watch_date date"))
    assert (to_multiset(appended.among(dated.read())), appended.whole) == (
        {(9, DAY_1): 1},
        False,
    )


@pytest.mark.parametrize("change", ["rewritten", "emptied", "backdated"])
def test_rewritten_deleted_or_backdated_files_trigger_full_read(spark, dated, change):
    watermark = arrivals_since(dated, None).mark
    if change == "backdated":
        dated.append(
            spark.createDataFrame([(9, date(2020, 1, 1))], "id bigint, watch_date date")
        )
        os.utime(
            next(Path(dated.path, "watch_date=2020-01-01").glob("*.parquet")), (1, 1)
        )
    else:
        dated.rewrite(
            [str(DAY_1)],
            dated.read_dates([str(DAY_1)] if change == "rewritten" else []),
        )
    new_files = arrivals_since(dated, watermark)
    assert new_files.whole and new_files.mark != watermark
    assert to_multiset(new_files.among(dated.read())) == to_multiset(dated.read())


def test_missing_table_has_no_watermark_and_triggers_full_read(lake):
    new_files = arrivals_since(lake.sessions, {"until": 1, "files": "2"})
    assert (new_files.whole, new_files.anything, new_files.mark) == (True, True, None)


def test_tiers_aggregate_without_rewriting_base_and_recover_from_crash(
    spark, lake, monkeypatch
):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    def add_increment(value):
        tiers.add({"sum": spark.range(value, value + 1)}, {"sum": sum_ids}, last=value)

    tiers = lake.tiers("running")
    tiers.replace({"sum": spark.range(100, 101)})
    base_mtimes = get_file_mtimes(*tiers.folders("sum"))
    for value in range(1, 7):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Cursor, "save", stop)
            add_increment(value)
        add_increment(value)
        assert to_multiset(tiers.read("sum", spark.range(0), sum_ids)) == {
            (100 + sum(range(value + 1)),): 1
        }
        assert (len(tiers.folders("sum")), tiers.notes()) == (
            1 + value.bit_count(),
            {"last": value},
        )
    assert base_mtimes.items() <= get_file_mtimes(lake.root).items()


def test_cursor_starts_empty_and_returns_last_saved_values(lake):
    assert lake.cursor("load").read() == {}
    lake.cursor("load").save(offset=10, run=1)
    lake.cursor("load").save(offset=1000)
    assert lake.cursor("load").read() == {"offset": 1000}


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    with scratch_scope(spark):
        outer_file = get_first_input_file(materialize(spark.range(3)))
        with scratch_scope(spark):
            inner_file = get_first_input_file(materialize(spark.range(3)))
        assert outer_file.exists() and not inner_file.exists()
    assert not outer_file.exists()
    assert outer_file.is_relative_to(shared_folder(spark).removeprefix("file:"))


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def build_doubled_ids():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("2 * id")

    assert set(to_multiset(materialize_with_cleanup(spark, build_doubled_ids))) == {
        (0,),
        (2,),
        (4,),
    }
    assert not Path(
        intermediate_dfs[0].inputFiles()[0].removeprefix("file://")
    ).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert shared_folder(configured_spark) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_catalog_table_reflects_data_schema_and_location_changes(spark, lake):
    query = f"SELECT * FROM {lake.database}.mart"
    for df in (
        spark.range(1),
        spark.range(2),
        spark.range(3).withColumn("Type", lit("x")),
    ):
        lake.warehouse.publish("mart", df)
        assert to_multiset(spark.sql(query)) == to_multiset(df)
    assert spark.catalog.getTable(f"{lake.database}.mart").tableType == "EXTERNAL"

    Warehouse(spark, f"{lake.root}/else where", lake.database, lake.catalog).publish(
        "mart", spark.range(4)
    )
    assert spark.sql(query).count() == 4
    assert lake.warehouse.table("mart").read().count() == 3


def test_catalog_table_reflects_partition_changes(spark, lake, dated):
    lake.warehouse.register_dated("plays", dated)
    assert collect_as_map(lake.warehouse.read("plays"), "id", "watch_date") == ROWS
    new_rows = {5: DAY_1, 6: date(2025, 4, 1)}
    dated.overwrite(
        spark.createDataFrame(list(new_rows.items()), "id bigint, watch_date date")
    )
    lake.warehouse.register_dated("plays", dated)
    assert collect_as_map(lake.warehouse.read("plays"), "id", "watch_date") == new_rows


def test_drop_database_preserves_data_and_attach_restores_tables(spark, lake, dated):
    lake.warehouse.publish("mart", spark.range(2))
    lake.warehouse.register_dated("plays", dated)
    mtimes_before = get_file_mtimes(lake.root)
    spark.sql(f"DROP DATABASE {lake.database} CASCADE")
    for _ in range(2):
        assert len(lake.catalog.attach(lake.database, lake.database)) == 2
    lake.warehouse.register_dated("plays", dated)
    assert collect_as_map(lake.warehouse.read("plays"), "id", "watch_date") == ROWS
    assert (
        lake.warehouse.read("mart").count() == 2
        and get_file_mtimes(lake.root) == mtimes_before
    )


def test_publish_refuses_to_overwrite_managed_table(spark, lake):
    spark.sql(f"CREATE DATABASE {lake.database}")
    spark.range(2).write.saveAsTable(f"{lake.database}.mart")
    with pytest.raises(ValueError, match="not an external table"):
        lake.warehouse.publish("mart", spark.range(5))
    assert spark.table(f"{lake.database}.mart").count() == 2


def test_publish_refuses_to_overwrite_table_with_purge_enabled(spark, lake):
    lake.warehouse.publish("mart", spark.range(2))
    spark.sql(
        f"ALTER TABLE {lake.database}.mart SET TBLPROPERTIES ('external.table.purge' = 'TRUE')"
    )
    with pytest.raises(ValueError, match="safe from DROP TABLE"):
        lake.warehouse.publish("mart", spark.range(5))
    assert lake.warehouse.read("mart").count() == 2
