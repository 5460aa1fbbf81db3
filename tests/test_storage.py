"""Tests for versioned tables, the catalog, delimited files and the checkpoint directory."""

import csv
import os
from datetime import date, datetime
from itertools import product
from types import SimpleNamespace

import pytest

from tallyhouse.plans.checkpoints import new_scratch_path, get_checkpoint_dir
from tallyhouse.sources.delimited import SEPARATORS, read_delimited, write_delimited
from tallyhouse.sources.relations import resolve_relation
from tallyhouse.sources.steps import Batch, Load, ResumeError
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.sources.versions import ConcurrentWriteError, VersionedFolder
from tallyhouse.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, resolve_local_path


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = warehouse.stored("numbers")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert_rows_equal(snapshot_df, [(0,), (1,), (2,)])
    assert_rows_equal(warehouse.stored("numbers").read(), [(10,), (11,), (12,)])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.save("numbers", spark.range(3), "Numbers")
    with pytest.raises(Exception, match="stopped"):
        warehouse.save(
            "numbers",
            spark.range(8).selectExpr("IF(id = 7, raise_error('stopped'), id) AS id"),
            "Numbers",
        )
    assert_rows_equal(warehouse.read("numbers"), spark.range(3))
    assert_rows_equal(warehouse.stored("numbers").read(), spark.range(3))


@pytest.mark.parametrize("partition_by", [[], ["odd"]])
def test_table_is_consistent_before_each_catalog_statement(
    spark, warehouse, monkeypatch, partition_by
):
    old_df, new_df = (
        spark.range(count).selectExpr("id", "id % 2 AS odd") for count in (2, 3)
    )
    warehouse.save("numbers", old_df, "Numbers", partition_by=partition_by)
    original_sql, row_counts = spark.sql, []

    def record_count_and_execute(statement):
        row_counts.append(warehouse.read("numbers").count())
        return original_sql(statement)

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", record_count_and_execute)
        assert_rows_equal(
            warehouse.save("numbers", new_df, "Numbers", partition_by=partition_by),
            new_df,
        )
    assert row_counts[0] == 2 and set(row_counts) <= {2, 3}


def test_opening_table_registers_it_in_new_catalog(spark, warehouse):
    for count in (1, 2):
        warehouse.stored("numbers").append(spark.range(count))
    reopened_warehouse = Warehouse(spark, warehouse.root, "reopened")
    reopened_warehouse.stored("numbers")
    assert_rows_equal(spark.sql("SELECT * FROM reopened.numbers"), [(0,), (0,), (1,)])


def test_only_latest_batch_of_same_stream_can_be_replayed(spark, warehouse):
    table = warehouse.stored("numbers")
    table.append(spark.range(1), Batch("first", 4))
    assert table.has_applied(Batch("first", 4)) and not table.has_applied(
        Batch("first", 5)
    )
    for batch in (Batch("first", 0), Batch("second", 4), Batch("second", 5)):
        with pytest.raises(ResumeError, match="progress folder"):
            table.has_applied(batch)


def test_latest_version_is_found_after_old_metadata_expires(spark, warehouse):
    def open_folder():
        return VersionedFolder(spark, warehouse.path("notes"))

    for number in range(1, 13):
        open_folder().publish([], {"number": number})
        assert open_folder().properties == {"number": number}
    min(resolve_local_path(warehouse.path("notes")).glob("versions/*.json")).unlink()
    assert open_folder().properties == {"number": 12}


def test_stale_writer_raises_concurrent_write_error(spark, warehouse):
    first_writer = warehouse.stored("numbers")
    stale_writer = warehouse.stored("numbers")
    first_writer.replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(spark.range(2))
    assert warehouse.stored("numbers").read().count() == 1


def test_append_records_load_ids_and_enforces_schema(spark, warehouse):
    table = warehouse.stored("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2), Load(7, 2))
    table.append(spark.range(1), Load(3, 1))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))
    assert warehouse.stored("numbers").loads == [7, 3]
    assert_rows_equal(table.read(), [(0,), (1,), (0,)])


def test_replace_partitions_preserves_files_in_other_partitions(frame, warehouse):
    table = warehouse.stored("parts", partition_by=["part"])
    table.append(
        frame(
            "part STRING, n INT", ("a/b c%", 1), ("kept [1]", 2), (None, 3), ("007", 6)
        )
    )
    table.append(frame("part STRING, n INT", ("a/b c%", 4)))
    unaffected_files = {file for file in table.read().inputFiles() if "kept" in file}
    table.replace_partitions(
        frame("part STRING, n INT", ("a/b c%", 10), (None, 30), ("new", 50))
    )
    assert_rows_equal(
        table.read(),
        [("a/b c%", 10), ("kept [1]", 2), (None, 30), ("new", 50), ("007", 6)],
    )
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())
    assert_rows_equal(warehouse.read("parts"), table.read())
    assert_rows_equal(warehouse.read("parts").where("part IS NULL"), [(None, 30)])
    assert_rows_equal(
        table.read_partitions_of(frame("part STRING", (None,), ("new",))),
        [(None, 30), ("new", 50)],
    )


def test_superseded_folders_are_listed_but_not_deleted(spark, warehouse):
    table = warehouse.stored("numbers")
    assert table.superseded_folders() == []
    table.replace(spark.range(3))
    old_folder = table.location(*table.version.paths)
    table.replace(spark.range(5))
    assert table.superseded_folders() == [old_folder]
    assert_rows_equal(spark.read.parquet(old_folder), spark.range(3))


def test_save_overwrites_data_schema_and_comments(spark, warehouse):
    warehouse.save("numbers", spark.range(3), "First")
    df = spark.range(2).selectExpr("id % 2 AS odd", "id")
    saved_df = warehouse.save("numbers", df, "It's new", {"id": "A 'key'"}, ["odd"])
    table_name = warehouse.qualified("numbers")
    assert_rows_equal(saved_df, [(0, 0), (1, 1)])
    assert spark.catalog.getTable(table_name).description == "It's new"
    comments = {
        column.name: column.description
        for column in spark.catalog.listColumns(table_name)
    }
    assert comments == {"id": "A 'key'", "odd": None}


def test_analyze_records_row_count(spark, warehouse):
    warehouse.save("numbers", spark.range(3), "Numbers")
    warehouse.analyze("numbers")
    details = spark.sql(f"DESCRIBE EXTENDED {warehouse.qualified('numbers')}")
    assert "3 rows" in details.where("col_name = 'Statistics'").first().data_type


def test_warehouse_modifies_only_its_own_tables(spark, sample_tables, warehouse):
    warehouse.attach(sample_tables, "region")
    with pytest.raises(ValueError, match="own tables"):
        warehouse.insert("source_region", warehouse.read("source_region"))
    spark.range(2).write.saveAsTable(warehouse.qualified("managed"))
    with pytest.raises(ValueError, match="not made by a warehouse"):
        warehouse.save("managed", spark.range(5), "Numbers")
    assert warehouse.read("managed").count() == 2
    with pytest.raises(ValueError, match="letter"):
        warehouse.stored("../elsewhere")


def test_relative_paths_resolve_consistently_in_catalog(spark, sample_tables, tmp_path):
    relative_warehouse = Warehouse(spark, os.path.relpath(tmp_path), "nearby")
    assert relative_warehouse.save("numbers", spark.range(3), "Numbers").count() == 3
    [region_table] = relative_warehouse.attach(os.path.relpath(sample_tables), "region")
    assert_rows_equal(
        spark.table(region_table), read_table(spark, sample_tables, "region")
    )


def test_missing_source_raises_file_not_found(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.attach(str(tmp_path), "region")
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "region")


@pytest.mark.parametrize("file_format", SEPARATORS)
def test_delimited_round_trip_is_lossless(spark, frame, tmp_path, file_format):
    fragments = ["", '"', "\\", ",", "\t", "\n", "\r", " ", "#", "\0", "\ufeff", "é🙂"]
    texts = [
        None,
        "NULL",
        "\\N",
        "x" * 100_000,
        *sorted({"".join(parts) for parts in product(fragments, repeat=3)}),
    ]
    timestamp = datetime(2025, 1, 2, 3, 4, 5, 678901)
    df = frame(
        "first STRING, amount DOUBLE, at TIMESTAMP_NTZ, day DATE, last STRING",
        *[(text, 0.1 + 0.2, timestamp, date(2025, 1, 2), text) for text in texts],
        (None,) * 5,
    ).coalesce(3)
    write_delimited(df, str(tmp_path / "export"), file_format)
    assert_rows_equal(
        read_delimited(spark, str(tmp_path / "export"), df.schema, file_format), df
    )

    csv_reader_values = []
    for path in (tmp_path / "export").glob("part-*"):
        with path.open(encoding="utf-8", newline="") as file:
            csv_reader_values += [
                row["first"]
                for row in csv.DictReader(file, delimiter=SEPARATORS[file_format])
            ]
    assert sorted(csv_reader_values) == sorted(text or "" for text in [*texts, None])


def test_resolve_relation_supports_dataframes_tables_and_queries(spark, warehouse):
    dataframes = {"numbers": spark.range(3)}
    warehouse.save("stored", spark.range(1), "Numbers")
    assert resolve_relation(spark, "numbers", dataframes) is dataframes["numbers"]
    assert_rows_equal(
        resolve_relation(spark, warehouse.qualified("stored"), dataframes), [(0,)]
    )
    query = "SELECT id, '{other}{2}' FROM {numbers} WHERE id = :wanted"
    assert_rows_equal(
        resolve_relation(spark, query, dataframes, {"wanted": 2}), [(2, "{other}{2}")]
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(get_checkpoint_dir(spark))
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
