import pytest
from pyspark.sql.functions import expr, lit

from punctual.sources.store import Store


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_readers_see_only_changes_published_before_opening(spark, tmp_path):
    writer = Store(spark, tmp_path)
    writer.append("numbers", spark.range(2))
    assert "numbers" not in Store(spark, tmp_path)
    writer.publish()

    reader = Store(spark, tmp_path)
    writer.replace("numbers", spark.range(5, 7))
    writer.progress["step"] = 2
    writer.publish()

    assert ids(reader.read("numbers")) == [0, 1]
    latest = Store(spark, tmp_path)
    assert (ids(latest.read("numbers")), latest.progress) == ([5, 6], {"step": 2})


def test_partitions_are_read_and_replaced_independently(spark, tmp_path):
    store = Store(spark, tmp_path)
    partition_expr = expr("id div 10")
    store.append("numbers", spark.range(0, 30, 5), partition_expr)
    store.replace(
        "numbers", spark.range(11, 13), partition_expr, replaced=["1", "2", "7"]
    )
    assert store.parts("numbers") == ["0", "1"]
    assert ids(store.read("numbers")) == [0, 5, 11, 12]
    assert ids(store.read("numbers", ["1"])) == [11, 12]
    assert ids(store.read("numbers", ["2"])) == []


def test_compaction_limits_folder_count_across_appends(spark, tmp_path):
    store, folder_counts = Store(spark, tmp_path), []
    for row_id in range(70):
        store.append(
            "numbers", spark.range(row_id, row_id + 1, numPartitions=1), "today"
        )
        store.fold("numbers")
        store.publish()
        folder_counts.append(store.folder_count("numbers", "today"))
    assert (max(folder_counts), folder_counts[63], ids(store.read("numbers"))) == (
        14,
        1,
        list(range(70)),
    )
    assert max(file.stat().st_size for file in tmp_path.glob("_versions/*.json")) < 1000


def test_concurrent_publish_fails_instead_of_overwriting(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_maintenance_allows_concurrent_appends_but_conflicts_with_other_maintenance(
    spark, tmp_path
):
    ingest_writer = Store(spark, tmp_path)
    ingest_writer.append("numbers", spark.range(3))
    ingest_writer.publish()
    maintenance_writer = Store(spark, tmp_path)
    conflicting_writer = Store(spark, tmp_path)
    for store in (maintenance_writer, conflicting_writer):
        store.replace("numbers", store.read("numbers").filter("id > 1"))
        store.append("expired", spark.range(2))
    ingest_writer.append("numbers", spark.range(7, 8).withColumn("origin", lit("feed")))
    ingest_writer.progress["batch_id"] = 1
    ingest_writer.publish()

    maintenance_writer.publish_beside_appends()
    with pytest.raises(FileExistsError):
        conflicting_writer.publish_beside_appends()
    latest = Store(spark, tmp_path)
    assert sorted(map(tuple, latest.read("numbers").collect())) == [
        (2, None),
        (7, "feed"),
    ]
    assert (ids(latest.read("expired")), latest.progress) == ([0, 1], {"batch_id": 1})


def test_unused_folders_lists_exactly_the_unreferenced_folders(spark, tmp_path):
    store = Store(spark, tmp_path)
    partition_expr = expr("id div 10")
    store.append("numbers", spark.range(20), partition_expr)
    store.replace("numbers", spark.range(15, 17), partition_expr, replaced=["1"])
    store.append("whole", spark.range(1))
    store.publish()
    Store(spark, tmp_path).append("whole", spark.range(9))

    unused_folders = store.unused_folders()
    referenced_files = {
        file for name in ("numbers", "whole") for file in store.read(name).inputFiles()
    }
    assert len(unused_folders) == 2
    for file in tmp_path.rglob("*.parquet"):
        assert any(map(file.is_relative_to, unused_folders)) != (
            f"file://{file}" in referenced_files
        )


def test_store_opens_latest_version(spark, tmp_path):
    for version in range(18):
        store = Store(spark, tmp_path)
        assert store.version == version
        store.publish()


def test_reading_unknown_table_raises_lookup_error(spark, tmp_path):
    with pytest.raises(LookupError, match="no table numbers"):
        Store(spark, tmp_path).read("numbers")
