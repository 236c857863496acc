from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, count_distinct, lit

from roomreel.sources import scratch
from roomreel.sources.dataset import SchemaMismatch, check_tables
from roomreel.sources.tables import KeyedTable, SortedCopy, Table
from tests.support import create_df, ordered


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path / "ids"), "id bigint")
    assert table.read().count() == 0
    table.append(spark.range(2), "first-2025.01")
    table.append(spark.range(9), "first-2025.01")
    table.append(spark.range(5, 6), "second")
    assert table.labels() == ["first-2025.01", "second"]
    assert ordered(table.read()) == [(0,), (1,), (5,)]
    assert ordered(table.read(before="second")) == [(0,), (1,)]


def test_replace_accepts_rows_read_from_same_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), "first")
    table.replace(table.read().withColumn("id", col("id") + 10))
    table.append(spark.range(2), "first")
    assert ordered(table.read()) == [(10,), (11,)]
    assert ["-first-" in path for path in table.superseded_folders()] == [True]


def test_sort_skips_large_sorted_segment_until_enough_data_is_appended(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")

    def append_and_sort(start, end):
        table.append(spark.range(start, end, 1, 1), f"up-to-{end}")
        table.sort_latest("id")
        assert table.read().agg(count("id"), count_distinct("id")).first() == (end, end)
        return {Path(file).parent.name for file in table.read().inputFiles()}

    initial_dirs = append_and_sort(0, 50_000)
    assert len(initial_dirs) == 1 and initial_dirs < append_and_sort(50_000, 50_010)
    assert len(append_and_sort(50_010, 50_020) - initial_dirs) == 1
    merged_dirs = append_and_sort(50_020, 90_000)
    assert (
        len(merged_dirs) == 1
        and merged_dirs != initial_dirs
        and table.has("up-to-50010")
    )


def test_uncommitted_writes_are_invisible_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.append(spark.range(3), "cut-short")
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), "failed"
        )
    assert (table.labels(), table.read().count()) == ([], 0)

    table.append(spark.range(3), "cut-short")
    assert table.read().count() == 3


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path), "id bigint").append(spark.range(1), "../elsewhere")


def test_keyed_table_matches_dict_semantics_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", key=["key"], fold_after=2
    )
    expected = {}
    for step in range(6):
        changes = [
            (step % 3, step or None, False),
            ((step + 1) % 3 + 3 * (step % 2), None, True),
            (9, step, False),
        ]
        table.upsert(
            create_df(spark, "key int, value int, gone boolean", changes),
            str(step),
            removed="gone",
        )
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        assert ordered(table.read()) == sorted(expected.items())
    assert ordered(table.read_matching(create_df(spark, "key int", [(9,), (77,)]))) == [
        (9, 5)
    ]


def test_tombstone_is_retained_after_partial_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", key=["id"], fold_after=1)
    table.upsert(spark.range(50_000), "large")
    initial_files = set(table.read().inputFiles())
    table.upsert(
        spark.range(1).withColumn("gone", lit(True)), "removal", removed="gone"
    )
    assert initial_files < set(table.read().inputFiles()) and table.read().agg(
        F.min("id"), count("id")
    ).first() == (1, 49_999)


def test_sorted_copy_matches_source_before_and_after_refresh(spark, tmp_path):
    table = Table(spark, str(tmp_path / "ids"), "id bigint")
    sorted_copy = SortedCopy(table, str(tmp_path / "sorted"), "id bigint", ["id"])
    steps = [
        lambda: table.append(spark.range(5), "first"),
        lambda: (table.append(spark.range(5, 7), "second"), table.sort_all("id")),
        lambda: table.replace(table.read().filter("id > 2")),
    ]
    for step in steps:
        step()
        assert ordered(sorted_copy.read()) == ordered(table.read())
        sorted_copy.catch_up()
        assert ordered(sorted_copy.read()) == ordered(table.read())
        assert all("/sorted/" in file for file in sorted_copy.read().inputFiles())


def test_scratch_writes_to_shared_dir_and_cleanup_preserves_unrelated_paths(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "someone else's").mkdir()
    monkeypatch.setattr(scratch, "shared_folder", lambda _spark: str(tmp_path))
    with scratch.cleared_afterwards(spark):
        saved = scratch.save(spark.range(4), total=F.sum("id"))
        assert Path(saved.folder).parent == tmp_path and saved.measures == {"total": 6}
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_session(**conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        scratch.shared_folder(
            mock_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(mock_session())


def test_schema_validation_reports_all_errors(spark, tmp_path, supplied):
    check_tables(spark, supplied, ["film", "payment"])
    spark.sql("SELECT 'x' AS city_id").write.parquet(str(tmp_path / "city.parquet"))
    with pytest.raises(
        SchemaMismatch,
        match="city_id is string, not bigint.*city is absent.*table film is absent",
    ):
        check_tables(spark, str(tmp_path), ["city", "film"])
