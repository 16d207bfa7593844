from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyforge.runtime import create_df_from_rows
from tallyforge.sources import files
from tallyforge.sources.tables import Table, read_table
from tests.support import assert_rows_equal

SCHEMA = "key string, version bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df_from_rows(spark, values, SCHEMA)


def test_interrupted_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(("a", 1)))
    table.replace(rows(("b", 2)))
    # Simulate a write interrupted just before commit: data files exist but the _SUCCESS marker does not.
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [("a", 1)])
    assert_rows_equal(table.replace(rows(("c", 3))), [("c", 3)])
    assert [Path(path).name for path in table.superseded()] == [
        "commit=0000000002-full",
        "commit=0000000001-full",
    ]


def test_replace_does_not_delete_existing_files(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = Table(spark, str(tmp_path))
    table.replace(rows(("a", 1)))
    paths_before = set(tmp_path.rglob("*"))
    table.replace(rows())
    assert paths_before < set(tmp_path.rglob("*"))


def test_interrupted_append_can_be_retried(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.append(rows(("a", 1)), "monday")
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert [
        table.append(rows(("a", 1)), delivery_id)
        for delivery_id in ("monday", "monday", "tuesday")
    ] == [True, False, True]
    assert_rows_equal(table.read(), [("a", 1), ("a", 1)])
    with pytest.raises(ValueError):
        table.append(rows(), "../elsewhere")


def test_delivery_ids_survive_compaction_but_not_replace(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    for day in range(11):
        assert table.append(rows(("a", day)), f"day-{day}")
    table.compact()
    assert not table.append(rows(("a", 1)), "day-1")
    assert_rows_equal(table.read(), [("a", day) for day in range(11)])
    table.replace(rows())
    assert table.append(rows(("a", 1)), "day-1")


@pytest.mark.parametrize(("newest_by", "winner"), [("commit", 2), ("version", 9)])
def test_upserts_survive_compaction(spark, rows, tmp_path, newest_by, winner):
    table = Table(
        spark, str(tmp_path), SCHEMA, keys=["key"], newest_by=newest_by, compact_after=2
    )
    for updates in ([("a", 1), ("b", 1)], [("a", 9)], [], [("a", 2)]):
        table.upsert(rows(*updates))
    assert_rows_equal(table.read(), [("a", winner), ("b", 1)])
    assert len(table.superseded()) == 3


def test_read_table_requires_only_path(spark, rows, tmp_path):
    table = Table(
        spark,
        f"{tmp_path}/versions",
        SCHEMA,
        partition_by=["key"],
        keys=["key"],
        newest_by="version",
    )
    for updates in ([("01", 5), ("02", 1)], [("01", 2), ("02", 3)]):
        table.upsert(rows(*updates))
    assert_rows_equal(
        read_table(spark, str(tmp_path), "versions"), [("01", 5), ("02", 3)]
    )


def test_small_upserts_do_not_rewrite_large_table(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, keys=["key"], compact_after=2)
    table.upsert(
        spark.range(50_000).selectExpr("md5(string(id)) AS key", "id AS version")
    )
    for version in range(4):
        table.upsert(rows(("a", version)))
    assert (
        table.read().count() == 50_001
        and table.read().filter("key = 'a'").first().version == 3
    )
    assert len(table.superseded()) == 6 and not any(
        "0000000001" in path for path in table.superseded()
    )


def test_appends_auto_compact_and_list_directory_once(
    spark, rows, tmp_path, monkeypatch
):
    listing_spy = Mock(wraps=files.last_to_first)
    monkeypatch.setattr(files, "last_to_first", listing_spy)
    table = Table(spark, str(tmp_path), compact_after=3)
    for day in range(7):
        table.append(rows(("a", day)), f"day-{day}")
    assert listing_spy.call_count == 1
    assert len(list(tmp_path.glob("commit=*"))) - len(table.superseded()) <= 3
    assert_rows_equal(table.read(), [("a", day) for day in range(7)])


def test_read_before_first_write_requires_schema(spark, rows, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
    table = Table(spark, str(tmp_path), SCHEMA, partition_by=["key"])
    assert table.read().count() == 0
    assert table.replace(rows()).columns == ["key", "version"]
