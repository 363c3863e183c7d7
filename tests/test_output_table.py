import re

import pytest
from pyspark.errors import PySparkException

from chicane.sources import output_table
from chicane.sources.folders import Folder
from chicane.sources.output_table import OutputTable
from tests.support import create_df, values


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "key int, text string", rows)


def read_table_rows(table):
    return values(table.read(), "key", "text")


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_replace_overwrites_only_matching_keys(folder, pairs, file_format):
    table = OutputTable(folder, file_format=file_format)
    table.replace(pairs((1, "a"), (1, "b"), (2, ' c, "d"\n'), (None, "e")), ["key"])
    written = table.replace(pairs((1, "new"), (3, None), (None, "f")), ["key"])
    assert values(written, "key") == [None, 1, 3]
    reopened = OutputTable.open(folder.spark, folder.path)
    assert read_table_rows(reopened) == [
        (None, "f"),
        (1, "new"),
        (2, ' c, "d"\n'),
        (3, None),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_schema_evolution_resolves_columns_by_name(spark, folder, pairs, file_format):
    table = OutputTable(folder, file_format=file_format)
    table.write(pairs((1, "a")))
    table.replace(create_df(spark, "score double, key int", [(0.5, 2)]), ["key"])
    table.compact()
    assert values(table.read(), "key", "text", "score") == [
        (1, "a", None),
        (2, None, 0.5),
    ]


def test_scoped_replace_deletes_keys_until_rewritten(folder, pairs):
    table = OutputTable(folder, ["key"])
    table.write(pairs((1, "a"), (2, "b")))
    table.replace(pairs(), ["key"], scope=pairs((1, None)))
    assert read_table_rows(table) == [(2, "b")]
    table.append(pairs((1, "back")))
    assert read_table_rows(table) == [(1, "back"), (2, "b")]


def test_write_overwrites_table_without_deleting_files(folder, pairs, tmp_path):
    table = OutputTable(folder)
    table.write(pairs((1, "a")))
    original_files = set(tmp_path.rglob("*"))
    table.write(pairs((2, "b")))
    assert read_table_rows(table) == [(2, "b")]
    assert original_files <= set(tmp_path.rglob("*"))


def test_batch_append_is_idempotent_across_compaction(folder, pairs):
    table = OutputTable(folder)
    for batch_id in (0, 1, 1):
        assert table.append(pairs((batch_id, "a")), batch_id).count() == 1
    obsolete = table.compact()
    table.append(pairs((1, "a")), 1)
    assert read_table_rows(table) == [(0, "a"), (1, "a")]
    assert len(obsolete) == 2
    assert not any(
        old + "/" in path for old in obsolete for path in table.read().inputFiles()
    )


def test_failed_write_leaves_table_unchanged(spark, folder, pairs):
    table = OutputTable(folder)
    table.write(pairs((1, "a")))
    failing = spark.range(2).selectExpr(
        "int(id) AS key", "string(raise_error('stopped')) AS text"
    )
    with pytest.raises(PySparkException):
        table.replace(failing, ["key"])
    assert read_table_rows(table) == [(1, "a")]
    table.append(pairs((2, "b")))
    assert read_table_rows(table) == [(1, "a"), (2, "b")]


def test_read_skips_replaced_partitions(folder, pairs, tmp_path):
    table = OutputTable(folder, ["key"])
    table.write(pairs((1, "a"), (2, "b")))
    for path in tmp_path.rglob("key=1/*.parquet"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"no longer Parquet")
    table.replace_partitions(pairs((1, "repaired")), "key", [1])
    assert read_table_rows(table) == [(1, "repaired"), (2, "b")]


def test_read_matching(folder, pairs):
    table = OutputTable(folder)
    table.write(pairs((1, "a"), (2, "b"), (3, "c"), (4, "d")))
    lookup_keys = pairs((1, ""), (3, ""), (3, ""))
    assert values(table.read_matching(lookup_keys, ["key"]), "text") == ["a", "c"]
    assert table.read_matching(pairs(), ["key"]).isEmpty()


def test_merge_recent_bounds_read_amplification(folder, pairs, monkeypatch):
    monkeypatch.setattr(output_table, "MERGED_WRITES", 2)
    table, expected = OutputTable(folder, bucket_by=["key"]), {}
    for step in range(15):
        key, deleted_key = step % 6, (step + 4) % 6 if step % 5 == 3 else None
        table.replace(
            pairs((key, f"v{step}")), ["key"], scope=pairs((key, ""), (deleted_key, ""))
        )
        table.merge_recent()
        expected = {k: text for k, text in expected.items() if k != deleted_key} | {
            key: f"v{step}"
        }

    read_calls = []
    original_read_json = Folder.read_json
    monkeypatch.setattr(
        Folder,
        "read_json",
        lambda *args: read_calls.append(args) or original_read_json(*args),
    )
    monkeypatch.setattr(
        Folder, "subfolders", lambda _: pytest.fail("The table was listed again")
    )
    assert read_table_rows(table) == sorted(expected.items())
    assert len(read_calls) == 4


def test_read_matching_prunes_buckets_by_key(folder, pairs, tmp_path):
    table = OutputTable(folder, bucket_by=["key"])
    table.write(pairs(*((key, f"text of {key}.") for key in range(20))))
    table.compact()
    other_bucket_files = [
        path
        for path in tmp_path.rglob("key_bucket=*/*.parquet")
        if not re.search(rb"of (0|19)\.", path.read_bytes())
    ]
    for path in other_bucket_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"no longer Parquet")
    assert len(other_bucket_files) > 10
    assert values(table.read_matching(pairs((0, ""), (19, "")), ["key"]), "key") == [
        0,
        19,
    ]


def test_reading_unwritten_table_raises(folder):
    with pytest.raises(FileNotFoundError):
        OutputTable(folder / "nothing").read()
