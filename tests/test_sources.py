"""Tests for text batches, versioned tables, control files and scratch space."""

import gzip
import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tallybook.errors import NotFound, InvalidRequest
from tallybook.sources import scratch, text_batches
from tallybook.sources.files import Folder, hash_files
from tallybook.sources.parquet import create_local_dataframe, write_table
from tallybook.sources.record import VersionedRecord
from tallybook.sources.versioned import AppendTable, KeyedTable
from tests.samples import rows


def make_key_value_table(spark, **values):
    return create_local_dataframe(spark, list(values.items()), "key string, value int")


@pytest.mark.parametrize("split_bytes", ["37", "128m"])
def test_text_batch_round_trips_for_any_split_size(
    spark, like_a_cluster, settings, tmp_path, split_bytes
):
    texts = [
        "\ufeffmarked",
        None,
        "",
        " pad ",
        "two\r\nlines",
        "\u2028\U0001f33f",
        "x" * 200,
    ] * 5
    records = [(7 * n, date(2025, 1, 1 + n % 3), text) for n, text in enumerate(texts)]
    df = create_local_dataframe(
        spark, records, "line bigint, landed_on date, raw string"
    )
    text_batches.write_text_batch(df, str(tmp_path / "batch"))
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    sorted_records = sorted(records, key=lambda record: (record[1], record[0]))
    assert rows(text_batches.read_text_batch(spark, str(tmp_path / "batch"))) == [
        (n, day, (text or "").replace("\r\n", "  "))
        for n, (_, day, text) in enumerate(sorted_records, 1)
    ]


@pytest.mark.parametrize("folder", ["landed_on=2025-01-01", "undated"])
def test_reads_text_files_from_external_writers(spark, tmp_path, folder):
    input_dir = tmp_path / folder
    input_dir.mkdir()
    (input_dir / "10.jsonl").write_text("c\nd")
    (input_dir / "9.jsonl").write_text("a\nb\n")
    (input_dir / "11.jsonl.gz").write_bytes(gzip.compress(b"e\n"))
    batch_df = text_batches.read_text_batch(spark, str(tmp_path))
    assert rows(batch_df, "line", "raw") == list(enumerate("abcde", start=1))


def test_json_array_reader_preserves_every_element(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"b": 2.0, "a": 2},\n null]')
    (tmp_path / "b.json").write_text("[]")
    (tmp_path / "c.json").write_text('["x"]')
    nested_json = "[" * 1100 + "]" * 1100
    (tmp_path / "d.json").write_text(f"[{nested_json}, null]")
    batch_df = text_batches.read_array_batch(spark, str(tmp_path))
    assert rows(batch_df) == list(
        enumerate(['{"a":2,"b":2.0}', "null", '"x"', nested_json, "null"], start=1)
    )


# These inputs are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "text", ["[1] [2]", "[1],[2]", "[NaN]", "['a']", '[{"a":1,"a":1}]', "{}"]
)
def test_malformed_json_array_fails_on_read(spark, tmp_path, text):
    (tmp_path / "a.json").write_text(text)
    with pytest.raises(Exception, match="not a JSON array"):
        text_batches.read_array_batch(spark, str(tmp_path))


def test_point_lookup_skips_non_matching_files(spark, tmp_path):
    unsorted_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "id", "md5(string(id)) AS key"
    )
    matched_df = write_table(
        unsorted_df, str(tmp_path / "table"), lookup_by="key"
    ).filter("key = md5('7')")
    assert [row.id for row in matched_df.collect()] == [7]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1000
    assert Folder(spark, tmp_path).size() < 1 << 20


@pytest.mark.parametrize(
    "merge_every, bucket_bytes", [(2, 400), (2, 1 << 20), (8, 1 << 20)]
)
def test_keyed_table_supports_upserts_deletes_and_time_travel(
    spark, tmp_path, monkeypatch, merge_every, bucket_bytes
):
    monkeypatch.setattr("tallybook.sources.versioned.BUCKET_BYTES", bucket_bytes)
    table = KeyedTable(spark, str(tmp_path), ["key"], merge_every=merge_every)
    table.commit(1, make_key_value_table(spark, a=1, b=1, c=1))
    table.commit(2, make_key_value_table(spark, a=None, b=0), delete_when="value <=> 0")
    table.commit(
        5,
        make_key_value_table(spark, d=5),
        replacing=make_key_value_table(spark, c=0, d=0),
    )
    table.commit(6, make_key_value_table(spark, b=6))
    assert rows(table.read()) == [("a", None), ("b", 6), ("d", 5)]
    assert rows(table.read(before=5)) == [("a", None), ("c", 1)]
    assert rows(table.read(make_key_value_table(spark, c=0, d=0).select("key"))) == [
        ("d", 5)
    ]
    assert rows(table.written_in(5)) == [("d", 5)]


def test_compacts_small_versions_without_rewriting_large_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallybook.sources.versioned.BUCKET_BYTES", 20_000)
    table = KeyedTable(spark, str(tmp_path), ["key"], merge_every=3)
    table.commit(
        0, spark.range(20_000).selectExpr("md5(string(id)) AS key", "0 AS value")
    )
    base_files = set(table.read().inputFiles())
    for version in range(1, 7):
        table.commit(version, make_key_value_table(spark, a=version))
    assert (
        len(set(table.read().inputFiles()) - base_files) == 2
        and table.read().count() == 20_001
    )
    matched_df = table.read(make_key_value_table(spark, a=0).select("key"))
    assert rows(matched_df) == [("a", 6)] and len(
        base_files & set(matched_df.inputFiles())
    ) == 1 < len(base_files)
    assert table.read(make_key_value_table(spark).select("key")).isEmpty()


def test_versions_are_committed_once_and_in_order(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(NotFound):
        table.read()
    table.commit(3, make_key_value_table(spark, a=1))
    table.commit(3, make_key_value_table(spark, a=2))
    with pytest.raises(InvalidRequest):
        table.commit(2, make_key_value_table(spark, a=3))
    assert rows(table.read()) == [("a", 1)]


def test_version_without_commit_marker_is_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    make_key_value_table(spark, lost=0).write.parquet(
        str(tmp_path / "part-000000000000-unfinished")
    )
    table.commit(0, make_key_value_table(spark, a=1))
    assert rows(table.read()) == [("a", 1)]


@pytest.mark.parametrize("place", ["tmp_path", "remote_path"])
def test_create_and_move_do_not_overwrite_existing_paths(spark, request, place):
    folder = Folder(spark, f"{request.getfixturevalue(place)}/a folder")
    assert folder.create_text("one/x.json", "first é")
    assert not folder.create_text("one/x.json", "second")
    assert folder.create_text("two/x.json", "third")
    assert not folder.move("two", "one")
    assert folder.move("one", "deep/down")
    assert folder.read_text("deep/down/x.json") == "first é"
    assert folder.find("*/*") == ["deep/down", "two/x.json"]


def test_oversized_file_is_hashed_as_stream(spark, settings, monkeypatch, tmp_path):
    monkeypatch.setattr("tallybook.sources.files.MAX_WHOLE_FILE_BYTES", 100)
    settings({"spark.sql.sources.binaryFile.maxLength": "100"})
    folder = Folder(spark, tmp_path / "a folder")
    contents = {"deep/large.gz": b"x" * 20_000_000, "small": b"y" * 100}
    for name, content in contents.items():
        folder.create_bytes(name, content)
    expected = [
        (name, hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    ]
    assert rows(hash_files(folder), "path", "sha256") == expected


def test_concurrent_record_updates_are_not_lost(spark, tmp_path):
    def increment_counter(_) -> None:
        VersionedRecord(Folder(spark, tmp_path), "counter").update(
            lambda old: {"n": old.get("n", 0) + 1}
        )

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(increment_counter, range(40)))
    revisions = sorted((tmp_path / "counter").iterdir())
    assert [json.loads(path.read_text())["n"] for path in revisions] == list(
        range(1, 41)
    )


def test_scratch_data_is_staged_in_checkpoint_dir_and_cleaned_up(spark):
    with scratch.staged(spark.range(3), "numbers") as staged_df:
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        file = Folder(spark, staged_df.inputFiles()[0])
        assert file.exists() and file.location.startswith(
            Folder(spark, checkpoint_dir).location
        )
    assert not file.exists() and Folder(spark, checkpoint_dir).exists()
