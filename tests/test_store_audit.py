"""Test store audits on very large reports and directories, using synthetic files (some corrupt)."""

import json

import pytest

from tallybook.functions.oversized import MAX_BYTES, MAX_VALUE_BYTES
from tallybook.operators import store_audit
from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.scratch import checkpoint
from tests.samples import START, rows

TOTALS = {"booked_cents": 4, "captured_cents": 3, "refunded_cents": 1, "net_cents": 2}
SUMMARY = json.dumps({"fingerprint": "f", "can_publish": True, "totals": TOTALS})[1:]


@pytest.fixture
def runs(spark):
    history = [(run_id, "hash", "published", START, START) for run_id in "ab"]
    base_schema = "run_id string, raw_hash string, status string, created_at timestamp"
    return create_local_dataframe(
        spark, history, f"{base_schema}, updated_at timestamp"
    )


def files(spark, contents_by_path: dict[str, str]):
    files_df = create_local_dataframe(
        spark, list(contents_by_path.items()), "path string, text string"
    )
    return checkpoint(files_df).selectExpr(
        "path", "now() AS modified_at", "binary(text) AS content"
    )


def test_report_over_variant_size_limit_is_parsed_and_added_to_manifest(spark, runs):
    order_json = json.dumps({"order_id": "A", "note": "n" * 3000}) + ","
    num_copies = 141_000_000 // len(order_json)
    assert num_copies * len(order_json) > MAX_VALUE_BYTES
    paths = (
        "snapshots/a/report.json",
        "snapshots/b/report.json",
        "staging/b/report.json",
    )
    files_df = files(spark, dict.fromkeys(paths, f"{{}}], {SUMMARY}")).selectExpr(
        "* EXCEPT (content)",
        f"""concat(binary('{{"orders": [' || repeat('{order_json}', if(path LIKE '%/b/%', {num_copies}, 0))),
            content) AS content""",
    )
    assert rows(store_audit.build_overview(runs, files_df), "run_id", "net_cents") == [
        ("b", 2)
    ]
    assert (
        rows(store_audit.publication_history(runs, files_df), "run_id") == [("b",)] * 4
    )
    assert rows(store_audit.build_manifests(runs, files_df)[0], "run_id", "files") == [
        ("b", 1)
    ]


@pytest.mark.parametrize("padding", [0, MAX_BYTES])
def test_corrupt_report_is_rejected_at_any_size(spark, padding):
    def make_report(orders_json: str) -> str:
        return f'{{"orders": [{orders_json}],{" " * padding}{SUMMARY}'

    valid_reports = {
        "plain": make_report("1"),
        "deep": make_report("[" * 30_000 + "]" * 30_000),
    }
    corrupt_reports = {
        "cut": make_report("1")[:-1],
        "trailing": make_report("1") + "{}",
        "repeated": make_report('{"k": 1, "k": 1}'),
        "constant": make_report("NaN"),
        "retyped": make_report("1").replace('"net_cents": 2', '"net_cents": 2.0'),
    }
    contents_by_path = {
        f"staging/{name}/report.json": text
        for name, text in (valid_reports | corrupt_reports).items()
    }
    parsed_df = store_audit.parse_reports(
        files(spark, contents_by_path), "staging"
    ).filter("net_cents = 2")
    assert rows(parsed_df, "run_id") == [("deep",), ("plain",)]


@pytest.mark.parametrize("count", [10, 10_001])
def test_manifest_schema_is_independent_of_file_count(spark, runs, count):
    contents_by_path = {f"staging/a/{n}.parquet": "" for n in range(1, count)}
    contents_by_path["staging/a/report.json"] = "{" + SUMMARY
    headers_df, entries_df = store_audit.build_manifests(
        runs, files(spark, contents_by_path)
    )
    assert rows(headers_df, "run_id", "files") == [("a", count)]
    assert (entries_df.columns, entries_df.count()) == (
        ["run_id", "artifact", "sha256", "bytes"],
        count,
    )
