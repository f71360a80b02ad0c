"""Write manifests of per-file SHA-256 checksums and verify snapshots against them.

Large snapshots have too many files to list in one document, so `manifest/` is a table with one row
per file, hashed by Spark tasks. `manifest.json` holds the run metadata and file count.
"""

import json

from pyspark.sql import DataFrame

from tallybook.functions import exprs
from tallybook.jobs.report import Report
from tallybook.operators.store_audit import HASH_RESULT, with_path_components
from tallybook.sources.files import hash_files
from tallybook.sources.parquet import write_table
from tallybook.store.run import Run, now

HEADER_FILE = "manifest.json"
FILE_TABLE = "manifest"
_FILE_SCHEMA = "path string, bytes bigint, sha256 string"


def write_manifest(candidate: Report, run: Run) -> None:
    """Write the manifest for a completed candidate snapshot."""
    manifest_df = write_table(
        _hash_listed_files(candidate), candidate.folder.path(FILE_TABLE)
    )
    summary = candidate.figures()
    header = {
        "run_id": run.run_id,
        "raw_hash": run.raw_hash,
        "transform_version": summary["transform_version"],
        "business_fingerprint": summary["fingerprint"],
        "created_at": now(),
        "files": manifest_df.count(),
    }
    candidate.folder.create_text(HEADER_FILE, json.dumps(header))


def read_header(snapshot: Report) -> dict:
    """What manifest.json says."""
    return json.loads(snapshot.folder.read_text(HEADER_FILE))


def check_files(snapshot: Report) -> DataFrame:
    """Return `artifact`, both hashes and `result` for each file in the manifest or on disk."""
    manifest_df = snapshot.spark.read.schema(_FILE_SCHEMA).parquet(
        snapshot.folder.path(FILE_TABLE)
    )
    # Unreadable files are reported as missing.
    actual_df = _hash_listed_files(snapshot, ignoreCorruptFiles=True)
    artifact_expr = "regexp_extract(path, '^[^/.]*', 0) AS artifact"
    return (
        manifest_df.selectExpr("path", "sha256 AS expected")
        .join(actual_df.selectExpr("path", "sha256 AS observed"), "path", "full")
        .selectExpr(artifact_expr, "*", f"{HASH_RESULT} AS result")
    )


def check_artifacts(snapshot: Report) -> DataFrame:
    """Check that the files of each artifact (table or report) exactly match the manifest."""
    return (
        check_files(snapshot)
        .groupBy("artifact")
        .agg(*exprs("bool_and(result = 'ok') AS passed", "count(expected) AS files"))
    )


def check_completeness(files_df: DataFrame) -> DataFrame:
    """Check that each snapshot's file count in `files_df` matches its manifest header."""
    snapshots_df = (
        with_path_components(files_df)
        .filter("area = 'snapshots'")
        .withColumnRenamed("folder", "run_id")
    )
    expected_df = snapshots_df.filter(f"name = '{HEADER_FILE}'").selectExpr(
        "run_id", "from_json(string(content), 'files bigint').files AS listed"
    )
    actual_df = snapshots_df.filter(_is_listed("name")).groupBy("run_id").count()
    counts_df = actual_df.join(expected_df, "run_id", "full")
    return counts_df.selectExpr("run_id", "count <=> listed AS is_whole")


def _is_listed(path_col: str) -> str:
    return f"{path_col} <> '{HEADER_FILE}' AND {path_col} NOT LIKE '{FILE_TABLE}/%'"


def _hash_listed_files(report: Report, **options) -> DataFrame:
    return hash_files(report.folder, **options).filter(_is_listed("path"))
