"""Audit a publication store using its runs table and a (path, content) table of its files.

Paths are `staging/<run>/<name>`, `snapshots/<run>/<name>`, and `raw/<hash>.json` or
`raw/<hash>/<name>`. Any file may be corrupt, so these functions tolerate malformed content. They
never delete files. Content is hashed or parsed in the scan stage to keep shuffles small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybook.functions import exprs, json_text, money
from tallybook.functions.json_text import member, strict_cast
from tallybook.functions.oversized import with_parsed
from tallybook.operators.skew import lookup_join, with_global_row_number
from tallybook.operators.unions import combine_single_rows, union_all
from tallybook.sources.scratch import checkpoint
from tallybook.sources.text_batches import explode_json_array

# A file's verification result, based on its `expected` and `observed` hash columns.
HASH_RESULT = """CASE WHEN expected IS NULL THEN 'unlisted' WHEN observed IS NULL THEN 'missing'
    WHEN observed = expected THEN 'ok' ELSE 'mismatch' END"""

_IS_PUBLISHED = "status = 'published'"


def with_path_components(files: DataFrame) -> DataFrame:
    """Split each path into `area`, `folder` and `name` columns, and add `bytes` if missing."""
    if "bytes" not in files.columns:
        files = files.selectExpr("*", "bigint(nvl(octet_length(content), 0)) AS bytes")
    parts = "split(path, '/', 3)"
    return files.selectExpr(
        "*",
        *(
            f"get({parts}, {i}) AS {part}"
            for i, part in enumerate(("area", "folder", "name"))
        ),
    )


def find_orphan_snapshots(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return snapshot folders that have no matching published run."""
    folders = (
        with_path_components(files)
        .filter("area = 'snapshots'")
        .groupBy("folder")
        .agg(
            *exprs(
                "count(*) AS files",
                "sum(bytes) AS bytes",
                "max(modified_at) AS last_modified_at",
            )
        )
    )
    return (
        folders.join(
            runs.selectExpr("run_id AS folder", "status AS run_status"),
            "folder",
            "left",
        )
        .filter("run_status IS DISTINCT FROM 'published'")
        .selectExpr("folder", "run_status", "files", "bytes", "last_modified_at")
    )


def parse_reports(files: DataFrame, area: str) -> DataFrame:
    """Extract the summary fields from each run's report.json, regardless of file size.

    Fields with the wrong type become null.
    """
    fields = {
        "fingerprint": "STRING",
        "transform_version": "STRING",
        "can_publish": "BOOLEAN",
        "accepted_count": "BIGINT",
        "duplicate_count": "BIGINT",
        **{f"totals.{metric}": "BIGINT" for metric in money.METRICS},
    }
    field_exprs = ", ".join(
        f"{strict_cast(member('document', path), sql_type)} AS {path.removeprefix('totals.')}"
        for path, sql_type in fields.items()
    )
    # The single-row generator blocks predicate pushdown, which would re-parse the report.
    documents = _parse_json_files(
        files, area, "report.json", ".".join(fields).split(".")
    )
    return documents.selectExpr("run_id", f"inline(array(struct({field_exprs})))")


def build_overview(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row with the active run, its metrics, the latest status and the orphan count."""
    state = checkpoint(
        runs.selectExpr(
            f"max_by(run_id, struct(updated_at, run_id)) FILTER (WHERE {_IS_PUBLISHED}) AS run_id",
            f"max(updated_at) FILTER (WHERE {_IS_PUBLISHED}) AS published_at",
            "max_by(status, struct(created_at, run_id)) AS latest_status",
        )
    )
    report_path = state.selectExpr(
        "concat('snapshots/', run_id, '/report.json')"
    ).scalar()
    return combine_single_rows(
        state,
        parse_reports(files.filter(col("path") == report_path), "snapshots").drop(
            "run_id"
        ),
        find_orphan_snapshots(runs, files).selectExpr("count(*) AS orphans"),
    ).selectExpr(
        "run_id",
        "published_at",
        "fingerprint",
        "accepted_count",
        "duplicate_count",
        *money.METRICS,
        "latest_status",
        "orphans",
    )


def compare_totals(pairs: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Compare each pair of `before` and `after` report structs, unpivoted to one row per metric."""
    stack_args = ", ".join(
        f"'{name}', before.{name}, after.{name}" for name in money.METRICS
    )
    return pairs.selectExpr(
        "*",
        f"stack({len(money.METRICS)}, {stack_args}) AS (metric, before_cents, after_cents)",
    ).selectExpr(
        *passthrough_columns,
        "metric",
        "before_cents",
        "after_cents",
        "after_cents - before_cents AS difference",
        "before.fingerprint = after.fingerprint AS same_business_result",
    )


def publication_history(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Compare the totals of consecutive publications, skipping those with unreadable reports."""
    summary_columns = ("fingerprint", *money.METRICS)
    valid_reports = (
        parse_reports(files, "snapshots")
        .dropna(subset=summary_columns)
        .join(runs.filter(_IS_PUBLISHED), "run_id")
        .selectExpr(
            "run_id", "updated_at", f"struct({', '.join(summary_columns)}) AS after"
        )
    )
    ranked = with_global_row_number(checkpoint(valid_reports), ["updated_at", "run_id"])
    previous = ranked.selectExpr(
        "position + 1 AS position", "run_id AS previous_run_id", "after AS before"
    )
    compared = compare_totals(
        ranked.join(previous, "position"), ["run_id", "previous_run_id"]
    )
    return compared.selectExpr("run_id", "metric", "* EXCEPT (run_id, metric)")


def verify_snapshots(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Verify each published run's files against its manifest and its raw input against its hash."""
    artifacts = json_text.members(member("document", "artifacts"))
    artifacts = f"transform_keys({artifacts}, (file, hash) -> {json_text.strip_markers('file')})"
    manifests = _parse_json_files(files, "snapshots", "manifest.json").selectExpr(
        "run_id",
        f"transform_values({artifacts}, (file, hash) -> {strict_cast('hash', 'STRING')}) AS listed",
    )
    published = checkpoint(
        runs.filter(_IS_PUBLISHED)
        .join(manifests, "run_id", "left")
        .selectExpr(
            "run_id",
            "raw_hash",
            "listed",
            "concat('snapshots/', run_id, '/') AS home",
            "forall(map_values(listed), hash -> hash IS NOT NULL) IS TRUE AS usable",
        )
    )
    verifiable = published.filter("usable")
    data_files = with_path_components(files).filter(
        "area = 'snapshots' AND name <> 'manifest.json'"
    )
    paths_to_verify = union_all(
        published.selectExpr(
            "run_id",
            "concat('raw/', raw_hash, '.json') AS path",
            "raw_hash AS expected",
        ),
        verifiable.selectExpr(
            "run_id", "home", "explode(listed) AS (name, expected)"
        ).selectExpr("run_id", "concat(home, name) AS path", "expected"),
        lookup_join(
            data_files.selectExpr("folder AS run_id", "path"),
            verifiable.select("run_id"),
            ["run_id"],
            "left_semi",
        ),
        published.filter("NOT usable").selectExpr(
            "run_id",
            "concat(home, 'manifest.json') AS path",
            "'no_manifest' AS verdict",
        ),
    )
    expected_hashes = paths_to_verify.groupBy("run_id", "path").agg(
        *exprs("max(expected) AS expected", "max(verdict) AS verdict")
    )
    non_staging_files = files.filter("path NOT LIKE 'staging/%'")
    observed_hashes = non_staging_files.selectExpr(
        "path", "sha2(content, 256) AS observed"
    )
    return lookup_join(expected_hashes, observed_hashes, ["path"], "left").selectExpr(
        "run_id",
        "path",
        "expected",
        "observed",
        f"nvl(verdict, {HASH_RESULT}) AS result",
    )


def build_manifests(runs: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build manifests for complete staged runs that passed their checks and have no manifest yet.

    Returns (headers, entries): one header row per run, however large, and one entry row per file.
    """
    staged_files = checkpoint(
        with_path_components(files)
        .filter("area = 'staging'")
        .selectExpr(
            "folder AS run_id",
            "name AS artifact",
            "sha2(content, 256) AS sha256",
            "bytes",
        )
    )
    needs_manifest = (
        "bool_and(sha256 IS NOT NULL AND artifact <> 'manifest.json') AS unsealed"
    )
    headers = checkpoint(
        staged_files.groupBy("run_id")
        .agg(*exprs(needs_manifest, "count(*) AS files"))
        .join(parse_reports(files, "staging"), "run_id")
        .filter("unsealed AND can_publish AND fingerprint IS NOT NULL")
        .join(runs, "run_id")
        .selectExpr(
            "run_id",
            "raw_hash",
            "transform_version",
            "fingerprint AS business_fingerprint",
            "current_timestamp() AS created_at",
            "files",
        )
    )
    return headers, lookup_join(
        staged_files, headers.select("run_id"), ["run_id"], "left_semi"
    )


def parse_retained_items(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Explode each run's input JSON array into numbered items, or one status row if rejected.

    Only files referenced by a run are parsed. A single task splits each file, and its elements are
    then repartitioned for serialization, which dominates the cost.
    """
    raw_files = files.filter(
        "path LIKE 'raw/%.json' AND content IS NOT NULL"
    ).selectExpr("substr(path, 5, length(path) - 9) AS raw_hash", "content")
    text_expr = json_text.utf8_text("content")
    run_inputs = (
        runs.select("raw_hash")
        .distinct()
        .join(raw_files, "raw_hash", "left")
        .selectExpr("raw_hash", "sha2(content, 256) = raw_hash AS intact", "content")
        .selectExpr("raw_hash", "intact", f"if(intact, {text_expr}, NULL) AS text")
    )
    status_expr = """CASE WHEN intact IS NULL THEN 'missing' WHEN NOT intact THEN 'mismatch'
        WHEN index IS NULL THEN 'no_items' ELSE 'verified' END"""
    return explode_json_array(run_inputs).selectExpr(
        "raw_hash",
        "nvl(index + 1L, 0) AS line",
        f"{status_expr} AS status",
        f"{strict_cast(member('element', 'event_id'), 'STRING')} AS event_id",
        f"{json_text.canonical_json('element')} AS item",
    )


def build_retention_plan(
    runs: DataFrame, files: DataFrame, days: int = 30
) -> DataFrame:
    """Assign each file a retention action: 'keep', 'review' or 'expire'.

    Keeps all files of the active run, unfinished runs, and runs updated within `days` of the latest
    update. Of the rest, files with no run and unpublished snapshots need manual review.
    """
    latest_state = runs.selectExpr(
        "struct(max(updated_at) AS updated_at,"
        f" max_by(run_id, struct(updated_at, run_id)) FILTER (WHERE {_IS_PUBLISHED}) AS active)"
    )
    is_retained = f"""run_id <=> newest.active OR status IN ('queued', 'running')
        OR updated_at >= newest.updated_at - INTERVAL {24 * days} HOURS"""
    owners = (
        runs.withColumn("newest", latest_state.scalar())
        .selectExpr(
            "stack(2, false, run_id, true, raw_hash) AS (is_input, owner)",
            f"{is_retained} AS retained",
            f"{_IS_PUBLISHED} AS published",
        )
        .groupBy("is_input", "owner")
        .agg(
            *exprs(
                "count(*) AS runs",
                "bool_or(retained) AS retained",
                "bool_or(published) AS published",
            )
        )
    )
    files_with_owner = with_path_components(files).selectExpr(
        "path",
        "area",
        "bytes",
        "area = 'raw' AS is_input",
        """CASE WHEN area NOT IN ('raw', 'staging', 'snapshots') THEN NULL
            WHEN name IS NOT NULL THEN folder
            WHEN path LIKE 'raw/%.json' THEN left(folder, length(folder) - 5) END AS owner""",
    )
    action_expr = """CASE WHEN retained THEN 'keep'
        WHEN runs IS NULL OR area = 'snapshots' AND NOT published THEN 'review' ELSE 'expire' END"""
    return lookup_join(
        files_with_owner, owners, ["is_input", "owner"], "left"
    ).selectExpr("path", f"{action_expr} AS action", "nvl(runs, 0) AS runs", "bytes")


def _parse_json_files(
    files: DataFrame, area: str, name: str, only: list[str] | None = None
) -> DataFrame:
    """Parse each run's `name` file into `document`, or null if it is not strict UTF-8 JSON.

    Files of any size are supported if `only` lists every key that will be read.
    """
    texts = (
        with_path_components(files)
        .filter(f"area = '{area}' AND name = '{name}'")
        .selectExpr("folder AS run_id", f"{json_text.utf8_text('content')} AS text")
    )
    document_expr = (
        f"if(oversized, parsed, {json_text.parse_exact('text')}) AS document"
    )
    return with_parsed(texts, "text", only).selectExpr("run_id", document_expr)
