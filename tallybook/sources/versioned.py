"""Versioned Parquet tables with idempotent commits for batch and streaming loads.

Each version writes only its changes to a new part directory, followed by a commit marker in
`commits` that lists the parts to read. Readers rely on the markers, so partial writes are never
visible and recommitting a version is a no-op. Files are never overwritten or deleted. Each table
supports one writer at a time.
"""

import uuid
from collections.abc import Sequence
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallybook.errors import NotFound, InvalidRequest
from tallybook.functions import exprs
from tallybook.operators.sieve import bloom_filter_by_keys
from tallybook.operators.skew import lookup_join
from tallybook.operators.unions import union_all
from tallybook.sources.files import Folder
from tallybook.sources.parquet import write_table
from tallybook.sources.record import VersionedRecord

# Target bucket size and maximum bucket count for each part of a keyed table.
BUCKET_BYTES = 2 << 20
MAX_BUCKETS = 1 << 16


class AppendTable:
    """An append-only table with exactly-once commits per version."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._commits = VersionedRecord(self.folder, "commits")

    def versions(self, after: int = -1) -> list[int]:
        """List committed versions above `after` in ascending order, skipping older markers."""
        versions_desc = (marker["version"] for marker in self._commits.history())
        return sorted(takewhile(lambda version: version > after, versions_desc))

    def has(self, version: int) -> bool:
        return version in self.versions(after=version - 1)

    def has_before(self, version: int) -> bool:
        return self._marker(before=version) is not None

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._commits.read().get("version", -1)

    def next_version(self) -> int:
        return self.last_version() + 1

    def commit(self, version: int, rows: DataFrame) -> None:
        """Commit `rows` as `version`. This is a no-op if the version already exists."""
        if version <= self.last_version():
            if self.has(version):
                return
            raise InvalidRequest(
                f"version {version} is out of order in {self.folder.location}"
            )
        changes = self._write(version, rows)
        marker = {
            "version": version,
            "schema": rows.schema.jsonValue(),
            "changes": changes,
        }
        marker |= self._layout(marker)
        self._commits.update(
            lambda latest: latest if latest.get("version") == version else marker
        )

    def read(self) -> DataFrame:
        """Read the rows from all committed versions."""
        return self._scan(
            self._latest(), [marker["changes"] for marker in self._commits.history()]
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows appended in `version`."""
        marker = self._latest(before=version + 1)
        if marker["version"] != version:
            raise NotFound(f"{self.folder.location} has no version {version}")
        return self._scan(marker, [marker["changes"]])

    def _layout(self, marker: dict) -> dict:
        """Return additional layout metadata for a new commit marker."""
        return {}

    def _write(self, version: int, rows: DataFrame, buckets: int = 1) -> dict:
        name = f"part-{version:012d}-{uuid.uuid4().hex}"
        part_dir = Folder(self.spark, self.folder.path(name))
        write_table(
            rows, part_dir.location, partition_by="bucket" if buckets > 1 else None
        )
        bucket_ids = [
            int(path.removeprefix("bucket=")) for path in part_dir.find("bucket=*")
        ]
        return {
            "folder": name,
            "bytes": part_dir.size(),
            "buckets": buckets,
            "filled": bucket_ids,
        }

    def _marker(self, before: int | None) -> dict | None:
        markers = self._commits.history()
        return next(
            (m for m in markers if before is None or m["version"] < before), None
        )

    def _latest(self, before: int | None = None) -> dict:
        if marker := self._marker(before):
            return marker
        raise NotFound(f"nothing has been committed to {self.folder.location}")

    def _scan(
        self, marker: dict, parts: list[dict], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        """Read `parts`, optionally pruning to `bucket_ids` (hashes modulo MAX_BUCKETS)."""
        folders = []
        for part in parts:
            scan_ids = (
                part["filled"]
                if bucket_ids is None
                else [n % part["buckets"] for n in bucket_ids]
            )
            subdirs = [
                f"/bucket={n}" for n in set(part["filled"]).intersection(scan_ids)
            ]
            folders += [
                part["folder"] + name
                for name in (subdirs if part["buckets"] > 1 else [""])
            ]
        reader = self.spark.read.schema(StructType.fromJson(marker["schema"]))
        return reader.parquet(*map(self.folder.path, folders))


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key and versioned upserts and deletes.

    Reads return the latest row per key. Large parts are hash-bucketed by `lookup`, the leading
    key columns used for lookups, which enables bucket pruning. The most recent parts are compacted
    once their total size reaches `merge_every` times that of the oldest among them. This limits
    write amplification: a row is rewritten only each time the table grows by that factor.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        lookup_cols: Sequence[str] = (),
        merge_every: int = 8,
    ):
        super().__init__(spark, location)
        self.key = list(key)
        self.lookup = list(lookup_cols or key)
        self.merge_every = merge_every

    def commit(
        self,
        version: int,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        delete_when: str = "false",
    ) -> None:
        """Upsert `rows`, deleting those matching `delete_when` and keys only in `replacing`."""
        changes_df = rows.selectExpr("*", f"NOT ({delete_when}) AS _present")
        if replacing is not None:
            changes_df = union_all(
                changes_df, replacing.selectExpr(*self.key, "false AS _present")
            )
        super().commit(version, changes_df.selectExpr("*", f"{version}L AS _version"))

    def read(
        self, keys_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current rows, or the table state prior to version `before`.

        If `keys_df` is given, return only matching rows. It must contain the lookup columns and may
        include other key columns. Filtering happens before versions are merged, and for large
        tables a Bloom filter drops nearly all unmatched rows before the shuffle.
        """
        marker, bucket_ids = self._latest(before), None
        is_bucketed = any(part["buckets"] > 1 for part in marker["parts"])
        if keys_df is not None and is_bucketed:
            buckets_df = keys_df.selectExpr(self._bucket(MAX_BUCKETS)).distinct()
            bucket_ids = buckets_df.toArrow()["bucket"].to_pylist()
        df = self._scan(marker, marker["parts"], bucket_ids)
        data_cols = [
            name for name in df.columns if name not in ("_present", "_version")
        ]
        if keys_df is not None:
            # Use an inner join with the Bloom filter, as Spark would push a semi join below it.
            df, how = (
                (bloom_filter_by_keys(df, keys_df), "inner")
                if is_bucketed
                else (df, "left_semi")
            )
            df = lookup_join(df, keys_df.distinct(), keys_df.columns, how)
        if len(marker["parts"]) > 1 or is_bucketed:
            df = self._newest(df)
        return df.filter("_present").selectExpr(*data_cols)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows upserted in `version`."""
        return (
            super().written_in(version).filter("_present").drop("_present", "_version")
        )

    def superseded_by(self, version: int, rows: DataFrame) -> DataFrame:
        """Look up the keys of `rows` prior to `version`; empty for the first version."""
        if not self.has_before(version):
            return rows.limit(0)
        return self.read(rows.selectExpr(*self.key), before=version)

    def _layout(self, marker: dict) -> dict:
        parts = [*self._commits.read().get("parts", []), marker["changes"]]
        sizes = [max(part["bytes"], BUCKET_BYTES) for part in reversed(parts)]
        eligible = [
            n
            for n, total in enumerate(accumulate(sizes))
            if total >= self.merge_every * sizes[n]
        ]
        to_compact = parts[-1 - max(eligible, default=0) :]
        target_buckets = sum(part["bytes"] for part in to_compact) // BUCKET_BYTES
        buckets = min(MAX_BUCKETS, 1 << (target_buckets // 2).bit_length())
        if len(to_compact) == buckets == 1:
            return {"parts": parts}

        df = self._scan(marker, to_compact)
        if len(to_compact) > 1:
            df = self._newest(df)
        if to_compact == parts:
            df = df.filter("_present")
        if buckets > 1:
            df = df.selectExpr("*", self._bucket(buckets)).hint("rebalance", "bucket")
            df = df.sortWithinPartitions("bucket", *self.key)
        return {
            "parts": [
                *parts[: -len(to_compact)],
                self._write(marker["version"], df, buckets),
            ]
        }

    def _bucket(self, buckets: int) -> str:
        return f"pmod(xxhash64({', '.join(self.lookup)}), {buckets}) AS bucket"

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_cols = ", ".join(name for name in rows.columns if name not in self.key)
        latest_expr = (
            f"max_by(struct({value_cols}), struct(_version, _present)) AS newest"
        )
        return (
            rows.groupBy(*self.key)
            .agg(*exprs(latest_expr))
            .selectExpr(*self.key, "newest.*")
        )
