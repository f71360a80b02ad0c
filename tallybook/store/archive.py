"""Content-addressed archive of unmodified raw input batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallybook.errors import ChecksumMismatch, NotFound
from tallybook.operators.digests import Checksum, multiset_digest_expr, compute_checksum
from tallybook.operators.skew import with_global_row_number
from tallybook.sources.files import Folder
from tallybook.sources.parquet import write_table
from tallybook.sources.tables import ITEM_SCHEMA, read_items


class Archive:
    """Stores batches deduplicated by content, with the line numbers of the first submission.

    Resubmitting content with different line numbers adds a small line mapping table. Archived
    copies are never overwritten or deleted; even corrupt ones are kept for auditing.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def retain(self, items_df: DataFrame, checksum: Checksum | None = None) -> Checksum:
        """Archive (line, raw) and any other columns, or verify the copy if it already exists.

        Pass a precomputed `checksum` to avoid recomputing it and to skip the write when the
        content is already archived.
        """
        if not (checksum and self.folder.exists(checksum.raw_hash)):
            with self.folder.draft() as temp_dir:
                written_df = write_table(items_df, self.folder.path(temp_dir))
                checksum = checksum or compute_checksum(written_df)
                if self.folder.move(temp_dir, checksum.raw_hash):
                    return checksum
        if self.verify(checksum.raw_hash).numbering != checksum.numbering:
            self._retain_numbering(items_df, checksum)
        return checksum

    def verify(self, raw_hash: str) -> Checksum:
        """Recompute the archived copy's checksum and raise `ChecksumMismatch` if it differs."""
        actual = compute_checksum(self.unverified(raw_hash))
        if actual.raw_hash != raw_hash:
            raise ChecksumMismatch(
                f"retained input {raw_hash} no longer matches its checksum"
            )
        return actual

    def load(self, raw_hash: str, numbering: str | None = None) -> DataFrame:
        """Load verified items for parsing, using the given line numbering or the original one."""
        use_original_lines = numbering in (None, self.verify(raw_hash).numbering)
        items_df = read_items(self.spark, self.folder.path(raw_hash))
        if use_original_lines:
            return items_df
        if self.folder.exists(mapping_path := _line_mapping_path(raw_hash, numbering)):
            mapping_df = self.spark.read.parquet(self.folder.path(mapping_path))
            if (
                mapping_df.selectExpr(multiset_digest_expr("own_line")).first()[0]
                == numbering
            ):
                return items_df.join(mapping_df, "line").selectExpr(
                    "own_line AS line", "raw"
                )
        raise ChecksumMismatch(
            f"the lines of retained input {raw_hash} fail their checksum"
        )

    def item(
        self, raw_hash: str, line: int, numbering: str | None = None
    ) -> str | None:
        """Return the verified raw text of one input line."""
        row = self.load(raw_hash, numbering).filter(f"line = {line:d}").first()
        if row is None:
            raise NotFound(f"retained input {raw_hash} has no line {line}")
        return row.raw

    def unverified(
        self, raw_hash: str, schema: str | StructType = ITEM_SCHEMA
    ) -> DataFrame:
        """Read the archived copy without verifying its checksum."""
        if not self.folder.exists(raw_hash):
            raise NotFound(f"there is no retained input {raw_hash}")
        return self.spark.read.schema(schema).parquet(self.folder.path(raw_hash))

    def _retain_numbering(self, items_df: DataFrame, checksum: Checksum) -> None:
        mapping_path = _line_mapping_path(checksum.raw_hash, checksum.numbering)
        if self.folder.exists(mapping_path):
            return
        archived_df = with_global_row_number(
            self.unverified(checksum.raw_hash).select("line"), ["line"]
        )
        submitted_df = with_global_row_number(
            items_df.selectExpr("line AS own_line"), ["own_line"]
        )
        with self.folder.draft() as temp_dir:
            write_table(
                archived_df.join(submitted_df, "position"), self.folder.path(temp_dir)
            )
            self.folder.move(temp_dir, mapping_path)


def _line_mapping_path(raw_hash: str, numbering: str) -> str:
    """Return the line mapping path. The underscore prefix hides it from scans of the batch."""
    return f"{raw_hash}/_numberings/{numbering}"
