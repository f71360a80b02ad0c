"""Test that checksums are stable and avoid unnecessary collects and shuffles."""

from hashlib import sha256

from tallybook.operators.digests import compute_checksum
from tests.samples import make_raw_batch
from tests.shuffles import watched_shuffles

TEXTS = [None, *(f"item {n}" for n in range(2000))]


def expected_hash() -> str:
    def digest(text: str | None) -> str:
        return "null" if text is None else sha256(text.encode()).hexdigest()

    root_hash = digest(
        ",".join(f"{n:016X}{digest(text)}" for n, text in enumerate(TEXTS))
    )
    return digest(f"{len(TEXTS)}:{root_hash}")


def test_sparse_line_numbers_are_ranked_without_range_partitioning(
    spark, like_a_cluster
):
    raw_df = make_raw_batch(spark, TEXTS).selectExpr(
        "line * line - 50000 AS line", "raw"
    )
    with watched_shuffles() as shuffles:
        assert compute_checksum(raw_df).raw_hash == expected_hash()
    assert shuffles and all(
        shuffle.partitioning != "RangePartitioning" for shuffle in shuffles
    )
