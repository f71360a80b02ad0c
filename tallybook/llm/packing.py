"""Pack documents into training sequences using best-fit bin packing in bulk-synchronous rounds.

Each round range-sorts the unassigned pieces together with the gaps (the remaining capacity of each
open sequence) by descending size. In that order, each gap is pushed onto a stack and each piece
pops the top one: the smallest available gap that fits it. Pieces competing for a gap are assigned
by rank, with later ones taking the next smallest. The stack is never materialized. Its height is a
running sum, and a piece's gap is the preceding row at the same height. Each gap then shrinks by the
length assigned to it, and the next round handles the rest. A corpus takes about ten rounds.
"""

from collections import Counter
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.functions import exprs
from tallybook.llm.arrays import lengths_to_bounds, segment_ids, to_lists
from tallybook.llm.documents import texts
from tallybook.llm.tasks import Columns, map_chunks
from tallybook.llm.tokens import Vocabulary, compute_checksums
from tallybook.llm.workspace import save
from tallybook.operators.skew import with_running_sums
from tallybook.sources.scratch import scratch_folder

CAPACITY = 4096

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
# Approximate limit on the number of slots generated per unassigned piece in each round.
_PLACES_PER_PIECE = 4


def pack(
    docs: DataFrame,
    capacity: int = CAPACITY,
    vocabulary: Vocabulary = Vocabulary(),
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are doc_id, piece, start, length, ids_crc32, ids (if `with_ids`), sequence_id and
    offset. Only documents longer than `capacity` tokens are split, into full pieces and a
    remainder. `start` is the piece's position in its document and `offset` its position in its
    sequence, where pieces are contiguous from 0. A null or empty text is a single EOS token. Every
    row is packed, including duplicates.
    """
    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    pieces = map_chunks(
        texts(docs), partial(_split_documents, vocabulary, capacity), schema
    )
    with scratch_folder(docs.sparkSession) as folder:
        keyed_pieces = pieces.selectExpr(
            "*", "monotonically_increasing_id() AS piece_id"
        )
        keyed_pieces = save(keyed_pieces, "pieces", folder)
        assignments = best_fit(
            keyed_pieces.select("piece_id", "length"), capacity, folder
        )
        packed = keyed_pieces.join(assignments, "piece_id").select(
            *pieces.columns, "sequence_id", "offset"
        )
        return save(packed, "packed")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces packed using `with_ids` into rows of (sequence_id, ids, piece offsets)."""
    return (
        packed.groupBy("sequence_id")
        .agg(*exprs("sort_array(collect_list(struct(offset, ids))) AS pieces"))
        .selectExpr(
            "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS offsets"
        )
    )


def best_fit(pieces: DataFrame, capacity: int, folder: str | None = None) -> DataFrame:
    """Assign a sequence_id and offset to each piece.

    Each input row must have a unique piece_id and a length from 1 to `capacity`.
    """
    spark = pieces.sparkSession
    # Unassigned pieces have a null sequence_id, gaps have a null piece_id, and assignments set both.
    state = pieces.selectExpr(
        "piece_id",
        "bigint(NULL) AS sequence_id",
        "length AS size",
        "bigint(NULL) AS offset",
    )
    round_states, n_sequences = [state.limit(0)], 0
    while True:
        pending = state.filter("offset IS NULL").drop("offset")
        piece_counts, gap_counts = _size_histograms(pending)
        if not piece_counts:
            break
        n_new = _min_additional_sequences(piece_counts, gap_counts, capacity)
        new_sequences = spark.range(n_sequences, n_sequences + n_new).selectExpr(
            "NULL", "id", f"{capacity}L"
        )
        candidates = pending.union(new_sequences).filter(f"size >= {min(piece_counts)}")
        max_slots = -(
            -_PLACES_PER_PIECE * piece_counts.total() // (gap_counts.total() + n_new)
        )
        matched = _match_pieces_to_gaps(candidates, max(piece_counts), max_slots)
        state = save(_assign_offsets(matched, capacity), "round", folder)
        round_states.append(state)
        n_sequences += n_new
    assignments = reduce(DataFrame.union, round_states).filter("offset IS NOT NULL")
    return assignments.select("piece_id", "sequence_id", "offset")


def _split_documents(
    vocabulary: Vocabulary, capacity: int, batch: pa.RecordBatch
) -> Columns:
    ids, bounds = vocabulary.encode(batch["text"])
    first_piece_indices = lengths_to_bounds(-(-np.diff(bounds) // capacity))
    row_indices = segment_ids(first_piece_indices)
    piece_indices = np.arange(len(row_indices)) - first_piece_indices[row_indices]
    piece_bounds = np.append(bounds[row_indices] + piece_indices * capacity, len(ids))
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": np.diff(piece_bounds),
        "ids_crc32": compute_checksums(ids, piece_bounds),
        "ids": to_lists(ids.view(np.int32), piece_bounds),
    }


def _size_histograms(pending: DataFrame) -> tuple[Counter, Counter]:
    """Count unassigned pieces and gaps by size, excluding gaps too small for any piece."""
    counts = pending.selectExpr("sequence_id IS NULL AS waits", "size").groupBy(
        "waits", "size"
    )
    counts = counts.count().toArrow().to_pydict()
    rows = list(zip(counts["waits"], counts["size"], counts["count"]))
    piece_counts = Counter({size: count for is_piece, size, count in rows if is_piece})
    min_length = min(piece_counts, default=0)
    return piece_counts, Counter(
        {size: n for is_piece, size, n in rows if not is_piece and size >= min_length}
    )


def _min_additional_sequences(
    piece_counts: Counter, gap_counts: Counter, capacity: int
) -> int:
    """Return a lower bound on the number of additional sequences needed.

    For each length, the pieces at least that long need one slot of that length each, and enough
    free capacity for all their tokens in gaps of at least that size.
    """
    sizes = np.array(list(gap_counts), np.int64)
    counts = np.array(list(gap_counts.values()), np.int64)
    lower_bound = n_pieces = n_tokens = 0
    for length in sorted(piece_counts, reverse=True):
        n_pieces = n_pieces + piece_counts[length]
        n_tokens = n_tokens + piece_counts[length] * length
        n_slots = (sizes // length) @ counts
        free_capacity = (sizes * (sizes >= length)) @ counts
        slot_bound = -((n_slots - n_pieces) // (capacity // length))
        lower_bound = max(
            lower_bound, slot_bound, -((free_capacity - n_tokens) // capacity)
        )
    return int(lower_bound)


def _match_pieces_to_gaps(
    pending: DataFrame, max_length: int, max_slots: int
) -> DataFrame:
    """Return the pending rows with sequence_id set on each piece that was matched to a gap.

    A gap that fits the longest unassigned piece several times gets that many slots, up to
    `max_slots`.
    """
    slots_expr = f"if(piece_id IS NULL, greatest(1, least(size DIV {max_length}, {max_slots})), 1)"
    exploded = pending.selectExpr(
        "*",
        "-2 * size - int(piece_id IS NULL) AS turn",
        "nvl(piece_id, sequence_id) AS rank",
        f"explode(sequence(1, {slots_expr})) AS place",
    )
    with_height = with_running_sums(
        exploded, [], ["turn", "rank", "place"], height="if(piece_id IS NULL, 1, -1)"
    )
    # Each stack height has at most one gap and one piece per size, so window partitions stay small.
    stack_top_expr = "lag(sequence_id) OVER (PARTITION BY height + int(piece_id IS NOT NULL) ORDER BY turn)"
    return with_height.selectExpr(
        "piece_id",
        f"nvl(sequence_id, {stack_top_expr}) AS sequence_id",
        "size",
        "place",
    ).filter("place = 1")


def _assign_offsets(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to matched pieces and subtract their lengths from their gaps."""
    rows = matched.selectExpr(
        "*", "if(sequence_id IS NULL, piece_id, NULL) AS unmatched"
    )
    window_spec = "PARTITION BY sequence_id, unmatched ORDER BY piece_id NULLS FIRST"
    frame_prefix = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    free_capacity_expr = "sum(if(piece_id IS NULL, size, -size))"
    return rows.selectExpr(
        "*",
        f"{free_capacity_expr} OVER ({frame_prefix} 1 PRECEDING) AS room_before",
        f"{free_capacity_expr} OVER ({frame_prefix} UNBOUNDED FOLLOWING) AS room_after",
    ).selectExpr(
        "piece_id",
        "sequence_id",
        "if(piece_id IS NULL, room_after, size) AS size",
        f"{capacity} - room_before AS offset",
    )
