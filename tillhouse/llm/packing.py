"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each step sorts the pending pieces and the gaps (free space in each sequence) by descending size.
Best fit then reduces to bracket matching: a gap opens a bracket and a piece closes one, pairing
each piece with the smallest free gap it fits. Each range partition matches locally first. The
remaining rows are paired across partitions by nesting depth. Gaps then shrink for the next step.

A new sequence is opened only when the pending pieces provably cannot fit in the existing gaps.
"""

from functools import reduce
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.common import array_literal
from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_binary,
)
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    estimate_task_count,
    select_doc_texts,
)
from tillhouse.llm.tokenizing import make_document_encoder
from tillhouse.sources.scratch import staged

_ROWS_PER_RANGE = 1_000_000
_SWEEP_SCHEMA = "is_gap boolean, id long, size long, sequence_id long, depth long, range long, net long"


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only where the ids exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one piece
    containing only the end id. Every row is treated as a document, even if it is a duplicate or has
    no ``doc_id``. Empty input yields no pieces. Other columns are ignored.
    """
    encode = make_document_encoder(docs.sparkSession, tokenizer_file, end_id)

    def split_documents(batches: Batches) -> Batches:
        for doc_ids, ids, offsets in encode(batches):
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_indices = offsets_to_parent_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": to_binary(ids.astype("<u4"), bounds),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_doc_texts(docs), split_documents, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, adding or overwriting the ``sequence_id`` and ``offset`` columns.

    No sequence exceeds ``capacity``, and its pieces are contiguous from offset 0, longest first.
    Ties keep their input order, and duplicate rows are all placed. A row whose length is null or
    outside 1 to ``capacity`` gets nulls. Empty input produces empty output.
    """
    rows = staged(
        pieces.select(F.monotonically_increasing_id().alias("id"), F.struct("*"))
    )
    rows = rows.toDF("id", "row")
    sizes = rows.select("id", F.col("row.length").cast("long").alias("size"))
    assigned = _assign_sequences(
        sizes.filter(F.col("size").between(1, capacity)), capacity
    )

    cumulative_size = F.sum("size").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id")
    )
    placements = assigned.select(
        "id", "sequence_id", (cumulative_size - F.col("size")).alias("offset")
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    row = row.withField("offset", F.col("offset"))
    return rows.join(placements, "id", "left").select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)),
            "pieces.doc_id",
            "pieces.offset",
        )
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` to each piece (``id``, ``size``)."""
    spark = pieces.sparkSession
    null_sequence_id = F.lit(None).cast("long").alias("sequence_id")
    # State rows are either pieces or gaps. A gap's id is the id of its sequence.
    states = [
        pieces.select(F.lit(False).alias("is_gap"), "id", "size", null_sequence_id)
    ]
    num_sequences = 0
    while True:
        active = states[-1].filter(F.col("sequence_id").isNull())
        piece_counts, gaps = _count_by_size(active, capacity)
        if not piece_counts.any():
            return reduce(DataFrame.union, states).filter(
                F.col("sequence_id").isNotNull()
            )

        num_new = _min_additional_sequences(piece_counts, gaps)
        new_sequences = spark.range(
            num_sequences,
            num_sequences + num_new,
            1,
            estimate_task_count(spark, num_new, _ROWS_PER_RANGE),
        )
        active = active.union(
            new_sequences.select(F.lit(True), "id", F.lit(capacity), null_sequence_id)
        )
        num_sequences += num_new
        gaps[capacity] += num_new

        min_piece_size, max_piece_size = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        active = active.filter(F.col("size") >= min_piece_size)
        max_slots, total_slots = _plan_gap_splits(
            gaps, max_piece_size, int(piece_counts.sum())
        )
        num_rows = total_slots + int(piece_counts.sum())
        matched = _match_pieces_to_gaps(
            _split_gaps(active, max_piece_size, max_slots), num_rows
        )
        states.append(
            staged(_shrink_gaps(matched.union(active.filter("is_gap"))), num_rows)
        )


def _count_by_size(active: DataFrame, capacity: int) -> np.ndarray:
    """Return size histograms for pieces and for gaps."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in active.groupBy("is_gap", "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def _min_additional_sequences(piece_counts: np.ndarray, gaps: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed.

    For every size, the pieces at least that large must fit both by volume and by count.
    """
    sizes = np.arange(len(gaps))
    capacity = len(gaps) - 1
    volume_bound = np.cumsum(((piece_counts - gaps) * sizes)[::-1]).max() / capacity
    count_bound = max(
        (piece_counts[size:].sum() - gaps @ (sizes // size)) / (capacity // size)
        for size in np.flatnonzero(piece_counts)
    )
    return ceil(max(0, volume_bound, count_bound))


def _plan_gap_splits(
    gaps: np.ndarray, max_piece_size: int, num_pieces: int
) -> tuple[int, int]:
    """Return the slot limit per gap and the total slot count, aiming for one slot per piece."""
    slots_by_size = np.maximum(np.arange(len(gaps)) // max_piece_size, 1)
    max_slots = 1
    while (
        max_slots < slots_by_size[-1]
        and gaps[max_piece_size:]
        @ np.minimum(slots_by_size[max_piece_size:], max_slots)
        < num_pieces
    ):
        max_slots *= 2
    return max_slots, int(gaps @ np.minimum(slots_by_size, max_slots))


def _split_gaps(active: DataFrame, max_piece_size: int, max_slots: int) -> DataFrame:
    """Split large gaps into slots that each fit any piece, so a gap can take several per step."""
    num_slots = F.greatest(
        F.lit(1), F.least(F.lit(max_slots), F.floor(F.col("size") / max_piece_size))
    ).cast("int")
    last_slot_size = F.col("size") - (num_slots - 1) * max_piece_size
    sizes = F.array_append(
        F.array_repeat(F.lit(max_piece_size).cast("long"), num_slots - 1),
        last_slot_size,
    )
    return active.select("is_gap", "id", F.explode(sizes).alias("size"))


def _match_pieces_to_gaps(active: DataFrame, num_rows: int) -> DataFrame:
    """Return each piece with the ``sequence_id`` of its matched gap, or null if unmatched."""
    num_partitions = estimate_task_count(active.sparkSession, num_rows, _ROWS_PER_RANGE)
    order = [F.desc("size"), F.desc("is_gap"), F.asc("id")]
    sorted_rows = active.repartitionByRange(
        num_partitions, *order
    ).sortWithinPartitions(*order)
    local_results = staged(
        map_batches(sorted_rows, _sweep_range, _SWEEP_SCHEMA), num_rows
    )

    net_depths = dict(
        local_results.filter(F.col("net").isNotNull()).select("range", "net").collect()
    )
    start_depths = accumulate(
        (net_depths.get(i, 0) for i in range(max(net_depths, default=0))), initial=0
    )
    start_depth = F.get(array_literal(start_depths, "bigint"), "range")
    # Gaps and pieces alternate at each depth, with at most one of each unmatched per partition.
    depth_window = Window.partitionBy(F.col("depth") + start_depth).orderBy(
        "range", "is_gap"
    )
    is_unmatched = F.col("sequence_id").isNull()
    cross_partition_matches = local_results.filter(is_unmatched).withColumn(
        "sequence_id", F.lag("id").over(depth_window)
    )
    pieces = local_results.filter(~is_unmatched).union(
        cross_partition_matches.filter(~F.col("is_gap"))
    )
    return pieces.select("is_gap", "id", "size", "sequence_id")


def _sweep_range(batches: Batches) -> Batches:
    """Match pieces to gaps in one partition. Yield its pieces, unmatched gaps and net depth."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    is_gap = table["is_gap"].to_numpy()
    ids = table["id"].to_numpy()
    depth_after = np.cumsum(np.where(is_gap, 1, -1))
    depth = depth_after + ~is_gap

    order = np.argsort(depth, kind="stable")
    is_match = is_gap[order[:-1]] & (depth[order[:-1]] == depth[order[1:]])
    matched_gaps = order[:-1][is_match]
    matched_pieces = order[1:][is_match]
    sequence_ids = np.full(len(ids), -1)
    sequence_ids[matched_pieces] = ids[matched_gaps]

    output_rows = np.delete(np.arange(len(ids)), matched_gaps)
    yield pa.record_batch(
        {
            "is_gap": is_gap[output_rows],
            "id": ids[output_rows],
            "size": table["size"].to_numpy()[output_rows],
            "sequence_id": pa.array(
                sequence_ids[output_rows], mask=sequence_ids[output_rows] < 0
            ),
            "depth": depth[output_rows],
            "range": np.full(len(output_rows), TaskContext.get().partitionId()),
            "net": pa.array(
                np.full(len(output_rows), depth_after[-1]),
                mask=output_rows != output_rows[0],
            ),
        }
    )


def _shrink_gaps(df: DataFrame) -> DataFrame:
    """Reduce each gap by the total size of the pieces just assigned to its sequence."""
    assigned_size = F.when(F.col("sequence_id").isNotNull(), F.col("size")).otherwise(0)
    used_capacity = F.sum(assigned_size).over(
        Window.partitionBy(F.coalesce("sequence_id", "id"))
    )
    return df.withColumn(
        "size", F.col("size") - F.col("is_gap").cast("int") * used_capacity
    )
