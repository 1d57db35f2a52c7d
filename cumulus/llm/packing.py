"""Packing documents into training sequences of a fixed length.

Every document is tokenized and cut into pieces of at most one sequence.  How
the pieces are combined is decided on the histogram of their lengths alone,
which has one entry for each possible length however many documents there are.
The decision is a short list of :class:`Run` entries; Spark numbers the pieces
of each length and looks their places up in that list.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.bpe import load_bpe
from cumulus.llm.texts import slices
from cumulus.sources.storage import run_folder

#: Pieces numbered together by one window.
BLOCK_ROWS = 50_000


class Run(NamedTuple):
    """``count`` pieces of one length, from ``rank``, laid at ``offset`` in as many sequences from ``sequence``."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def tokenize_pieces(
    documents: DataFrame, rank_file: str, capacity: int, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut each document's ids, with ``end_id`` after them, into pieces.

    All pieces but the first have ``capacity`` ids.  A null text is empty and
    gives the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(rank_file)
        for batch in slices(batches, "text"):
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(bpe.encode(text or ""), np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Ways in which a length over half a sequence is filled up exactly by one or two others.

    ``histogram[n]`` counts the pieces of length ``n``; its last entry is the
    capacity.  Each row holds three lengths in falling order, 0 for none.
    """
    capacity = len(histogram) - 1
    present = np.flatnonzero(histogram[:capacity])
    a, b = np.meshgrid(present, np.append(0, present), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = capacity - a - b
    held = (2 * a > capacity) & (c >= b) & (c > 0)
    a, b, c = a[held], b[held], c[held]
    held = histogram[c] > 0
    return np.stack([a[held], c[held], b[held]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Repeat counts of at least 0 that come nearest to the histogram in squares.

    Accelerated projected gradient descent on the sparse pattern matrix.
    """
    if not len(patterns):
        return np.zeros(0)
    size = len(histogram)
    wanted = histogram.astype(float)
    wanted[0] = 0

    def lengths_used(x: np.ndarray) -> np.ndarray:
        used = np.bincount(patterns.ravel(), np.repeat(x, 3), size)
        used[0] = 0
        return used

    def slope(x: np.ndarray) -> np.ndarray:
        return (lengths_used(x) - wanted)[patterns].sum(axis=1)

    probe = np.ones(len(patterns))
    for _ in range(12):  # the largest eigenvalue bounds the step
        probe = lengths_used(probe)[patterns].sum(axis=1)
        top = np.linalg.norm(probe)
        probe /= top
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(ahead - slope(ahead) / (1.05 * top), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def whole_repeats(patterns: np.ndarray, fitted: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Round the fit, largest repeats first, using no piece twice."""
    left = histogram.astype(np.int64).copy()
    left[0] = np.iinfo(np.int64).max // 2
    repeats = np.zeros(len(patterns), np.int64)
    for i in np.argsort(-fitted, kind="stable"):
        if fitted[i] < 0.5:
            break
        pattern = patterns[i].tolist()
        count = min(int(np.rint(fitted[i])), *(int(left[n]) // pattern.count(n) for n in pattern))
        if count > 0:
            repeats[i] = count
            for length in pattern:
                left[length] -= count
    return repeats


def plan_runs(histogram: np.ndarray) -> list[Run]:
    """Place every piece of the histogram in as few sequences as we can.

    Patterns leave no room but can use up the short pieces that best fit needs, so
    the plan without them is made too, and the shorter one counts.
    """
    patterns = full_patterns(histogram)
    repeats = whole_repeats(patterns, fit_repeats(patterns, histogram), histogram)
    used = repeats > 0
    plans = [fill_sequences(histogram, patterns[used], repeats[used]), fill_sequences(histogram, patterns[:0], repeats[:0])]
    return min(plans, key=lambda plan: plan[1])[0]


def fill_sequences(histogram: np.ndarray, patterns: np.ndarray, repeats: np.ndarray) -> tuple[list[Run], int]:
    """Lay out the repeated patterns, then all other pieces by best fit; also counts the sequences."""
    capacity = len(histogram) - 1
    used = np.zeros(capacity + 1, np.int64)
    runs: list[Run] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, int(used[length]), count, sequence, offset))
        used[length] += count

    if histogram[capacity]:
        place(capacity, int(histogram[capacity]), 0, 0)
        sequences = int(histogram[capacity])
    for pattern, count in zip(patterns, repeats.tolist(), strict=True):
        offset = 0
        for length in pattern[pattern > 0].tolist():
            place(length, count, sequences, offset)
            offset += length
        sequences += count

    # Best fit, longest first: each goes where the least room is left over.
    open_runs: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    for length in range(capacity - 1, 0, -1):
        left = int(histogram[length] - used[length])
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, count = open_runs[room].pop()
                if count > left:
                    open_runs[room].append((sequence + left, count - left))
                elif not open_runs[room]:
                    del open_runs[room], rooms[at]
                taken = min(count, left)
            else:
                room, sequence, taken = capacity, sequences, -(-left // (capacity // length))
                sequences += taken
            place(length, taken, sequence, capacity - room)
            left -= taken
            if room > length:
                if room - length not in open_runs:
                    open_runs[room - length] = []
                    insort(rooms, room - length)
                open_runs[room - length].append((sequence, taken))
    return runs, sequences


def pack_documents(
    documents: DataFrame, rank_file: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids.

    Returns one row a piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Only documents longer than a sequence are cut.  An
    empty or null text still takes its end id's place, repeated rows are packed
    each, other columns are ignored, and an empty table gives an empty result.

    The histogram of lengths (at most ``capacity`` rows) and the list of runs
    made from it are all that passes through Spark's driver.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "packing")
    tokenize_pieces(documents, rank_file, capacity, end_id, id_column, text_column).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    # A length may be very common, so its pieces are numbered in blocks.
    blocks = max(1, pieces.count() // BLOCK_ROWS)
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).cast("int"))
    sizes = pieces.groupBy("length", "block").count()
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    order = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        pieces.withColumn("nth", F.row_number().over(order))
        .join(sizes, ["length", "block"])
        .withColumn("rank", F.col("before") + F.col("nth") - 1)
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    runs = np.array(sorted(plan_runs(histogram)), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(runs)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = runs[np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, side="right") - 1]
            columns = [*batch.columns[:-1], pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        look_up, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
