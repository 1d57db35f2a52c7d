"""Document fingerprints that tell by how much two versions differ.

A text is cut into short passages at line ends and at places that depend on
the words there, so that an edit changes only the passages it touches.  The
fingerprint is an invertible Bloom lookup table of the passages: two of them
can be subtracted, and peeling the difference gives back the digests of the
passages that only one version has.  When a difference is too large for the
table, larger tables are tried.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.ranges import range_bounds, range_index
from cumulus.llm.texts import WHITE_SPACE, Hasher, mix, slices, utf8, word_bounds

#: Cells of the published fingerprint; each passage is kept in three of them.
CELLS = 24
#: Words in a passage, on average.
PASSAGE_WORDS = 6
#: Documents sorted together.
RANGE_ROWS = 4096


def passage_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for each passage of each text, and each text's range in them.

    The first time a text has a passage, the key is the passage's digest.  Each
    repeat adds a hash of how often the text had it before, so that repeated
    passages count as often as they occur.
    """
    data, offsets = utf8(texts)
    starts, ends, ranges = word_bounds(data, offsets, WHITE_SPACE)
    if not len(starts):
        return np.zeros(0, np.uint64), ranges
    hasher = Hasher(data)
    last = hasher(starts, ends) % np.uint64(PASSAGE_WORDS) == 0
    after = np.minimum(ends, len(data) - 1)
    last |= data[after] == 10
    last[ranges[1:][ranges[1:] > 0] - 1] = True
    closing = np.flatnonzero(last)
    opening = np.append(0, closing[:-1] + 1)
    digests = hasher(starts[opening], ends[closing])
    owner = np.searchsorted(ranges, opening, side="right") - 1
    order = np.lexsort((digests, owner))
    same = np.zeros(len(order), bool)
    same[1:] = (digests[order][1:] == digests[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    place = np.arange(len(order))
    nth = np.empty(len(order), np.uint64)
    nth[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return digests + mix(nth), np.searchsorted(opening, ranges)


class Tables:
    """Lookup tables of equal size for many sets of keys at once."""

    def __init__(self, sets: int, cells: int):
        self.cells = cells
        self.counts = np.zeros(sets * cells, np.int64)
        self.keys = np.zeros(sets * cells, np.uint64)
        self.checks = np.zeros(sets * cells, np.uint64)

    def add(self, owner: np.ndarray, keys: np.ndarray, times: np.ndarray | int = 1) -> None:
        """Add keys (or take them away, ``times`` -1) to the tables of their owners."""
        third = np.uint64(self.cells // 3)
        signed = np.broadcast_to(np.asarray(times, np.int64), keys.shape)
        factor = signed.astype(np.uint64)
        checks = _check(keys) * factor
        for k in range(3):
            at = owner * self.cells + (mix(keys + np.uint64(k + 1)) % third).astype(np.int64) + k * int(third)
            np.add.at(self.counts, at, signed)
            np.add.at(self.keys, at, keys * factor)
            np.add.at(self.checks, at, checks)

    def peel(self, sets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover the keys: owner, key and sign of each, and which sets are complete."""
        found = []
        while True:
            lone = np.flatnonzero(np.abs(self.counts) == 1)
            sign = self.counts[lone]
            keys = self.keys[lone] * sign.astype(np.uint64)
            pure = self.checks[lone] == _check(keys) * sign.astype(np.uint64)
            owner, keys, sign = lone[pure] // self.cells, keys[pure], sign[pure]
            if not len(keys):
                break
            order = np.lexsort((keys, owner))
            owner, keys, sign = owner[order], keys[order], sign[order]
            first = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))
            owner, keys, sign = owner[first], keys[first], sign[first]
            self.add(owner, keys, -sign)
            found.append((owner, keys, sign))
        left = (self.counts != 0) | (self.keys != 0)
        complete = ~left.reshape(sets, self.cells).any(axis=1)
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), complete
        return *(np.concatenate(x) for x in zip(*found, strict=True)), complete


def _check(keys: np.ndarray) -> np.ndarray:
    return mix(keys ^ np.uint64(0xD1B54A32D192ED03))


def _members(ranges: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys of some sets, and which of these sets each belongs to."""
    sizes = ranges[sets + 1] - ranges[sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(ranges[sets], sizes) + within, owner


def differences(
    keys: np.ndarray, ranges: np.ndarray, left: np.ndarray, right: np.ndarray, cells: int = CELLS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages in which the sets ``left[i]`` and ``right[i]`` differ.

    Returns pair, key and sign (1: only in the left) of each.  Pairs that do
    not peel are tried again with four times the cells.
    """
    out = []
    todo = np.arange(len(left))
    while len(todo):
        tables = Tables(len(todo), cells)
        for side, times in ((left, 1), (right, -1)):
            at, owner = _members(ranges, side[todo])
            tables.add(owner, keys[at], times)
        owner, key, sign, complete = tables.peel(len(todo))
        held = complete[owner]
        out.append((todo[owner[held]], key[held], sign[held]))
        todo = todo[~complete]
        cells *= 4
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def likeness(keys: np.ndarray, ranges: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of the passages of both texts that are in both: 1 for equal, 0 for unlike texts."""
    pair, _, _ = differences(keys, ranges, left, right)
    sizes = np.diff(ranges)
    both = sizes[left] + sizes[right]
    return 1 - np.bincount(pair, minlength=len(left)) / np.maximum(both, 1)


def fingerprint_strings(keys: np.ndarray, ranges: np.ndarray) -> list[str]:
    """The table of each text as base64 text: counts, key sums and check sums of its cells."""
    sets = len(ranges) - 1
    tables = Tables(sets, CELLS)
    tables.add(np.repeat(np.arange(sets), np.diff(ranges)), keys)
    parts = (
        tables.counts.astype("<i4").view(np.uint8).reshape(sets, -1),
        tables.keys.astype("<u8").view(np.uint8).reshape(sets, -1),
        (tables.checks & np.uint64(0xFFFF)).astype("<u2").view(np.uint8).reshape(sets, -1),
    )
    return [base64.b64encode(row.tobytes()).decode() for row in np.concatenate(parts, axis=1)]


def fingerprint_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``fingerprint`` to every row; null is empty, and equal texts get equal fingerprints."""
    names = documents.columns
    target = next(n for n in ("fingerprint", *(f"fingerprint_{i}" for i in range(1, 99))) if n.lower() not in map(str.lower, names))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            prints = pa.array(fingerprint_strings(*passage_keys(batch.column(text_column))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*names, target])

    return documents.mapInArrow(work, documents.limit(0).withColumn(target, F.lit("")).schema)


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first characters of another."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare_with_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Compare each document with an edited version and with its neighbour.

    The neighbour is the next document in falling order of id (nulls last);
    that of the last is the first, and a lone document is its own.  Documents
    of equal id follow in the order of their texts' hashes.

    The documents are sorted in ranges of their ids, each a task of its own.
    Only the greatest id of each range passes through Spark's driver: that
    document also goes to the range above it, whose last one it follows.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn(
        "key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    )
    bounds = range_bounds(rows, "key", RANGE_ROWS)
    rows = rows.withColumn("range", range_index(F.col("key"), bounds))
    heads = sorted(rows.groupBy("range").agg(F.max("key")).collect())
    above = [heads[i + 1][0] if i + 1 < len(heads) else heads[0][0] for i in range(len(heads))]
    guests = documents.sparkSession.createDataFrame(
        [(head[1], target) for head, target in zip(heads, above, strict=True)], "key long, above int"
    )
    placed = rows.join(F.broadcast(guests), "key", "left").select(
        "doc_id",
        "text",
        "key",
        F.explode(
            F.when(F.col("above").isNull(), F.array(F.struct("range", F.lit(False).alias("guest")))).otherwise(
                F.array(
                    F.struct("range", F.lit(False).alias("guest")),
                    F.struct(F.col("above").alias("range"), F.lit(True).alias("guest")),
                )
            )
        ).alias("home"),
    )
    in_order = (
        placed.select("doc_id", "text", "key", "home.*")
        .repartition(max(1, len(heads)), "range")
        .sortWithinPartitions("range", "guest", F.desc("key"), F.xxhash64("text"))
        .select("doc_id", "text", "range", "guest")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held, at = [], [], 0, None
        for batch in slices(batches, "text"):
            columns = [batch.column(name).to_pylist() for name in ("doc_id", "text", "range", "guest")]
            for doc_id, text, home, guest in zip(*columns, strict=True):
                if home != at or guest:
                    if home == at and texts:
                        yield _compared(ids, [*texts, text])
                        ids, texts, held = [], [], 0
                    if guest:
                        continue
                    at = home
                elif held > 1 << 20:
                    yield _compared(ids, [*texts, text])
                    ids, texts, held = [], [], 0
                ids.append(doc_id)
                texts.append(text)
                held += len(text)

    kind = documents.schema[id_column].dataType.simpleString()
    return in_order.mapInArrow(
        compare,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def _compared(ids: list, texts: list[str]) -> pa.RecordBatch:
    """Results for all texts but the last, each followed by the next in the list."""
    n = len(ids)
    edits = [edited_text(text, following) for text, following in zip(texts[:-1], texts[1:], strict=True)]
    keys, ranges = passage_keys(pa.array([*texts, *edits], pa.large_string()))
    prints = fingerprint_strings(keys, ranges)
    own = np.arange(n)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array([len(text) for text in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edits], pa.string()),
            pa.array(prints[:n], pa.string()),
            pa.array(prints[n + 1 :], pa.string()),
            pa.array(likeness(keys, ranges, own, own + n + 1)),
            pa.array(likeness(keys, ranges, own, own + 1)),
        ],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )
