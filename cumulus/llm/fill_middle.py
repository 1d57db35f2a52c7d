"""Fill-in-the-middle training texts: a text's middle moves behind its end.

A text is cut into prefix, middle and suffix.  A model that reads the prefix and
the suffix first learns to write the middle.  All texts of a slice are rebuilt at
once: every byte moves by the displacement of its segment, which a running sum
over the segments' starts gives, and numpy scatters the bytes to their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cumulus.llm.texts import slices, utf8

#: What the three segments begin with, in the order prefix, suffix, middle.
MARKS = (b"<P>", b"<S>", b"<M>")
#: Names of the forms: text unchanged, prefix first, suffix first.
FORMS = ("plain", "psm", "spm")
MARK_BYTES = len(MARKS[0])


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each unit begins: a run of letters A to Z, or any other character."""
    letter = (data | 32) - np.uint8(97) < 26
    first = (data & 0xC0) != 0x80
    first[1:] &= ~(letter[1:] & letter[:-1])
    first[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    return np.flatnonzero(first)


def find_mark(data: np.ndarray, offsets: np.ndarray, mark: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Every place of a mark inside one text, and the number of that text."""
    found = np.ones(max(len(data) - len(mark) + 1, 0), bool)
    for i, byte in enumerate(mark):
        found &= data[i : i + len(found)] == byte
    places = np.flatnonzero(found)
    text = np.searchsorted(offsets, places, side="right") - 1
    inside = places + len(mark) <= offsets[text + 1]
    return places[inside], text[inside]


def displacements(size: int, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The move of each of ``size`` bytes, from the starts and moves of their segments in order."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(moves, prepend=0))
    return np.cumsum(steps[:size], out=steps[:size])


def _text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def rearrange(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build all outputs.  ``cuts`` holds the ends of prefix and middle of each text."""
    starts = np.stack([offsets[:-1], cuts[:, 0], cuts[:, 1]], axis=1)
    prefix, middle, suffix = np.diff(np.append(starts, offsets[1:, None], axis=1), axis=1).T
    marked = np.where(form > 0, MARK_BYTES, 0)
    ends = np.append(0, np.cumsum(np.diff(offsets) + 3 * marked))
    begin = ends[:-1]
    # Where each segment lands, in the order of the text: prefix, middle, suffix.
    places = np.stack(
        [
            begin + np.where(form == 2, suffix + 2 * marked, marked),
            begin + np.where(form > 0, prefix + suffix + 3 * marked, prefix),
            begin + np.choose(form, [prefix + middle, prefix + 2 * marked, marked]),
        ],
        axis=1,
    )
    out = np.empty(ends[-1], np.uint8)
    out[np.arange(len(data)) + displacements(len(data), starts.ravel(), (places - starts).ravel())] = data
    for mark, place in zip(MARKS, places[form > 0][:, [0, 2, 1]].T, strict=True):
        for i, byte in enumerate(mark):
            out[place - MARK_BYTES + i] = byte
    return out, ends


def restore(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts behind some outputs, read from the marks in them."""
    starts = np.repeat(offsets[:-1, None], 3, axis=1)  # prefix, middle, suffix
    ends = np.repeat(offsets[1:, None], 3, axis=1)
    starts[form == 0, 1:] = offsets[1:][form == 0, None]
    held = form > 0
    prefix, suffix, middle = (place[held[text]] for place, text in (find_mark(data, offsets, mark) for mark in MARKS))
    starts[held] = np.stack([prefix, middle, suffix], axis=1) + MARK_BYTES
    ends[held, 0] = np.where(form[held] == 1, suffix, middle)
    ends[held, 2] = np.where(form[held] == 1, middle, prefix)
    sizes = ends - starts
    places = np.append(0, np.cumsum(sizes.ravel()))
    source = np.arange(places[-1]) + displacements(places[-1], places[:-1], starts.ravel() - places[:-1])
    return data[source], np.append(0, np.cumsum(sizes.sum(axis=1)))


def draws(id_column: str, seed: int, n: int = 4) -> list[Column]:
    """``n`` whole numbers below 2^32 for each id, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(n)]


def fill_in_middle(
    documents: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Move the middle of ``percent`` of the texts behind the rest.

    Returns ``id, n_units, form, prefix_chars, middle_chars, output``.  The cuts
    lie between words or other characters and follow from the seed and the id.
    A text stays as it is (form ``plain``, lengths null) if it is null (taken as
    empty), empty or holds one of the marks.  Rows that repeat an id are cut at
    the same draws, rows without an id share theirs, other columns are ignored,
    and an empty table gives an empty result.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            h = np.stack([batch.column(f"h{i}").to_numpy() for i in range(1, 5)])
            starts = unit_starts(data, offsets)
            ranges = np.searchsorted(starts, offsets)
            units = np.diff(ranges)
            at = ranges[:-1, None] + np.sort(h[:2] % (units + 1), axis=0).T
            cuts = np.append(starts, len(data))[at]
            form = np.where(h[3] % 100 < suffix_first_percent, 2, 1)
            form[(units == 0) | (h[2] % 100 >= percent)] = 0
            for mark in MARKS:
                form[find_mark(data, offsets, mark)[1]] = 0
            out, ends = rearrange(data, offsets, cuts, form)
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            edges = characters[np.append(offsets[:-1, None], cuts, axis=1)]
            plain = form == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(units, pa.int64()),
                    pa.array(np.array(FORMS, object)[form], pa.string()),
                    pa.array(edges[:, 1] - edges[:, 0], pa.int64(), mask=plain),
                    pa.array(edges[:, 2] - edges[:, 1], pa.int64(), mask=plain),
                    _text_array(out, ends),
                ],
                ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
            )

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *draws(id_column, seed)).mapInArrow(
        move, f"id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string"
    )


def restore_texts(moved: DataFrame) -> DataFrame:
    """Add ``restored``, the text rebuilt from ``output`` and ``form`` alone."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "output"):
            form = np.array([FORMS.index(name) for name in batch.column("form").to_pylist()], int)
            data, offsets = restore(*utf8(batch.column("output")), form)
            yield pa.RecordBatch.from_arrays([*batch.columns, _text_array(data, offsets)], [*batch.schema.names, "restored"])

    return moved.mapInArrow(rebuild, StructType([*moved.schema, StructField("restored", StringType())]))
