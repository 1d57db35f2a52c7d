"""Read a folder of CSV files whose column layout changed over time.

Each file's first record names its columns.  Files are parsed once, by position;
then every file's columns are put in the order wanted, as its own header says.
That happens within the task that reads the file, so any number of files and
layouts costs one scan and no list of files is kept anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cumulus.functions.dates import parse_report_date
from cumulus.functions.numeric import to_long
from cumulus.sources.schemas import CASE_FEED_SCHEMA, CASE_FILE_HEADERS

#: Columns that a file may have at most.
MOST_COLUMNS = 40

# Quotes are doubled inside quoted text and backslashes are plain characters.
# Line breaks in quoted text are kept, so a file is read by one task.
CSV_OPTIONS = {
    "header": False,
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxCharsPerColumn": -1,
}


def column_places(header: Sequence[str | None], headers: Mapping[str, str], wanted: Sequence[str], path: str) -> list[int | None]:
    """The position of every wanted column in a file, None where it has no such column.

    ``headers`` maps the names that files use to column names.  White space around
    a header and a byte order mark before the first one don't count.
    """
    places: dict[str, int] = {}
    for place, name in enumerate(header):
        column = headers.get((name or "").strip("\ufeff \t\r\n"))
        if column in places:
            raise ValueError(f"{path} has two columns for {column}")
        if column:
            places[column] = place
    if header[-1] is not None:
        raise ValueError(f"{path} has over {len(header) - 1} columns")
    if not places:
        raise ValueError(f"{path} has no header with a known column: {[name for name in header if name is not None]}")
    return [places.get(column) for column in wanted]


def read_positions(spark: SparkSession, folder: str, stream: bool = False, max_files: int = 10_000) -> DataFrame:
    """All records of a folder's files as texts by position, headers included, with their file.

    With ``stream``, files are taken in as they arrive, up to ``max_files`` at once.
    """
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(MOST_COLUMNS + 1)])
    reader = (spark.readStream if stream else spark.read).schema(schema).options(**CSV_OPTIONS)
    if stream:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.option("recursiveFileLookup", True).csv(folder).select(F.col("_metadata.file_path").alias("file"), "*")


def by_header(positions: DataFrame, headers: Mapping[str, str], wanted: Sequence[str]) -> DataFrame:
    """Name the columns of :func:`read_positions` by each file's header, as texts, after ``file``.

    Needs the rows as they were read: a file's records together and in order.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, places = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            files = batch.column(0).dictionary_encode()
            codes = files.indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                rows = batch.slice(start, end - start)
                if (found := rows.column(0)[0].as_py()) != file:
                    file = found
                    places = column_places([column[0].as_py() for column in rows.columns[1:]], headers, wanted, file)
                    rows = rows.slice(1)
                columns = [pa.nulls(rows.num_rows, pa.string()) if place is None else rows.column(place + 1) for place in places]
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["file", *wanted])

    return positions.mapInArrow(name, StructType([StructField(c, StringType()) for c in ("file", *wanted)]))


def typed_rows(texts: DataFrame, schema: StructType) -> DataFrame:
    """Turn texts into the declared types; text that isn't of its type becomes null."""
    columns = []
    for field in schema.fields:
        column = F.col(field.name)
        kind = field.dataType.simpleString()
        if kind == "bigint":
            column = to_long(column)
        elif kind == "string":
            column = F.nullif(column, F.lit(""))
        else:
            column = column.try_cast(kind)
        columns.append(column.alias(field.name))
    return texts.select(*columns)


def case_rows(positions: DataFrame) -> DataFrame:
    """The case feed from the records of delivered files: its declared columns by header name.

    The report date stays text, as in the stored feed.  Columns that a file lacks
    are null, unknown ones are ignored, and empty text becomes null.
    """
    wanted = [field.name for field in CASE_FEED_SCHEMA.fields]
    return typed_rows(by_header(positions, CASE_FILE_HEADERS, wanted), CASE_FEED_SCHEMA)


def import_cases(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row for each record of the delivered files, its report date parsed."""
    return case_rows(read_positions(spark, folder)).select(
        "province", "country", parse_report_date("date").alias("date"), "confirmed", "deaths", "recovered", "batch_id", "loaded_at"
    )
