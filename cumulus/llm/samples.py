"""Bounded samples of labelled texts, and sums of arrays that tasks make."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.sources.storage import run_folder

#: Labelled documents used to fit a classifier, at most.
SAMPLE_ROWS = 30_000
_TOGETHER = 64


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, learn: Column | None = None, rows: int = SAMPLE_ROWS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents, chosen by the hash of their ids.

    ``learn`` is a condition on the id column that keeps documents out of the
    sample.  Rows without a label or id are left out, and an id that is
    repeated in ``labels`` counts once, with its greatest label.  The sample is
    written to the shared folder, where each step of the fitting reads it.
    """
    chosen = labels.select(F.col(id_column), F.col(label).cast("int").alias("label")).dropna()
    if learn is not None:
        chosen = chosen.where(learn)
    chosen = chosen.groupBy(id_column).agg(F.max("label").alias("label")).orderBy(F.xxhash64(id_column), id_column).limit(rows)
    texts = documents.select(F.col(id_column), F.coalesce(text_column, F.lit("")).alias("text"))
    folder = run_folder(documents.sparkSession, "labelled_sample")
    # The sample has a fixed number of ids, so they fit in every task.
    texts.join(F.broadcast(chosen), id_column).select("text", "label").repartition(12).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def sum_arrays(parts: DataFrame, dtype: str, tasks: int | None = None) -> np.ndarray:
    """Add up equally long arrays that tasks made and return their sum.

    ``parts`` has ``task`` (a number from 0), ``slot`` (which part of the
    array) and ``data`` (its bytes).  At most 64 parts are added in one task;
    more are added in several rounds.  ``tasks`` is above every task's number;
    without it, the partitions are counted, which runs the shuffles of ``parts``
    once more.
    """

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum((np.frombuffer(x, dtype) for x in group["data"]), start=np.zeros(1, dtype))
        return pd.DataFrame({"task": [int(group["task"].iloc[0]) // _TOGETHER], "slot": group["slot"].iloc[:1], "data": [total.tobytes()]})

    tasks = tasks or parts.rdd.getNumPartitions()
    while tasks > 0:
        parts = parts.groupBy(F.floor(F.col("task") / _TOGETHER), "slot").applyInPandas(add, "task long, slot int, data binary")
        tasks //= _TOGETHER
    found = sorted((row["slot"], row["data"]) for row in parts.collect())
    return np.concatenate([np.frombuffer(data, dtype) for _, data in found]) if found else np.zeros(0, dtype)
