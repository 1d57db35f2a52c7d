"""The text operators over the tables of a folder, each with its production settings.

Every function takes ``(spark, tables_dir)`` and returns its whole result.
``tables_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
Parquet tables.  The folder of the tokenizer files comes from the environment
variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.alignment import score_alignments
from cumulus.llm.bpe import encode_documents, token_digests
from cumulus.llm.extraction import extract_pages
from cumulus.llm.fill_middle import fill_in_middle, restore_texts
from cumulus.llm.fingerprints import compare_with_edits
from cumulus.llm.language_model import score_texts
from cumulus.llm.near_duplicates import near_duplicate_classes
from cumulus.llm.neighbours import nearest_neighbours
from cumulus.llm.packing import pack_documents
from cumulus.llm.quality import score_quality
from cumulus.llm.repeated_lines import drop_repeated_lines
from cumulus.llm.toxicity import score_toxicity
from cumulus.llm.warc import read_archives, write_archives
from cumulus.sources.storage import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def rank_file() -> str:
    """The byte-level BPE ranks in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_file() -> str:
    """The SentencePiece model in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(parts: int, part: int) -> Column:
    """One of ``parts`` equal parts of the documents, by the CRC of the id's digits."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return compare_with_edits(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a third is held out of the learning."""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = score_quality(documents.select("doc_id", "text"), labels, ~held_out(3, 1))
    score = F.col("quality_score")
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    folder = run_folder(spark, "page_archives")
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; a quarter is held out of the learning."""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = score_toxicity(documents.select("doc_id", "text"), labels, ~held_out(4, 2))
    score = F.col("toxicity_score")
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    found = nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; return digests of the ids and of the bytes."""
    return token_digests(encode_documents(_table(spark, tables_dir, "documents"), rank_file()))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), rank_file())


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document; a seventh is held out of the learning."""
    scored = score_texts(_table(spark, tables_dir, "documents"), rank_file(), ~held_out(7, 2))
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), *scored.columns[2:])


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its middle moved behind its end, and rebuilt from that."""
    restored = restore_texts(fill_in_middle(_table(spark, tables_dir, "documents")))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256")]
    return restored.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def texts_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that newer documents repeat."""
    kept = drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fall together in every document."""
    return score_alignments(_table(spark, tables_dir, "documents"), rank_file(), piece_file()).withColumnRenamed("id", "doc_id")
