"""Alignment of the tokens that two tokenizers make of the same text.

Tokens of both sides are placed by the bytes they cover.  Every token points to the
token farthest to the right that it overlaps.  Following these pointers in doubling
steps leads each token to the last one of its group, the smallest stretch that both
sides cut out, and all tokens that end up at the same one form the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.bpe import ByteBpe, load_bpe, safe_parts
from cumulus.llm.texts import slices
from cumulus.sources.storage import run_folder

#: Linked pairs of ids that every task holds at most, with their counts; the others are joined.
COMMON_PAIRS = 1 << 17

LINKS = "array<struct<a:int,b:int,times:int>>"


class PieceModel:
    """A SentencePiece model and the bytes behind each of its pieces."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.sizes = np.array([len(piece) for piece in self.bytes])
        # Without pieces over several words, a text can be cut in front of a word.
        self.single_words = not any("▁" in name.lstrip("▁") for name in names)


@lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceModel:
    """The model of a file, loaded once in each Python worker."""
    return PieceModel(path)


@lru_cache(maxsize=2)
def _token_sizes(rank_file: str) -> np.ndarray:
    """Bytes of every id of a rank file."""
    bpe = load_bpe(rank_file).encoding
    return np.array([len(bpe.decode_single_token_bytes(i)) for i in range(bpe.n_vocab)])


def encode_both(text: str | None, bpe: ByteBpe, pieces: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Both tokenizers' ids of a space and the text; none if they don't give back its bytes."""
    a, b = [], []
    for part in safe_parts(f" {text}") if pieces.single_words else [f" {text}"]:
        ids = pieces.model.encode(part[1:])
        if b"".join([pieces.bytes[i] for i in ids]) != part.encode():
            a, b = [], []
            break
        a.append(bpe.encode(part))
        b.append(np.array(ids, np.int32))
    if not text or not a:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return np.concatenate(a).astype(np.int32), np.concatenate(b)


def group_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, numbered from left to right.

    Both sides' tokens cover the same bytes without gaps and are given by their ends.
    """
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    n = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends)  # the token of b that covers the last byte of each of a
    farthest = np.append(np.where(b_ends[over_a] > a_ends, n + over_a, np.arange(n)), np.searchsorted(a_ends, b_ends))
    while True:
        following = farthest[farthest]
        if np.array_equal(following, farthest):
            break
        farthest = following
    last = np.zeros(n, np.int64)
    last[farthest] = 1
    group = (np.cumsum(last) - last)[farthest]
    return group[:n], group[n:]


class Aligned(NamedTuple):
    """The tokens of a slice of texts, side by side; ranges hold where each text begins."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ranges: np.ndarray
    b_ranges: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


def align(texts: list[str | None], rank_file: str, piece_file: str) -> Aligned:
    """Encode a slice of texts and place all of their tokens on one line of bytes."""
    bpe, pieces = load_bpe(rank_file), load_pieces(piece_file)
    a, b = zip(*[encode_both(text, bpe, pieces) for text in texts], strict=True)
    a_ids, b_ids = np.concatenate(a), np.concatenate(b)
    return Aligned(
        a_ids,
        b_ids,
        np.cumsum([0, *map(len, a)]),
        np.cumsum([0, *map(len, b)]),
        np.cumsum(_token_sizes(rank_file)[a_ids]),
        np.cumsum(pieces.sizes[b_ids]),
    )


def linked_pairs(tokens: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct pairs of ids with overlapping tokens: ids, times, and where each text begins."""
    ends = np.union1d(tokens.a_ends, tokens.b_ends)  # between two ends lies one token of each side
    a = np.searchsorted(tokens.a_ends, ends)
    text = np.searchsorted(tokens.a_ranges, a, side="right") - 1
    a_size, b_size = (int(ids.max(initial=0)) + 1 for ids in (tokens.a_ids, tokens.b_ids))
    keys, times = np.unique(
        (text * a_size + tokens.a_ids[a]) * b_size + tokens.b_ids[np.searchsorted(tokens.b_ends, ends)], return_counts=True
    )
    texts = np.arange(len(tokens.a_ranges)) * (a_size * b_size)
    return keys // b_size % a_size, keys % b_size, times, np.searchsorted(keys, texts)


def _lists(ranges: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ranges, pa.int32()), values)


@lru_cache(maxsize=1)
def _signed_ids(size: int) -> np.ndarray:
    """The digits of every id below ``size``, followed by each of the three signs."""
    return np.array([b"%d%c" % (i, sign) for sign in b",|;" for i in range(size)])


def written_groups(tokens: Aligned, a_group: np.ndarray, b_group: np.ndarray, vocabulary: int) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    a_in, b_in = np.bincount(a_group), np.bincount(b_group)
    order = np.empty(len(a_group) + len(b_group), np.int32)
    order[np.arange(len(a_group)) + (np.cumsum(b_in) - b_in)[a_group]] = tokens.a_ids
    order[np.arange(len(b_group)) + np.cumsum(a_in)[b_group]] = tokens.b_ids
    ends = np.cumsum(a_in + b_in)
    order[ends - b_in - 1] += vocabulary
    order[ends - 1] += 2 * vocabulary
    names, ranges = _signed_ids(vocabulary), tokens.a_ranges + tokens.b_ranges
    return [names[order[i:j]].tobytes().replace(b"\0", b"")[:-1] for i, j in zip(ranges[:-1], ranges[1:], strict=True)]


def align_documents(
    documents: DataFrame, rank_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Align a byte-level BPE tokenizer (a) with a SentencePiece one (b) on every text.

    Returns ``id, n_a, n_b, n_groups, groups, links``.  ``groups`` lists the ids of
    both sides group by group, as ``a1,a2|b1;a3|b2,b3``; ``links`` has the distinct
    pairs of ids with overlapping tokens and how often they do.  Both sides encode a
    space and the text.  There are no tokens if the text is null or empty, or if a
    tokenizer changes it.  Repeated rows are aligned each, other columns are ignored,
    and an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = max(len(_token_sizes(rank_file)), len(load_pieces(piece_file).sizes))
        for batch in slices(batches, "text"):
            tokens = align(batch.column("text").to_pylist(), rank_file, piece_file)
            a_group, b_group = group_tokens(tokens.a_ends, tokens.b_ends)
            # Groups never reach over two texts, so each text's last one is its last token's.
            n_groups = np.diff(np.append(0, a_group + 1)[tokens.a_ranges])
            texts = written_groups(tokens, a_group, b_group, vocabulary)
            a, b, times, ranges = linked_pairs(tokens)
            links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (a, b, times)], ["a", "b", "times"])
            counts = [pa.array(x, pa.int64()) for x in (np.diff(tokens.a_ranges), np.diff(tokens.b_ranges), n_groups)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *counts, pa.array(texts, pa.string()), _lists(ranges, links)],
                ["id", "n_a", "n_b", "n_groups", "groups", "links"],
            )

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        encode, f"id {kind}, n_a long, n_b long, n_groups long, groups string, links {LINKS}"
    )


def count_pairs(links: DataFrame, folder: str) -> DataFrame:
    """Count the texts that hold each linked pair, and mark each ``a``'s most frequent ones.

    Written to ``folder`` as ``a, b, texts, best, common``.  Common pairs are less
    than :data:`COMMON_PAIRS`, as each has over that part of all counts.
    """
    spark = links.sparkSession
    counted = links.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("texts"))
    counted.write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    # One row an id of a's vocabulary.
    most = counted.groupBy("a").agg(F.max("texts").alias("most"), F.sum("texts").alias("all"))
    most.write.parquet(f"{folder}/most")
    most = spark.read.parquet(f"{folder}/most")
    limit = (most.select(F.sum("all")).first()[0] or 0) / COMMON_PAIRS
    marked = counted.join(F.broadcast(most.select("a", "most")), "a")
    return marked.select("a", "b", "texts", (F.col("texts") == F.col("most")).alias("best"), (F.col("texts") > limit).alias("common"))


def score_alignments(documents: DataFrame, rank_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align every text and say how usual its links are among all texts.

    Returns ``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    A pair of ids counts once for each text that links it.  ``n_best`` counts the
    links whose pair is the most frequent one of its ``a`` (ties included), and
    ``count_sum`` adds up the pairs' counts over all links.  Texts without tokens
    have zeros and an empty digest.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "alignment")
    aligned = align_documents(documents, rank_file, piece_file, id_column, text_column)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    aligned.select(
        F.monotonically_increasing_id().alias("row"), "id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"
    ).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    pairs = count_pairs(texts, folder)

    # The common pairs make up most of all links and are looked up in place; the others go to their counts.
    common = pairs.where("common").select("a", "b", "texts", "best").toArrow()
    order = np.lexsort((common["b"], common["a"]))
    shared = spark.sparkContext.broadcast([column.to_numpy()[order] for column in common.columns])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, texts, best = shared.value
        keys = a.astype(np.int64) << 32 | b
        for batch in batches:
            lists = batch.column("links")
            links = lists.flatten()
            ranges = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
            left, right, times = (links.field(i).to_numpy() for i in range(3))
            wanted = left.astype(np.int64) << 32 | right
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            known = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
            sums = []
            for values in (texts, best):
                found = np.zeros(len(wanted), np.int64)
                found[known] = values[at[known]] * times[known]
                sums.append(np.diff(np.append(0, np.cumsum(found))[ranges]))
            rest = _lists(np.append(0, np.cumsum(~known))[ranges], links.filter(pa.array(~known)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums[1]), pa.array(sums[0]), rest], ["row", "n_best", "count_sum", "links"])

    looked_up = texts.select("row", "links").mapInArrow(look_up, f"row long, n_best long, count_sum long, links {LINKS}")
    looked_up.write.parquet(f"{folder}/common")
    looked_up = spark.read.parquet(f"{folder}/common")
    rest = looked_up.select("row", F.inline("links")).join(pairs.where("NOT common"), ["a", "b"])
    times = F.col("times").cast("long")
    sums = looked_up.select("row", "n_best", "count_sum").unionByName(
        rest.groupBy("row").agg(F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"), F.sum(times * F.col("texts")).alias("count_sum"))
    )
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    n_links = (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links")
    return texts.join(sums, "row").select("id", "n_a", "n_b", "n_groups", n_links, "n_best", "count_sum", "groups_sha256")
