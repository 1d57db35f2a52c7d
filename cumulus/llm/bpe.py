"""Byte-level BPE encoding and decoding of whole texts with a local rank file."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.text import WHITE_SPACE
from cumulus.llm.texts import slices

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that go through the tokenizer at once.
PART_CHARS = 20_000

#: White space in one run from which on it is cut out of the text, in characters.
LONG_SPACE = 10_000

# A space between two visible characters always begins a new match of the
# pattern, so a text can be cut in front of it and the parts encoded alone.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
# The pattern takes a run of white space as one match: all of it at the end of
# the text, else all but the last character.  Matching very long runs takes more
# steps than the library's regular expressions allow.
_LONG_SPACE = re.compile(rf"[{WHITE_SPACE}]{{{LONG_SPACE},}}(?![^{WHITE_SPACE}])")


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text into parts that encode to the same ids as the whole.

    A part ends at the first safe place after ``size`` characters, so only an
    unbroken run of characters without such a place makes a longer part.
    """
    first = 0
    while len(text) - first > size and (cut := _SAFE_CUT.search(text, first + size)):
        yield text[first : cut.start()]
        first = cut.start()
    yield text[first:]


class ByteBpe:
    """Encodes texts to ids and back."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text.  Names of special tokens in it are ordinary text."""
        parts, first = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
            parts += [self.encoding.encode_ordinary(part) for part in safe_parts(text[first : run.start()])]
            parts.append(self.encoding._encode_single_piece(run.group()))
            first = run.end()
        parts += [self.encoding.encode_ordinary(part) for part in safe_parts(text[first:])]
        return np.array(parts[0] if len(parts) == 1 else list(chain.from_iterable(parts)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The raw bytes behind ids; they need not be whole characters."""
        return self.encoding.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def load_bpe(rank_file: str) -> ByteBpe:
    """The tokenizer of a rank file, loaded once in each Python worker."""
    return ByteBpe(rank_file)


def encode_documents(documents: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text: ``id, ids array<int>, decoded binary``.

    A null text is taken as empty and gives no ids.  Repeated rows are encoded
    each, other columns are ignored, and an empty table gives an empty result.
    ``rank_file`` has to be readable at the same path on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(rank_file)
        for batch in slices(batches, "text"):
            encoded = [bpe.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, encoded)])
            values = pa.array(np.concatenate(encoded).view("<i4"))
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), ids, pa.array([bpe.decode(x) for x in encoded], pa.binary())], ["id", "ids", "decoded"]
            )

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        encode, f"id {kind}, ids array<int>, decoded binary"
    )


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = None
        for batch in batches:
            lists, rows = batch.column("ids"), []
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            names = names or [str(i) for i in range(1 << 17)]
            for first, last in zip(ends[:-1], ends[1:], strict=True):
                text = " ".join([names[i] for i in values[first:last].tolist()])
                rows.append(hashlib.sha256(text.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(ends), pa.int64()), pa.array(rows, pa.string()), batch.column("decoded_sha256")],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids", F.sha2("decoded", 256).alias("decoded_sha256")).mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
