"""Aligned tokens against a plain version that compares every pair of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cumulus.llm import alignment, jobs

SCHEMA = "doc_id long, text string, id string, links string, row string"
EXTRA = ("x", "x", "x")


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    return bpe, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def _spans(parts: list[bytes]) -> list[tuple[int, int]]:
    ends = [0]
    for part in parts:
        ends.append(ends[-1] + len(part))
    return list(zip(ends[:-1], ends[1:], strict=True))


def _byte_level() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [i for i in range(256) if i not in shown]
    return {chr(i): i for i in shown} | {chr(256 + n): i for n, i in enumerate(hidden)}


def plain_alignment(text: str | None, tokenizers) -> tuple[int, int, list, list]:
    """Token counts, groups and linked pairs of one text."""
    bpe, pieces = tokenizers
    if not text:
        return 0, 0, [], []
    encoded, characters = bpe.encode(" " + text, add_special_tokens=False), _byte_level()
    a, b = encoded.ids, pieces.encode(text)
    a_bytes = [bytes(characters[c] for c in token) for token in encoded.tokens]
    names = [pieces.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(x[3:5], 16)]) if pieces.is_byte(i) else x.replace("▁", " ").encode() for i, x in zip(b, names, strict=True)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return 0, 0, [], []
    a_spans, b_spans = _spans(a_bytes), _spans(b_bytes)
    links = [(x, y) for x, (s, e) in zip(a, a_spans, strict=True) for y, (f, g) in zip(b, b_spans, strict=True) if s < g and f < e]
    groups, first = [], 0
    for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
        sides = [[x for x, (s, e) in zip(ids, spans, strict=True) if first <= s and e <= end] for ids, spans in ((a, a_spans), (b, b_spans))]
        groups.append("|".join(",".join(map(str, side)) for side in sides))
        first = end
    return len(a), len(b), groups, links


def plain_scores(texts: list[str | None], tokenizers) -> list[tuple]:
    found = [plain_alignment(text, tokenizers) for text in texts]
    counts = Counter(pair for *_, links in found for pair in set(links))
    best: dict[int, int] = {}
    for (a, _), count in counts.items():
        best[a] = max(best.get(a, 0), count)
    return [
        (
            *(n_a, n_b, len(groups), len(links)),
            sum(counts[pair] == best[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for n_a, n_b, groups, links in found
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(9)
    parts = ["the", " the", " ", "  ", "\n", "unbelievable", "é", "漢字", "😀", "<|endoftext|>", "</s>", "<0x41>", "\t", "1234", " don't", "!!!", "ﬁ", "\x00"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(120)]
    return [None, "", " ", "a", "has ▁ in it", *made, *made[:20]]


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 5])
def test_scores_equal_a_plain_version(spark, texts, tokenizers, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    frame = spark.createDataFrame([(i // 2, text, *EXTRA) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    found = alignment.score_alignments(frame, jobs.rank_file(), jobs.piece_file()).collect()
    expected = [(i // 2, *row) for i, row in enumerate(plain_scores(texts, tokenizers))]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_long_texts_and_empty_tables(spark, tokenizers):
    text = "some words again " * 4000 + " " * 20_000 + "x" * 30_000
    frame = spark.createDataFrame([(1, text, *EXTRA)], SCHEMA)
    row = alignment.align_documents(frame, jobs.rank_file(), jobs.piece_file()).first()
    bpe, pieces = tokenizers
    a, b = zip(*[group.split("|") for group in row["groups"].split(";")], strict=True)
    assert ",".join(a) == ",".join(map(str, bpe.encode(" " + text, add_special_tokens=False).ids))
    assert ",".join(b) == ",".join(map(str, pieces.encode(text)))
    assert alignment.score_alignments(frame.limit(0), jobs.rank_file(), jobs.piece_file()).count() == 0
