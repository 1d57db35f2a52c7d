"""Repeated lines and fill-in-the-middle texts against plain Python versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from cumulus.llm import fill_middle, jobs, repeated_lines

SCHEMA = "doc_id long, text string, id string, lines string, output string"
EXTRA = ("x", "x", "x")
LICENCE = "Licensed under the Made-up Licence, version 1"


def plain_lines(docs: dict[int, str], min_chars: int = 20, needed: int = 3) -> dict[int, tuple[int, int, str]]:
    """One document after the other, with a table of all lines in memory."""

    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders: dict[str, set[int]] = {}
    for doc, text in docs.items():
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text in docs.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < needed or max(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.fixture(scope="module")
def line_docs() -> dict[int, str | None]:
    rng = random.Random(5)
    shared = [f"shared line number {i} of many" for i in range(12)] + ["É" * 20, "é" * 20, "short", "", "x" * 19, "y" * 20]
    docs: dict[int, str | None] = {i * 3: "\n".join(rng.choice(shared) for _ in range(rng.randint(1, 9))) for i in range(60)}
    docs |= {500 + i: f"{LICENCE}\n  {LICENCE.upper()}\t\nown words of document {i} here" for i in range(40)}
    docs |= {1000: None, 1001: "", 1002: "\n\n", 1003: "\n".join([*shared * 3000, LICENCE]), 1004: "two hold this line only\n\r", 1005: "two hold this line only"}
    return docs


def test_repeated_lines_equal_a_plain_version(spark, line_docs):
    frame = spark.createDataFrame([(i, text, *EXTRA) for i, text in line_docs.items()], SCHEMA).repartition(5)
    found = {row["id"]: (row["n_lines"], row["n_dropped"], row["text"]) for row in repeated_lines.drop_repeated_lines(frame).collect()}
    assert found == plain_lines({i: text or "" for i, text in line_docs.items()})


def test_repeated_lines_with_repeated_and_missing_ids(spark):
    rows = [(7, LICENCE), (7, LICENCE), (7, f"{LICENCE}\nmore"), (3, LICENCE), (None, LICENCE), (None, LICENCE)]
    frame = spark.createDataFrame([(i, text, *EXTRA) for i, text in rows], SCHEMA)
    found = sorted((row["id"] or 0, row["n_dropped"], row["text"]) for row in repeated_lines.drop_repeated_lines(frame).collect())
    assert found == [(0, 1, ""), (0, 1, ""), (3, 1, ""), (7, 0, LICENCE), (7, 0, LICENCE), (7, 0, f"{LICENCE}\nmore")]
    assert repeated_lines.drop_repeated_lines(frame.limit(0)).count() == 0
    assert not [table.name for table in spark.catalog.listTables() if table.name.startswith("line_run")]


def plain_middle(doc: int | None, text: str) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    first, last = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:last], units[last:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_a_plain_version_and_go_back(spark):
    rng = random.Random(3)
    parts = ["ab", "Zz ", " ", "\n", "é", "漢", "😀", "<", ">", "P", "<P", "S>", "1", "[", "`", "{", "@"]
    texts = ["", None, "a", "é", "<P>", "x<S>y", "<M", "<P", "M>", "word " * 100_000, "q" * 300_000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    rows = [*enumerate(texts), (None, "no id here"), (5, "an id again"), (5, "an id again")]
    frame = spark.createDataFrame([(i, text, *EXTRA) for i, text in rows], SCHEMA)
    found = fill_middle.restore_texts(fill_middle.fill_in_middle(frame)).collect()
    got = [(*row[1:6], row["restored"]) for row in found]
    assert sorted(got, key=repr) == sorted(((*plain_middle(i, text or ""), text or "") for i, text in rows), key=repr)
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}
    assert fill_middle.restore_texts(fill_middle.fill_in_middle(frame.limit(0))).count() == 0


def test_jobs_return_digests_of_every_document(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    kept = {row["doc_id"]: tuple(row)[1:] for row in jobs.texts_without_repeated_lines(spark, folder).collect()}
    assert kept == {i: (n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, (n, dropped, text) in plain_lines(docs).items()}
    moved = {row["doc_id"]: tuple(row)[1:] for row in jobs.fill_in_middle_texts(spark, folder).collect()}
    expected = {i: plain_middle(i, text) for i, text in docs.items()}
    assert moved == {
        i: (*x[:4], hashlib.sha256(x[4].encode()).hexdigest(), hashlib.sha256(docs[i].encode()).hexdigest()) for i, x in expected.items()
    }
