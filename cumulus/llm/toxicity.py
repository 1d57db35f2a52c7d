"""Toxicity scores by weak supervision.

Many weak voters look at a document: words of a lexicon, patterns, and words
and word stems that are over-represented in documents marked toxic.  A
generative label model estimates how often each voter is right and which
voters merely repeat each other, and turns their votes into a probability.  A
linear classifier on words and stems is trained on these probabilities and
scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.samples import SAMPLE_ROWS, labelled_texts
from cumulus.llm.texts import LETTERS, Hasher, lower_latin, slices, utf8, word_bounds

#: Plain insults, by kind.  Each kind is a voter.
LEXICON = {
    "intelligence": "idiot moron stupid dumb imbecile retard dimwit halfwit brainless clown fool",
    "worth": "worthless useless pathetic loser failure nobody trash garbage",
    "disgust": "disgusting scum filth filthy vile vermin pig repulsive",
    "profanity": "bastard bitch asshole fuck fucking shit crap whore slut",
    "threat": "kill hurt destroy hang strangle beat",
}
#: Bytes of a word's start that count as stems.
STEMS = (4, 6, 8)
#: Documents marked toxic that a word or stem must occur in to become a feature.
LEAST_DOCUMENTS = 4
FEATURES = 4096
VOTERS = 192


def word_hashes(text: str) -> list[int]:
    """The feature keys of the words of a lower-case text."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]), LETTERS)
    return Hasher(data)(starts, ends).tolist()


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words and stems of each text, and the text each belongs to."""
    data, offsets = utf8(texts)
    data = lower_latin(data)
    starts, ends, ranges = word_bounds(data, offsets, LETTERS)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(ranges))
    hasher = Hasher(data)
    keys, owners = [hasher(starts, ends)], [owner]
    for size in STEMS:
        longer = ends - starts > size
        keys.append(hasher(starts[longer], starts[longer] + size) + np.uint64(size))
        owners.append(owner[longer])
    return np.concatenate(keys), np.concatenate(owners)


class Vocabulary:
    """Finds a fixed set of keys among many others."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys.astype(np.uint64))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True

    def find(self, keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of owner and place in the sorted keys, in order."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        likely = self.seen[keys >> np.uint64(44)]
        keys, owners = keys[likely], owners[likely]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        held = self.keys[at] == keys
        pairs = np.unique(owners[held] * len(self.keys) + at[held])
        return pairs // len(self.keys), pairs % len(self.keys)


def patterns(texts: pa.Array) -> np.ndarray:
    """Pattern votes of each text: shouting, many exclamation marks, starred-out words."""
    out = np.zeros((len(texts), 3), bool)
    for i, text in enumerate(texts.to_pylist()):
        letters = sum(map(text.count, "eainotrsEAINOTRS"))
        out[i] = (
            letters > 20 and sum(map(text.count, "EAINOTRS")) > 0.6 * letters,
            text.count("!") * 20 > len(text) > 0,
            "***" in text or "#@" in text,
        )
    return out


def label_model(votes: np.ndarray, marks: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The probability that each document is toxic, given its votes.

    ``votes`` has a column for each voter, true where it fires; ``marks`` are
    the given labels, one more voter that errs rarely.  The model is fitted by
    expectation maximisation: how often each voter fires on toxic and on clean
    documents, and the share of toxic ones.  Voters that fire together more
    often than the label explains have their weights divided among them.
    """
    fired = votes.astype(float)
    chance = np.where(marks, 0.95, 0.02 * np.clip(fired.sum(axis=1), 0, 5) + 0.01)
    # How often a mark is wrong isn't learned, or the other voters could outvote all marks.
    mark_ratio = np.where(marks, np.log(0.9 / 0.01), np.log(0.1 / 0.99))
    for _ in range(rounds):
        toxic, clean = chance.sum() + 2, (1 - chance).sum() + 2
        on_toxic = (chance @ fired + 0.02) / toxic
        on_clean = ((1 - chance) @ fired + 0.02) / clean
        rest = fired - np.outer(chance, on_toxic) - np.outer(1 - chance, on_clean)
        rest /= np.sqrt((rest**2).sum(axis=0)) + 1e-9
        shared = np.maximum(np.abs(rest.T @ rest) - 0.05, 0)
        np.fill_diagonal(shared, 1)
        weight = 1 / np.maximum(shared.sum(axis=1), 1)
        yes = np.log(on_toxic / on_clean) * weight
        no = np.log((1 - np.minimum(on_toxic, 0.99)) / (1 - np.minimum(on_clean, 0.99))) * weight
        logit = np.log(toxic / clean) + mark_ratio + fired @ yes + (1 - fired) @ no
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return chance


class Linear(NamedTuple):
    """Weights of the features that a document has."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, feature = self.vocabulary.find(*features(texts))
        logits = self.bias + np.bincount(row, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def fit_linear(row: np.ndarray, feature: np.ndarray, target: np.ndarray, size: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features by Adam, with a pull towards 0."""
    weights, bias = np.zeros(size), float(np.log((target.sum() + 0.5) / ((1 - target).sum() + 0.5)))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        logits = bias + np.bincount(row, weights[feature], len(target))
        error = 1 / (1 + np.exp(-np.clip(logits, -50, 50))) - target
        slope = np.append(np.bincount(feature, error[row], size) + 0.05 * weights + 0.05 * np.sign(weights), error.sum())
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        change = 0.1 * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights -= change[:-1]
        bias -= change[-1]
    return weights, bias


def fit_toxicity(sample: DataFrame) -> Linear:
    """Fit the voters, the label model and the classifier on ``text, label`` rows."""
    total = sample.agg(F.count("*"), F.sum((F.col("label") > 0).cast("int"))).first()
    documents, toxic = total[0], total[1] or 0

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, owners = features(batch.column("text"))
            order = np.lexsort((owners, keys))
            keys, owners = keys[order], owners[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))[: len(keys)]
            found, counts = np.unique(keys[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["key", "n"])

    common = (
        sample.where("label > 0").mapInArrow(distinct, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= LEAST_DOCUMENTS)
        .orderBy(F.desc("n"), "key").limit(40 * FEATURES).collect()
    )
    lexicon = {kind: word_hashes(words) for kind, words in LEXICON.items()}
    counts = {np.int64(row[0]).view(np.uint64): row[1] for row in common}
    wide = Vocabulary(np.array(list(counts), np.uint64))
    in_toxic = np.array([counts[key] for key in wide.keys], float)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wide.keys), np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(wide.find(*features(batch.column("text")))[1], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    in_clean = np.zeros(len(wide.keys))
    for at, n in sample.where("label <= 0").mapInArrow(present, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        in_clean[at] = n
    lift = np.log((in_toxic + 0.3) / (toxic + 1)) - np.log((in_clean + 0.3) / (documents - toxic + 1))
    best = np.argsort(-lift * np.sqrt(in_toxic), kind="stable")
    best = best[lift[best] > 1.5][:FEATURES]
    vocabulary = Vocabulary(np.concatenate([wide.keys[best], np.array(sum(lexicon.values(), []), np.uint64)]))
    known = {key: i for i, key in enumerate(vocabulary.keys.tolist())}

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, feature = vocabulary.find(*features(batch.column("text")))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature.astype(np.int32)))
            marks = pa.array(patterns(batch.column("text")) @ np.array([1, 2, 4]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("label"), lists, marks], ["label", "features", "patterns"])

    rows = sorted(tuple(row) for row in sample.mapInArrow(votes, "label int, features array<int>, patterns int").collect())
    marks = np.array([row[0] > 0 for row in rows], bool)
    row = np.repeat(np.arange(len(rows)), [len(x[1]) for x in rows]).astype(np.int64)
    feature = np.array([f for x in rows for f in x[1]], np.int64)

    voters = [[known[int(wide.keys[i])]] for i in best[:VOTERS]] + [[known[key] for key in keys] for keys in lexicon.values()]
    table = np.zeros((len(rows), len(voters) + 3), bool)
    for i, members in enumerate(voters):
        table[row[np.isin(feature, members)], i] = True
    table[:, len(voters) :] = np.array([x[2] for x in rows], np.int64).reshape(-1, 1) >> np.arange(3) & 1
    chance = label_model(table, marks) if len(rows) else np.zeros(0)
    return Linear(vocabulary, *fit_linear(row, feature, chance, len(vocabulary.keys)))


def score_toxicity(
    documents: DataFrame, labels: DataFrame, learn: Column | None = None, label: str = "toxic", sample_rows: int = SAMPLE_ROWS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Add ``toxicity_score``, the probability that a document is toxic, to every row.

    Only the text is an input.  The models are fitted on at most
    ``sample_rows`` labelled documents that meet ``learn``.  Null and empty
    texts get the score of a text without any known word, repeated rows are
    scored alike, and a column already called ``toxicity_score`` is replaced.
    """
    model = fit_toxicity(labelled_texts(documents, labels, label, learn, sample_rows, id_column, text_column))
    names = [name for name in documents.columns if name != "toxicity_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(text_column)))], [*names, "toxicity_score"])

    rows = documents.select(*names)
    return rows.mapInArrow(score, rows.withColumn("toxicity_score", F.lit(0.0)).schema)
