"""Scoring texts with a small causal self-attention model on subword ids.

A position attends to earlier positions of its window and predicts by copying
the ids that followed there.  A learned gate mixes this with how often ids
follow each other in the whole corpus, so that no output layer over the
vocabulary is needed.  Counts, attention and gate all learn from every window
of every training document: a model is trained on each part of the texts, and the
mean of these models scores.  Long texts are scored in overlapping windows, each id
once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.bpe import load_bpe
from cumulus.llm.texts import WHITE_SPACE, Hasher, lower_ascii, slices, sums_by_text, utf8, word_bounds
from cumulus.sources.storage import run_folder

#: Ids scored in a window, and ids before them that it also sees.
NEW_IDS = 32
SEEN_BEFORE = 32
SIZE = 16
#: The end of a text; the rank file leaves this id free.
END = 50_256
#: Entries at most in the tables that every task holds; all others are looked up by joins.
COMMON_PAIRS = 1 << 20
COMMON_TRIPLES = 1 << 21
COMMON_WORDS = 1 << 20
#: About how many ids one model trains on.
TRAINED_TOGETHER = 1 << 21

_DISCOUNT = 0.6
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_EXPERTS = 4  # copied, after two ids, after one, any id
#: Which places of a window each new one may look at.
_EARLIER = (np.arange(SEEN_BEFORE + NEW_IDS) < np.arange(NEW_IDS)[:, None] + SEEN_BEFORE).astype(np.float32)
_COLUMNS = [f"x{i}" for i in range(SIZE)]
_ONES = np.ones(SEEN_BEFORE + NEW_IDS, np.float32)


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, which end at ASCII white space, with A to Z in lower case."""
    data, offsets = utf8(texts)
    data = lower_ascii(data)
    starts, ends, ranges = word_bounds(data, offsets, WHITE_SPACE)
    return (Hasher(data)(starts, ends) if len(starts) else np.zeros(0, np.uint64)).view(np.int64), ranges


class Counts:
    """A bounded table of numbers by 64-bit key."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        keys = keys.view(np.uint64) * _SPREAD
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order]
        bits = max(len(keys).bit_length(), 1)
        self.shift = np.uint64(64 - bits)
        bucket = (self.keys >> self.shift).astype(np.int64)
        self.starts = np.searchsorted(bucket, np.arange((1 << bits) + 1)).astype(np.int32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, 0 for keys that aren't in the table."""
        shape, keys = keys.shape, keys.view(np.uint64).ravel() * _SPREAD
        out = np.zeros(len(keys), self.counts.dtype)
        bucket = (keys >> self.shift).astype(np.int64)
        at, last, row = self.starts[bucket], self.starts[bucket + 1], np.arange(len(keys))
        while len(row):
            left = at < last
            row, at, last = row[left], at[left], last[left]
            same = self.keys[at] == keys[row]
            out[row[same]] = self.counts[at[same]]
            row, at, last = row[~same], at[~same] + 1, last[~same]
        return out.reshape(shape)


def common_counts(counts: DataFrame, most: int) -> tuple[Counts, int]:
    """The largest ``n`` of ``key, n`` rows, at most ``most`` of them, and the least count among them."""
    least, rows = 1 << 62, 0
    for n, keys in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        if rows + keys > most:
            break
        least, rows = n, rows + keys
    found = counts.where(F.col("n") >= least).select("key", "n").toArrow()
    return Counts(found["key"].to_numpy(), found["n"].to_numpy()), least


class Corpus:
    """What the whole corpus tells about ids: how often they occur and follow one or two others.

    ``pairs`` and ``triples`` hold how often the common ones occur, and
    ``followers`` how many different ids follow a common pair.  ``kinds`` has
    the same for single ids.  ``rare`` has both numbers for all other pairs and
    triples that the texts at hand may hold.
    """

    def __init__(self, ids: np.ndarray, kinds: np.ndarray, pairs: Counts, followers: Counts, triples: Counts, rare: tuple[Counts, Counts] | None = None):
        self.ids, self.kinds, self.pairs, self.followers, self.triples, self.rare = ids, kinds, pairs, followers, triples, rare
        self.logs = (np.log1p(ids) / 10).astype(np.float32)
        self.anywhere = (ids + 0.1) / (ids.sum() + 0.1 * len(ids))
        # What the known pairs leave to all other ids.
        self.left = np.where(ids > 0, _DISCOUNT * kinds / np.maximum(ids, 1), 1)

    def with_rare(self, keys: np.ndarray, counts: np.ndarray, followers: np.ndarray) -> Corpus:
        """The same corpus with numbers for some rare pairs and triples; keys may repeat."""
        keys, first = np.unique(keys, return_index=True)
        return Corpus(self.ids, self.kinds, self.pairs, self.followers, self.triples, (Counts(keys, counts[first]), Counts(keys, followers[first])))

    def _number(self, common: Counts, which: int, keys: np.ndarray, least: np.ndarray | int) -> np.ndarray:
        found = common(keys)
        if self.rare is not None:
            other = found == 0
            found[other] = self.rare[which](keys[other])
        return np.maximum(found, least)

    def chances(self, earlier: np.ndarray, before: np.ndarray, ids: np.ndarray, own: int = 0, least: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each id after the two ids before it, and after the last alone.

        ``own`` is how often the ids themselves were counted in the corpus, and
        ``least`` is 1 for texts that are part of it.
        """
        follow = np.maximum(self._number(self.pairs, 0, pair_key(before, ids), least) - own - _DISCOUNT, 0) / np.maximum(self.ids[before] - own, 1)
        follow += self.left[before] * self.anywhere[ids]
        context = pair_key(earlier, before)
        times = np.where((before == END) | (earlier < 0), 0, self._number(self.pairs, 0, context, least))
        known = np.maximum(self._number(self.triples, 0, triple_key(earlier, before, ids), least) - own - _DISCOUNT, 0)
        known += _DISCOUNT * self._number(self.followers, 1, context, least) * follow
        return np.where(times > own, known / np.maximum(times - own, 1), follow), follow


def text_keys(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all pairs and triples in texts that each end with the end id."""
    before = np.append(np.uint16(END), ids[:-1])
    within = np.flatnonzero(before[1:] != END) + 1
    return pair_key(before, ids), triple_key(before[within - 1], before[within], ids[within])


def pair_key(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A key below 2^32 for two ids."""
    return before.astype(np.uint64) << np.uint64(16) | ids.astype(np.uint64)


def triple_key(earlier: np.ndarray, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A key of at least 2^32 for three ids."""
    return (earlier.astype(np.uint64) + np.uint64(1)) << np.uint64(32) | pair_key(before, ids)


def text_chances(ids: np.ndarray, corpus: Corpus, own: int, learned: np.ndarray) -> np.ndarray:
    """The two chances of :meth:`Corpus.chances` for each id of texts that each end with the end id.

    ``learned`` marks ids in texts of the corpus.  Each different triple is
    looked up once.
    """
    before = np.append(np.uint16(END), ids[:-1])
    earlier = np.append(np.uint16(END), before[:-1]).astype(np.int64)
    earlier[before == END] = -1
    keys, at = np.unique(triple_key(earlier, before, ids) | learned.astype(np.uint64) << np.uint64(63), return_inverse=True)
    low = np.uint64(0xFFFF)
    found = corpus.chances(
        (keys << np.uint64(1) >> np.uint64(33)).astype(np.int64) - 1, (keys >> np.uint64(16) & low).astype(np.int64), (keys & low).astype(np.int64),
        own, (keys >> np.uint64(63)).astype(np.int64),
    )
    return np.stack(found, axis=1).astype(np.float32)[at]


def windows(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Overlapping windows of all texts; each row has the ids seen before, then the new ones.

    ``ends`` has where each text ends in ``ids``.  Places outside the text are
    -1; the place just before a text holds the end id.
    """
    begins = np.append(0, ends[:-1])
    count = -(-(ends - begins) // NEW_IDS)
    text = np.repeat(np.arange(len(ends)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    place = nth[:, None] * NEW_IDS + np.arange(-SEEN_BEFORE - 1, NEW_IDS)
    at = begins[text][:, None] + place
    inside = (place >= 0) & (at < ends[text][:, None])
    found = np.where(inside, ids[np.clip(at, 0, len(ids) - 1)], -1)
    found[place == -1] = END
    return found


class Attention(NamedTuple):
    """One attention head over (id before, id) places, and the gate."""

    vectors: np.ndarray
    nearness: np.ndarray
    gate: np.ndarray

    def look(self, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How much each new place attends to all earlier ones, before these are divided by their sum, and what the gate sees."""
        before = window[:, :-1]
        vectors = self.vectors[before]
        asked = vectors[:, SEEN_BEFORE:]
        scores = asked @ vectors.transpose(0, 2, 1)
        scores += self.nearness
        # Only the first window of a text has places before the text.
        first = np.flatnonzero(before[:, 0] < 0)
        scores[first] += np.where(before[first] >= 0, np.float32(0), np.float32(-1e9))[:, None]
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        # An id is the one before the next place, so one comparison tells both.
        equal = (window[:, SEEN_BEFORE:, None] == window[:, None]).astype(np.float32)
        return scores, equal[:, 1:, 1:], np.einsum("bij,ij->bi", equal[:, :-1, :-1], _EARLIER), asked, vectors

    def experts(self, window: np.ndarray, corpus: Corpus, scores: np.ndarray, same: np.ndarray, again: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Chances of each new id by each expert, and the gate's inputs; ``known`` has those by :func:`text_chances`, if they were looked up before."""
        earlier, before, ids = window[:, SEEN_BEFORE - 1 : -2], np.maximum(window[:, SEEN_BEFORE:-1], 0), np.maximum(window[:, SEEN_BEFORE + 1 :], 0)
        chances = np.empty((*ids.shape, _EXPERTS), np.float32)
        total = scores @ _ONES
        chances[..., 0] = np.einsum("bij,bij->bi", scores, same) / (total + np.float32(1e-9))
        chances[..., 1:3] = np.stack(corpus.chances(earlier, before, ids), axis=-1) if known is None else known
        chances[..., 3] = 1 / (END + 1)
        seen = np.empty((*ids.shape, 5), np.float32)
        seen[..., 0], seen[..., 1], seen[..., 2], seen[..., 3], seen[..., 4] = 1, corpus.logs[before], np.log1p(again), again > 0, total < 1e-9
        return chances, seen

    def mix(self, seen: np.ndarray) -> np.ndarray:
        logits = seen @ self.gate
        mixed = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return mixed / mixed.sum(axis=-1, keepdims=True)

    def log10(self, window: np.ndarray, corpus: Corpus, known: np.ndarray) -> np.ndarray:
        """The summed log10 probability of the new ids of each window."""
        scores, same, again, _, _ = self.look(window)
        chances, seen = self.experts(window, corpus, scores, same, again, known)
        found = np.log10(np.einsum("bie,bie->bi", chances, self.mix(seen)), dtype=np.float64)
        return np.where(window[:, SEEN_BEFORE + 1 :] >= 0, found, 0).sum(axis=1)


def untrained() -> Attention:
    """Random vectors, so that a place first looks for others with the same id before it."""
    vectors = np.random.default_rng(2).normal(0, 0.55, (END + 1, SIZE)).astype(np.float32)
    nearness = np.where(_EARLIER > 0, 0, -1e9).astype(np.float32)
    gate = np.zeros((5, _EXPERTS), np.float32)
    gate[0] = [-2, 1, 0, -3]
    gate[4, 0] = -1e4  # the first id of a text has nothing to copy
    return Attention(vectors, nearness, gate)


class Training:
    """Fits vectors, nearness and gate by Adam on the log probability of the new ids, a few windows at a time."""

    def __init__(self, rate: float = 0.02):
        self.params = [x.copy() for x in untrained()]
        self.first, self.second = ([np.zeros_like(p) for p in self.params] for _ in range(2))
        self.rate, self.steps = rate, 0
        # How many places were trained with each id before them.
        self.seen = np.zeros(END + 1, np.int64)

    def add(self, sample: np.ndarray, corpus: Corpus, known: np.ndarray) -> None:
        """Train once on every window of ``sample``, whose texts are part of the corpus; ``known`` has their :func:`text_chances`."""
        self.seen += np.bincount(sample[:, SEEN_BEFORE:-1][sample[:, SEEN_BEFORE + 1 :] >= 0], minlength=END + 1)
        rows = np.random.default_rng(4).permutation(len(sample))
        for at in range(0, len(rows), 64):
            self._step(sample[rows[at : at + 64]], corpus, known[rows[at : at + 64]])

    def _step(self, window: np.ndarray, corpus: Corpus, known: np.ndarray) -> None:
        model = Attention(*self.params)
        scores, same, again, asked, vectors = model.look(window)
        chances, seen = model.experts(window, corpus, scores, same, again, known)
        mixed = model.mix(seen)
        parts = chances * mixed
        total = parts.sum(axis=-1, keepdims=True)
        new = window[:, SEEN_BEFORE + 1 :] >= 0
        held = new[..., None] / np.float32(max(new.sum(), 1))
        for_gate = (mixed - parts / total) * held
        scores *= -(mixed[..., :1] / total) * held / ((scores @ _ONES)[..., None] + np.float32(1e-9))
        inner = same - chances[..., :1]
        inner *= scores
        by_place = inner.transpose(0, 2, 1) @ asked
        by_place[:, SEEN_BEFORE:] += inner @ vectors
        # Only the vectors of ids in these windows change.
        before = np.maximum(window[:, :-1], 0).ravel().astype(np.uint16)
        order = np.argsort(before, kind="stable")
        before = before[order]
        starts = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        ids = before[starts]
        slopes = [np.add.reduceat(by_place.reshape(-1, SIZE)[order], starts), inner.sum(axis=0), np.einsum("bik,bie->ke", seen, for_gate)]
        self.steps += 1
        for p, g, m, v, at in zip(self.params, slopes, self.first, self.second, (ids, ..., ...), strict=True):
            m[at] += 0.1 * (g - m[at])
            v[at] += 0.01 * (g * g - v[at])
            p[at] -= (self.rate * m[at] / (1 - 0.9**self.steps) / (np.sqrt(v[at] / (1 - 0.99**self.steps)) + 1e-7)).astype(np.float32)

    def weighted(self) -> pa.RecordBatch:
        """The parameters in rows of :data:`SIZE` numbers with how much each row was trained; ids that weren't seen are left out."""
        vectors, *others = self.params
        ids = np.flatnonzero(self.seen)
        others = np.concatenate([x.ravel() for x in others])
        others = np.pad(others, (0, -len(others) % SIZE)).reshape(-1, SIZE)
        rows = np.concatenate([vectors[ids], others])
        weights = np.append(self.seen[ids], np.full(len(others), self.steps))
        places = np.append(ids, END + 1 + np.arange(len(others)))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (places, weights, *rows.T.copy())], ["place", "weight", *_COLUMNS])


def summed_models(trained: DataFrame) -> np.ndarray:
    """Add up the :meth:`Training.weighted` rows of all models, each times its weight, for :func:`mean_model`."""
    sums = trained.groupBy("place").agg(F.sum("weight"), *[F.sum(F.col(c).cast("double") * F.col("weight")) for c in _COLUMNS]).toArrow()
    if not len(sums):
        return np.zeros(0)
    place, weight, *rows = (x.to_numpy() for x in sums.columns)
    data, weights = np.zeros((place.max() + 1, SIZE)), np.zeros(place.max() + 1)
    data[place], weights[place] = np.stack(rows, axis=1), weight
    others = NEW_IDS * (SEEN_BEFORE + NEW_IDS) + 5 * _EXPERTS
    return np.concatenate([data[: END + 1].ravel(), weights[: END + 1], data[END + 1 :].ravel()[:others], weights[-1:]])


def mean_model(sums: np.ndarray) -> Attention:
    """The mean of the models that :func:`summed_models` added up; ids that none has seen keep their first vectors."""
    model = untrained()
    sizes = np.cumsum([model.vectors.size, END + 1, model.nearness.size, model.gate.size])
    vectors, seen, nearness, gate, steps = np.split(sums, sizes)
    vectors = np.where(seen[:, None] > 0, vectors.reshape(-1, SIZE) / np.maximum(seen, 1)[:, None], model.vectors)
    others = [(x / steps).reshape(old.shape).astype(np.float32) for x, old in ((nearness, model.nearness), (gate, model.gate))]
    return Attention(vectors.astype(np.float32), *others)


def in_buckets(rows: DataFrame, buckets: int, path: str) -> DataFrame:
    """Write rows so that each ``part`` lies in one bucket and later steps needn't shuffle them, and read them."""
    spark, table = rows.sparkSession, f"language_model_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets, "part").option("path", path).option("compression", "zstd").saveAsTable(table)
    written = spark.table(table)
    # The files stay, and the data frame knows them; only the name goes.
    spark.sql(f"DROP TABLE {table}")
    return written


def score_texts(
    documents: DataFrame, rank_file: str, learn: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every whole text with models learned from the rows that meet ``learn``.

    Returns ``id, learned, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are the words of a text and its end; ``n_known`` of them
    occur in the training texts, which have ``train_tokens``.  ``base_score``
    is the log10 probability by add-one word counts and ``score`` that by the
    attention model.  A null text is empty and has only its end.  Repeated rows
    are scored each, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "language_model")
    texts = documents.select(
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned")
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "text"):
            held.append(np.unique(word_keys(batch.column("text"))[0], return_counts=True))
            size += len(held[-1][0])
            if size > 1_000_000:
                yield _summed(held)
                held, size = [], 0
        if held:
            yield _summed(held)

    learning = texts.where("learned")
    learning.select("text").mapInArrow(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    size = texts.withColumn("reader", F.spark_partition_id()).agg(
        F.count_if("learned").alias("ends"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes"), F.coalesce(F.max("reader"), F.lit(0)).alias("last")
    ).first()
    # An id stands for about three bytes.
    ends, parts, readers = size["ends"], max(size["bytes"] // 3 // TRAINED_TOGETHER, 1), size["last"] + 1
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    tokens, distinct = total["n"] + ends, total["distinct"] + (ends > 0)
    common, least = common_counts(words, COMMON_WORDS)
    shared_words = spark.sparkContext.broadcast(common)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = load_bpe(rank_file), np.array([END], np.uint16)
        first, done = TaskContext.get().partitionId() * parts // readers, 0
        for batch in slices(batches, "text"):
            keys, ranges = word_keys(batch.column("text"))
            counts = shared_words.value(keys)
            known = sums_by_text((counts > 0).astype(np.int64), ranges) + (ends > 0)
            logs = sums_by_text(np.where(counts > 0, np.log10(counts + 1.0), 0), ranges) + np.log10(ends + 1)
            rare = np.flatnonzero(counts == 0)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, ranges), pa.int32()), pa.array(keys[rare]))
            ids = []
            for text in batch.column("text").to_pylist():
                plain = b" ".join([b"", *text.encode().lower().split()]).decode()
                ids.append(np.append(bpe.encode(plain).astype(np.uint16), end).tobytes())
            places = np.cumsum([done, *map(len, ids)]) // 2
            done = 2 * int(places[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(first + places[:-1] // TRAINED_TOGETHER), *(batch.column(name) for name in ("row", "id", "learned")), pa.array(np.diff(ranges) + 1), pa.array(known), pa.array(logs), lists, pa.array(ids, pa.binary())],
                ["part", "row", "id", "learned", "n_tokens", "known", "logs", "rare", "ids"],
            )

    kind = documents.schema[id_column].dataType.simpleString()
    # Neighbouring texts form a part of about TRAINED_TOGETHER ids.
    encoded = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        encode, f"part long, row long, id {kind}, learned boolean, n_tokens long, known long, logs double, rare array<long>, ids binary"
    )
    encoded = in_buckets(encoded, parts, f"{folder}/encoded")

    # Words outside the common table are looked up by a join.
    looked_up = (
        encoded.select("row", F.explode("rare").alias("key"))
        .join(words.where(F.col("n") < least), "key")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "ids", 4 << 20):
            held.append(np.unique(np.concatenate(text_keys(np.frombuffer(b"".join(batch.column("ids").to_pylist()), np.uint16))), return_counts=True))
            size += len(held[-1][0])
            if size > 4_000_000:
                merged = _summed(held)
                held, size = [(merged.column("key").to_numpy(), merged.column("n").to_numpy())], merged.num_rows
                if size > 2_000_000:
                    yield merged
                    held, size = [], 0
        if held:
            yield _summed(held)

    # Triples lie beside the pair that they begin with, so that its followers are counted in place.
    context = F.when(F.col("key") < 1 << 32, F.col("key")).otherwise(F.shiftright("key", 16) - (1 << 16))
    (
        encoded.where("learned").select("ids").mapInArrow(count_keys, "key long, n long")
        .repartition(context).groupBy(context.alias("context"), "key").agg(F.sum("n").alias("n"))
        .write.option("compression", "zstd").parquet(f"{folder}/counts")
    )
    counts = spark.read.parquet(f"{folder}/counts")
    is_pair = F.col("key") == F.col("context")
    counts.groupBy(F.col("context").alias("key")).agg(F.sum(F.when(is_pair, F.col("n"))).alias("n"), F.count_if(~is_pair).alias("followers")).write.parquet(f"{folder}/pairs")
    pairs, triples = spark.read.parquet(f"{folder}/pairs"), counts.where(~is_pair).select("key", "n", F.lit(0).cast("long").alias("followers"))

    ids, kinds = np.zeros(END + 1, np.int64), np.zeros(END + 1, np.int64)
    for key, n in pairs.groupBy(F.col("key").bitwiseAND(0xFFFF)).agg(F.sum("n")).collect():
        ids[key] = n
    for key, n in pairs.groupBy(F.shiftright("key", 16)).count().collect():
        kinds[key] = n
    common_pairs, least_pair = common_counts(pairs, COMMON_PAIRS)
    common_triples, least_triple = common_counts(triples, COMMON_TRIPLES)
    followed = pairs.where(F.col("n") >= least_pair).select("key", "followers").toArrow()
    corpus = Corpus(ids, kinds, common_pairs, Counts(followed["key"].to_numpy(), followed["followers"].to_numpy()), common_triples)
    rare = pairs.where(F.col("n") < least_pair).union(triples.where(F.col("n") < least_triple))
    shared_corpus = spark.sparkContext.broadcast(corpus)

    def rare_keys(part: pa.Table) -> pa.Table:
        """The different pairs and triples of a part that aren't in the common tables."""
        corpus, found = shared_corpus.value, []
        for learned in (False, True):
            texts = part.filter(pc.equal(part["learned"], learned))
            for keys, common in zip(text_keys(np.frombuffer(b"".join(texts["ids"].to_pylist()), np.uint16)) if len(texts) else (), (corpus.pairs, corpus.triples), strict=False):
                keys = np.unique(keys)
                keys = keys[common(keys) == 0]
                found.append(pa.table({"part": np.full(len(keys), part["part"][0].as_py()), "learned": np.full(len(keys), learned), "key": keys.view(np.int64)}))
        return pa.concat_tables(found)

    # Pairs and triples outside the common tables are looked up by a join.  In
    # a text of the corpus, those without a result occur once.
    if rare.isEmpty():
        found = spark.range(0).select(*[F.col("id").alias(name) for name in ("part", "key", "n", "followers")])
    else:
        found = (
            encoded.select("part", "learned", "ids").groupBy("part").applyInArrow(rare_keys, "part long, learned boolean, key long")
            .join(rare, "key")
            .where(~F.col("learned") | (F.col("n") > 1))
            .select("part", "key", "n", "followers")
        )
        found = in_buckets(found.repartition(parts, "part"), parts, f"{folder}/found")

    def in_windows(texts: pa.Table, found: pa.Table, own: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Batches of a part's texts with their windows, the chances of the new ids there, and the number of windows of each text."""
        corpus = shared_corpus.value
        if len(found):
            corpus = corpus.with_rare(*(found[name].to_numpy() for name in ("key", "n", "followers")))
        for batch in slices(texts.sort_by("row").combine_chunks().to_batches(), "ids", 1 << 19):
            data = batch.column("ids").to_pylist()
            sizes = np.array([len(x) // 2 for x in data])
            ends, flat = np.cumsum(sizes), np.frombuffer(b"".join(data), np.uint16)
            counts = -(-sizes // NEW_IDS)
            learned = np.repeat(batch.column("learned").to_numpy(zero_copy_only=False), sizes)
            known = np.ones((counts.sum() * NEW_IDS, 2), np.float32)
            known[np.arange(len(flat)) + np.repeat((np.cumsum(counts) - counts) * NEW_IDS - (ends - sizes), sizes)] = text_chances(flat, corpus, own, learned)
            yield batch, windows(flat.astype(np.int32), ends), known.reshape(-1, NEW_IDS, 2), counts

    def learn_part(texts: pa.Table, found: pa.Table) -> pa.Table:
        training = Training()
        if len(texts):
            for _, rows, known, _ in in_windows(texts, found, 1):
                training.add(rows, shared_corpus.value, known)
        return pa.Table.from_batches([training.weighted()])

    # A model is trained on all texts of each part; the mean of these models scores.
    by_part = found.groupBy("part")
    trained = encoded.where("learned").select("part", "row", "learned", "ids").groupBy("part").cogroup(by_part).applyInArrow(
        learn_part, f"place long, weight long, {', '.join(f'{c} float' for c in _COLUMNS)}"
    )
    sums = summed_models(trained)
    shared_model = spark.sparkContext.broadcast(mean_model(sums) if len(sums) and sums[-1] else untrained())

    names = ["row", "id", "learned", "n_tokens", "known", "logs"]

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        model, corpus, scores, held = shared_model.value, shared_corpus.value, [], []
        for batch, rows, known, counts in in_windows(texts, found, 0):
            logs = np.concatenate([model.log10(rows[i : i + 64], corpus, known[i : i + 64]) for i in range(0, len(rows), 64)])
            scores.append(sums_by_text(logs, np.append(0, np.cumsum(counts))))
            held.append(batch.select(names))
        return pa.Table.from_batches(held).append_column("score", pa.array(np.concatenate(scores)))

    scored = encoded.select("part", *names, "ids").groupBy("part").cogroup(by_part).applyInArrow(
        score, f"row long, id {kind}, learned boolean, n_tokens long, known long, logs double, score double"
    )
    return scored.join(looked_up, "row", "left").select(
        "id",
        "learned",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        "score",
    )


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One batch of counts by key from several."""
    keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
    keys, at = np.unique(keys, return_inverse=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.bincount(at, counts, len(keys)).astype(np.int64))], ["key", "n"])
