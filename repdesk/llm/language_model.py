"""Document scores by a log-bilinear neural language model over word classes.

Frequent words are classes of their own.  All others share classes with words
that begin and end alike, which in most languages tells their language and
often their part in a sentence, so context bears on every word while the
network stays small however large the vocabulary grows.  It predicts
the class of a word from the two before it: their vectors, each weighted by
position, add up to a query, whose product with a class's vector (plus a bias)
is the class's score.  Within a shared class, words keep their smoothed share
of the training counts, so the probabilities of all words add up to one.

Every task trains on its own documents by noise-contrastive estimation, and
the parameters are averaged over all tokens.  The normalizing constants of all
contexts then follow from batched matrix products, once, which leaves table
lookups for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.llm.tables import read_text_table
from repdesk.llm.words import LOWER, Words, mix, words_of
from repdesk.session import materialize

OWN, SHARED, SIZE = 256, 256, 16        # words with a class of their own, shared classes, length of a vector
CLASSES = OWN + SHARED
HEAD = 200_000                          # most frequent words whose counts every task holds; the others are joined
BATCH, NOISE, RATE = 1024, 128, 0.1
END = np.uint64(0x2545F4914F6CDD1D)     # stands for the end of a text


_STOPS = np.isin(np.arange(256), list(b".,;:!?"))


def shapes(w: Words) -> np.ndarray:
    """Shared class of each word, from 0: by its first and its last two bytes, and whether punctuation follows."""
    stop = _STOPS[w.data[w.end - 1]] & (w.end - w.start > 1) if len(w.end) else np.zeros(0, bool)
    last = w.end - 1 - stop
    byte = lambda at: LOWER[w.data[np.maximum(at, w.start)]].astype(np.uint64)
    return (mix(byte(last) + (byte(last - 1) << np.uint64(8)) + (byte(w.start) << np.uint64(16)) + (stop.astype(np.uint64) << np.uint64(24))) % np.uint64(SHARED)).astype(np.int64)


def token_stream(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Index of the first text, then text, hash and shared class of each token, ends of texts included."""
    for w in words_of(column):
        row = np.concatenate([w.row, np.arange(w.rows)])
        order = np.argsort(row, kind="stable")
        yield w.first, row[order], np.concatenate([w.hash, np.full(w.rows, END)])[order], np.concatenate([shapes(w), np.zeros(w.rows, np.int64)])[order]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64)), *((token, shape) for _, _, token, shape in token_stream(batch.column(0)))]
        token, shape = (np.concatenate(x) for x in zip(*found))
        word, at, n = np.unique(token, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n), pa.array(shape[at])], ["word", "n", "shape"])


@dataclass
class Vocabulary:
    """The most frequent words in order of their hashes, with counts and classes, and the totals of each class."""

    word: np.ndarray
    count: np.ndarray
    own: np.ndarray             # class of each word, -1 where it shares one
    class_tokens: np.ndarray
    class_words: np.ndarray

    def look_up(self, token: np.ndarray, shape: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each token; the count is -1 for words that aren't held."""
        shared = OWN + shape
        if not len(self.word):
            return shared, np.full(len(token), -1)
        at = np.minimum(np.searchsorted(self.word, token), len(self.word) - 1)
        held = self.word[at] == token
        return np.where(held & (self.own[at] >= 0), self.own[at], shared), np.where(held, self.count[at], -1)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Hold the words from the lowest count on with which they are no more than HEAD."""
    step = F.floor(F.log2("c") * 16)
    steps = counts.groupBy(step.alias("step")).count().toPandas().sort_values("step", ascending=False)
    held = steps.step[steps["count"].cumsum() <= HEAD]
    head = counts.filter(step >= int(held.min())).toPandas() if len(held) else counts.limit(0).toPandas()
    head = head.sort_values(["c", "word"], ascending=[False, True])
    word, count = head.word.to_numpy(np.int64).view(np.uint64), head.c.to_numpy(np.int64)
    own = np.where(np.arange(len(word)) < OWN, np.arange(len(word)), -1)
    order = np.argsort(word)
    shared = (counts.filter(~F.col("word").isin(head.word[:OWN].tolist()))
              .groupBy(F.col("shape").alias("k")).agg(F.sum("c").alias("c"), F.count("*").alias("v")).toPandas())
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    tokens[:min(OWN, len(count))] = count[:OWN]
    tokens[OWN + shared.k.to_numpy(np.int64)], words[OWN + shared.k.to_numpy(np.int64)] = shared.c, shared.v
    return Vocabulary(word[order], count[order], own[order], tokens, words)


def contexts(row: np.ndarray, kind: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the token before each one and of the one before that; texts begin after ends."""
    one, two = np.full(len(kind), end), np.full(len(kind), end)
    one[1:] = np.where(row[1:] == row[:-1], kind[:-1], end)
    two[2:] = np.where(row[2:] == row[:-2], kind[:-2], end)
    return one, two


class LogBilinear:
    """Class vectors, position weights and biases, trained by noise-contrastive estimation."""

    def __init__(self, class_tokens: np.ndarray, values: np.ndarray | None = None):
        self.noise = (class_tokens + 1) / (class_tokens + 1).sum()
        rng = np.random.default_rng(0)
        start = [rng.normal(0, 0.1, CLASSES * SIZE), np.ones(SIZE), np.full(SIZE, 0.5), np.log(self.noise)]
        self.values = np.concatenate(start) if values is None else values
        cut = np.cumsum([len(x) for x in start])
        self.vectors = self.values[:cut[0]].reshape(CLASSES, SIZE)
        self.near, self.far, self.bias = self.values[cut[0]:cut[1]], self.values[cut[1]:cut[2]], self.values[cut[2]:]
        self.squares = np.full(len(self.values), 1e-2)

    def learn(self, one: np.ndarray, two: np.ndarray, kind: np.ndarray, rng: np.random.Generator) -> None:
        """One step on a batch: tell its words from NOISE classes drawn by their frequency."""
        r, n = self.vectors, len(kind)
        noise = rng.choice(CLASSES, NOISE, p=self.noise)
        query = r[one] * self.near + r[two] * self.far
        score = (query * r[kind]).sum(1) + self.bias[kind] - np.log(NOISE * self.noise[kind])
        against = query @ r[noise].T + self.bias[noise] - np.log(NOISE * self.noise[noise])
        up = 1 / (1 + np.exp(score)) / n
        down = -1 / (1 + np.exp(-against)) / n
        pull = up[:, None] * r[kind] + down @ r[noise]
        step = np.zeros(len(self.values))
        vectors = step[:r.size].reshape(r.shape)
        for where, part in ((kind, up[:, None] * query), (one, pull * self.near), (two, pull * self.far), (noise, down.T @ query)):
            for d in range(SIZE):
                vectors[:, d] += np.bincount(where, part[:, d], CLASSES)
        step[r.size:r.size + SIZE] = (pull * r[one]).sum(0)
        step[r.size + SIZE:r.size + 2 * SIZE] = (pull * r[two]).sum(0)
        step[r.size + 2 * SIZE:] = np.bincount(kind, up, CLASSES) + np.bincount(noise, down.sum(0), CLASSES)
        self.squares += step ** 2
        self.values += RATE * step / np.sqrt(self.squares)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Scores by (class before, class) with biases and by (class before that, class), the constants taken off: see ``scores``."""
        near = (self.vectors * self.near) @ self.vectors.T + self.bias
        far = (self.vectors * self.far) @ self.vectors.T
        total = np.empty((CLASSES, CLASSES))
        for k in range(CLASSES):        # all contexts with this class before: one product of exponentials
            both = near[k] + far
            top = both.max(1, keepdims=True)
            total[k] = (top + np.log(np.exp(both - top).sum(1, keepdims=True)))[:, 0]
        return np.stack([near, far]), total


def train(texts: DataFrame, words: Vocabulary, end: int) -> LogBilinear:
    """Train on every text, in parallel, and average the parameters by the tokens they have seen."""
    def run(batches):
        model, rng, seen = LogBilinear(words.class_tokens), np.random.default_rng(1), 0
        for batch in batches:
            for _, row, token, shape in token_stream(batch.column(0)):
                kind = words.look_up(token, shape)[0]
                one, two = contexts(row, kind, end)
                order = rng.permutation(len(kind))
                for a in range(0, len(order), BATCH):
                    own = order[a:a + BATCH]
                    model.learn(one[own], two[own], kind[own], rng)
                seen += len(kind)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(model.values))), pa.array(model.values * seen), pa.array(np.full(len(model.values), seen, np.int64))], ["k", "v", "n"])

    mean = texts.mapInArrow(run, "k long, v double, n long").groupBy("k").agg((F.sum("v") / F.sum("n")).alias("v")).toPandas()
    return LogBilinear(words.class_tokens, mean.sort_values("k").v.to_numpy(float).copy() if len(mean) else None)


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model of the documents that aren't held out.

    Takes doc_id and text. Tokens are the lower-cased words and one end per
    text. Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (unigram log10 probability with half a
    count added to each word and to unseen ones) and score (the model's log10
    probability). Null and empty texts are one end. Repeated rows are scored
    each on their own; without training documents all words are unseen.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"), held_out.alias("held_out"))
    texts = docs.filter(~F.coalesce("held_out", F.lit(False))).select("text")
    counts = materialize(texts.mapInArrow(_count, "word long, n long, shape long").groupBy("word").agg(F.sum("n").alias("c"), F.any_value("shape").alias("shape")), "counts")
    totals = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    words = vocabulary(counts)
    end = int(words.look_up(np.array([END]), np.array([0]))[0][0])
    model = train(texts, words, end)
    by_place, constant = model.tables()
    spread = np.where(np.arange(CLASSES) < OWN, 0, np.log10(words.class_tokens + 0.5 * (words.class_words + 1)))

    def run(batches):
        for batch in batches:
            for first, row, token, shape in token_stream(batch.column(1)):
                kind, count = words.look_up(token, shape)
                one, two = contexts(row, kind, end)
                log = (by_place[0][one, kind] + by_place[1][two, kind] - constant[one, two]) / np.log(10) - spread[kind]
                held, rows = count >= 0, int(row[-1]) + 1
                share = np.where(held, np.log10(np.maximum(count, 0) + 0.5), 0)
                rest = row[~held]
                edges = np.append(0, np.cumsum(np.bincount(rest, minlength=rows))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, rows), batch.column(2).slice(first, rows), pa.array(np.bincount(row, minlength=rows)),
                    pa.array(np.bincount(row[held], minlength=rows)), pa.array(np.bincount(row, share, rows)),
                    pa.array(np.bincount(row, log + np.where(kind < OWN, 0, share), rows)),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(token[~held].view(np.int64)))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base", "log", "rest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text", "held_out").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, log double, rest array<long>")
    # The row's number is fixed by being written; rare words meet their counts in a join and return to their row.
    parts = materialize(parts.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (parts.select("row", F.explode("rest").alias("word")).join(counts.select("word", "c"), "word", "left").groupBy("row")
            .agg(F.count("c").alias("more"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("share")))
    every = F.lit(float(np.log10(totals.n + 0.5 * (totals.v + 1))))
    share = F.coalesce("share", F.lit(0.0))
    return parts.drop("rest").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(totals.n).cast("long").alias("train_tokens"),
        (F.col("base") + share - F.col("n_tokens") * every).alias("base_score"), (F.col("log") + share).alias("score"))


def language_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by a checksum of doc_id, is held out from training."""
    return score_documents(read_text_table(spark, base, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
