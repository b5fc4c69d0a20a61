"""Language identification in two steps: the language family, then the language within it.

Texts are described by hashed runs of one to three bytes.  Linear support
vector machines, one for each pair of classes, first choose the family and
then decide between its closely related languages.  They are trained on a
bounded sample of labelled documents and applied to every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.llm.tables import read_text_table
from repdesk.llm.words import LOWER, chunks, text_buffers

#: Language family by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    **dict.fromkeys(("en", "de", "nl", "sv", "da", "no", "is", "af"), "germanic"),
    **dict.fromkeys(("fr", "es", "it", "pt", "ro", "ca", "gl"), "romance"),
    **dict.fromkeys(("ru", "uk", "be", "bg", "pl", "cs", "sk", "sl", "hr", "sr", "mk"), "slavic"),
}

SIZE = 4096             # hashed features
PER_LANGUAGE = 800      # documents of each language that are expected in the training sample
ROUNDS, DECAY = 400, 1e-4
UNKNOWN = "und"

_LETTER = LOWER.astype(np.uint64)
_LETTER[[*range(0, 65), *range(91, 97), *range(123, 128)]] = 32    # all but letters counts as a gap


def features(column: pa.Array, rows: int = 256) -> Iterator[np.ndarray]:
    """Features of some texts at a time, each of length 1: square roots of how often the hashed runs occur."""
    offsets, data = text_buffers(column)
    for a, b in chunks(offsets):
        for lo in range(a, b, rows):
            hi = min(lo + rows, b)
            letters = _LETTER[data[offsets[lo]:offsets[hi]]]
            row = np.repeat(np.arange(hi - lo), np.diff(offsets[lo:hi + 1]))
            found = np.zeros((hi - lo) * SIZE)
            code = np.zeros(len(letters), np.uint64)
            for n in range(3):
                code = code[:len(letters) - n] * np.uint64(257) + letters[n:] + np.uint64(1)
                same = row[:len(code)] == row[n:]
                slot = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
                found += np.bincount(row[:len(code)][same] * SIZE + slot[same].astype(np.int64), minlength=len(found))
            found = np.sqrt(found.reshape(-1, SIZE))
            yield (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def train_duel(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Weights (the last one is the bias) that are positive for the first class: a linear SVM with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(first, 1.0, -1.0).astype(np.float32)
    weight = np.where(first, 0.5 / max(first.sum(), 1), 0.5 / max((~first).sum(), 1)).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    for _ in range(ROUNDS):
        short = np.maximum(0, 1 - y * (x @ w))
        w -= 0.5 * (DECAY * w - 2 * (weight * short * y) @ x)
    return w


class Discriminator:
    """One duel for each pair of classes; the class with the most wins, then the largest margins, is chosen."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((x.shape[1] + 1, len(self.pairs)), np.float32)
        for k, (a, b) in enumerate(self.pairs):
            own = (labels == self.classes[a]) | (labels == self.classes[b])
            self.weights[:, k] = train_duel(x[own], labels[own] == self.classes[a])

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each row's class, and how sure its closest duel is (0 to 1)."""
        margin = np.clip(x @ self.weights[:-1] + self.weights[-1], -5, 5)
        points = np.zeros((len(x), len(self.classes)))
        least = np.full((len(x), len(self.classes)), 5.0)
        for k, (a, b) in enumerate(self.pairs):
            for c, m in ((a, margin[:, k]), (b, -margin[:, k])):
                points[:, c] += (m > 0) + m / 100
                least[:, c] = np.minimum(least[:, c], m)
        best = points.argmax(1)
        return best, 1 / (1 + np.exp(-3 * least[np.arange(len(x)), best]))


class LanguageModel:
    """A discriminator of families, and one for the languages of each."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        family = np.array([FAMILIES.get(x, x) for x in languages], object)
        self.families = Discriminator(x, family)
        self.languages = [Discriminator(x[family == f], languages[family == f]) for f in self.families.classes]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.families.choose(x)
        out = np.full(len(x), None, object)
        for k, model in enumerate(self.languages):
            own = np.flatnonzero(family == k)
            if len(own):
                best, more = model.choose(x[own])
                out[own] = np.array(model.classes, object)[best]
                sure[own] *= more
        return out, sure


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit the machines to about PER_LANGUAGE texts of each language, and twice as many at most, chosen by their hash.

    ``labelled`` has text and lang; rows without a language don't count, and
    copies of a text count once. Of languages with fewer texts all are
    taken. None if there are none.
    """
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").withColumn("key", F.xxhash64("text"))
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, PER_LANGUAGE / n))])
    order = Window.partitionBy("lang").orderBy(F.pmod("key", F.lit(1_000_003)), "key")
    picked = (rows.filter(F.pmod("key", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
              .groupBy("lang", "key").agg(F.any_value("text").alias("text"))
              .withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= 2 * PER_LANGUAGE))

    def describe(batches):
        for batch in batches:
            x = np.concatenate([np.zeros((0, SIZE), np.float32), *features(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.astype(np.float16).tobytes() for r in x], pa.binary())], ["lang", "x"])

    sample = picked.select("lang", "text").mapInArrow(describe, "lang string, x binary").toPandas().sort_values(["lang", "x"])
    if sample.empty:
        return None
    return LanguageModel(np.stack([np.frombuffer(x, np.float16) for x in sample.x]).astype(np.float32), sample.lang.to_numpy(object))


def predicted(model: LanguageModel | None, text: Column) -> Column:
    """struct(lang, score) of a text column."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            done = [model.predict(x) for x in features(column)]
            yield pa.StructArray.from_arrays([pa.array([v for lang, _ in done for v in lang], pa.string()),
                                              pa.array(np.concatenate([np.zeros(0), *(s for _, s in done)]), pa.float64())], ["lang", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return none
    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = F.arrow_udf(run, "lang string, score double").asNondeterministic()(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(none)


def identify_languages(documents: DataFrame, held_out: Column) -> DataFrame:
    """Predict the language of every text from those of the documents that aren't held out.

    Takes doc_id, text and lang; only the text enters a prediction. Returns
    doc_id, held_out, lang_pred and score (0 to 1). Texts that are null or
    have no letter are ``und`` with score 0, as are all texts if no document
    has a language to learn from. Repeated rows are predicted alike.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"), "lang", held_out.alias("held_out"))
    model = train(docs.filter(~F.coalesce("held_out", F.lit(False))))
    return docs.select("doc_id", "held_out", predicted(model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def language_id_job(spark: SparkSession, base: str) -> DataFrame:
    """Languages of all documents; a quarter of them, by a checksum of doc_id, is held out from training."""
    return identify_languages(read_text_table(spark, base, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
