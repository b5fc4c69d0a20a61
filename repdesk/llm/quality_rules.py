"""Quality rules as a ledger of measurements and failure bits.

Each document is measured once and each rule evaluated once; the ledger keeps
the measurements and one bit per failed rule.  Policies name the rules that
count, so trying another policy, or asking what each rule costs, only reads
the ledger's bits and never the texts again.

Which words mark abuse is learned by language from documents labelled toxic
or not.  Labels held out from the count set how large a share of a text such
words may be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.llm.tables import read_text_table, unused_name
from repdesk.llm.words import SPACE, Words, chunks, mix, split_words, text_buffers, words_of
from repdesk.operators.joins import bounded_broadcast

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_doubled_words", "n_exclamations", "n_insults")

#: Rule -> condition over the measurements under which a document fails it. A rule's place is its bit: append only.
RULES: dict[str, str] = {
    "too_short": "{n_words} < 10",
    "repeated_passages": "100 * {n_repeat_words} > 20 * {n_words}",
    "symbols": "10 * {n_symbols} > 3 * {n_words}",
    "repeated_lines": "{n_lines} >= 4 AND 2 * {n_dup_lines} > {n_lines}",
    "doubled_words": "{n_words} >= 10 AND 4 * {n_doubled_words} > {n_words}",
    "exclamations": "{n_words} >= 10 AND 2 * {n_exclamations} > {n_words}",
    "word_length": "{n_words} > 0 AND ({word_chars} < 2 * {n_words} OR {word_chars} > 20 * {n_words})",
    "insults": "{n_insults} >= {least} AND 10000 * {n_insults} > {limit} * {n_words}",
}

#: Version -> the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_passages"),
    "v1": tuple(RULES),
}

# Common English insults that mark abusive text when several occur together; for corpora without labels.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

HELD_OUT = 5            # one labelled document in so many sets the limit
MANY_LABELS = 2_000_000     # labels that tasks may hold, so that texts need no shuffle
ABUSE_WORDS = 100_000       # words that tasks and driver hold at most

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NEW_CHAR = ((np.arange(256) & 0xC0) != 0x80) & ~SPACE
_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def plain_words(column: pa.Array, language: np.ndarray | None = None) -> Iterator[tuple[Words, np.ndarray]]:
    """Lower-case words without punctuation, and for each its key, which differs by language."""
    offsets, data = text_buffers(pc.utf8_lower(column.fill_null("")))
    for a, b in chunks(offsets):
        part = data[offsets[a]:offsets[b]]
        w = split_words(np.where(_LETTER[part], part, np.uint8(32)), offsets[a:b + 1] - offsets[a], a)
        yield w, w.hash if language is None else mix(w.hash + language[a:b][w.row])


@dataclass(frozen=True)
class Abuse:
    """Keys of the words that mark abuse, and what a text may have of them."""

    keys: np.ndarray        # ascending
    least: int              # fewer such words are no abuse
    limit: int              # nor is a share of the text up to so many in 10,000
    by_language: bool


KNOWN_INSULTS = Abuse(np.sort(np.concatenate([k for _, k in plain_words(pa.array(INSULTS))])), 3, 100, False)


def _repeated_lines(text: bytes) -> tuple[int, int]:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def _sum(flag: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flag, dtype=np.int64))
    return total[offsets[1:]] - total[offsets[:-1]]


def measure_texts(column: pa.Array, language: pa.Array, abuse: Abuse = KNOWN_INSULTS, window: int = 5) -> pa.StructArray:
    """The measurements of each text; a null text counts as empty."""
    parts: list[list[np.ndarray]] = []
    for w in words_of(column, fold=False):
        at, hashed = w.windows(window)
        own = mix(hashed + w.row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(own, kind="stable")
        same = own[order][1:] == own[order][:-1]
        again = np.zeros(len(own) + 1, bool)[:len(own)]
        again[order[1:][same]] = again[order[:-1][same]] = True
        step = np.bincount(at[again], minlength=len(w.hash) + window) - np.bincount(at[again] + window, minlength=len(w.hash) + window)
        covered = np.cumsum(step)[:len(w.hash)] > 0
        doubled = np.append(False, (w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1]))[:len(w.hash)]
        lines = np.array([_repeated_lines(w.data[a:b].tobytes()) for a, b in zip(w.offsets[:-1], w.offsets[1:])], np.int64)
        parts.append([w.per_row(), _sum(_NEW_CHAR[w.data], w.offsets), _sum(_SYMBOL[w.data], w.offsets), lines[:, 0], lines[:, 1],
                      w.per_row(row=w.row[covered]), w.per_row(row=w.row[doubled]), _sum(w.data == 33, w.offsets)])
    spoken = language.to_numpy(zero_copy_only=False).view(np.uint64) if abuse.by_language else None
    insults = [w.per_row(row=w.row[np.isin(keys, abuse.keys)]) for w, keys in plain_words(column, spoken)]
    values = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * (len(MEASURES) - 1)
    values.append(np.concatenate(insults) if insults else np.zeros(0, np.int64))
    return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], MEASURES)


def measured(text: str, abuse: Abuse = KNOWN_INSULTS) -> Column:
    """Measurements of a text column as one struct, computed once per row."""
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, language in columns:
            yield measure_texts(column, language, abuse)

    run.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(run, ", ".join(f"{m} long" for m in MEASURES)).asNondeterministic()
    return udf(F.col(text).cast("string"), F.xxhash64("lang") if abuse.by_language else F.lit(0).cast("long"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language, kind = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2))
        for w, keys in plain_words(batch.column(0), language.view(np.uint64)):
            _, once = np.unique(mix(keys + mix(w.row.astype(np.uint64) + np.uint64(1))), return_index=True)
            found, which = np.unique(keys[once], return_inverse=True)
            kinds = kind[w.first:w.first + w.rows][w.row[once]]
            counts = np.bincount(which * 4 + kinds, minlength=4 * len(found)).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *[pa.array(counts[:, k], pa.int64()) for k in range(4)]],
                                             ["key", "clean", "toxic", "held_clean", "held_toxic"])


def learn_abuse(documents: DataFrame, labels: DataFrame) -> Abuse:
    """Words that mark toxic documents, by language, and the limit on their share of a text.

    Takes doc_id, lang and text, and doc_id and toxic (0 or 1). A word marks
    abuse when most documents of its language that have it are toxic, by two
    standard deviations; the ABUSE_WORDS clearest ones count. The limit is the one that judges the fewest
    held-out documents wrongly; of equals, the middle one. Without toxic
    labels no word is abuse.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    held = (F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0).cast("int")
    texts = (documents.select("doc_id", "lang", F.col("text").cast("string").alias("text"))
             .join(bounded_broadcast(known, MANY_LABELS), "doc_id").withColumn("held", held))
    counts = (texts.select("text", F.xxhash64("lang").alias("language"), (F.col("toxic") + 2 * F.col("held")).cast("long").alias("kind"))
              .mapInArrow(_word_counts, "key long, clean long, toxic long, held_clean long, held_toxic long")
              .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("clean", "toxic", "held_clean", "held_toxic")]))

    def marks(toxic: Column, clean: Column) -> Column:
        return toxic - clean > 2 * F.sqrt(toxic + clean)

    found = counts.select("key", marks(F.col("toxic"), F.col("clean")).alias("first"),
                          marks(F.col("toxic") + F.col("held_toxic"), F.col("clean") + F.col("held_clean")).alias("all"),
                          (F.col("toxic") + F.col("held_toxic") - F.col("clean") - F.col("held_clean")).alias("strength"))
    found = found.filter("first OR all").orderBy(F.desc("strength"), "key").limit(ABUSE_WORDS).select("key", "first", "all").toArrow()
    keys, first, every = (found.column(k).to_numpy() for k in range(3))
    keys = keys.view(np.uint64)
    trial = texts.filter("held = 1").select("toxic", measured("text", Abuse(np.sort(keys[first]), 1, 0, True)).alias("m"))
    share = F.ceil(10000 * F.col("m.n_insults") / F.greatest("m.n_words", F.lit(1)))
    judged = trial.groupBy(F.least(share, F.lit(10000)).cast("int").alias("share")).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).collect()
    passed, lost = np.zeros(10001, np.int64), np.zeros(10001, np.int64)
    for r in judged:
        passed[r.share], lost[r.share] = r.toxic, r.clean
    wrong = np.cumsum(passed) + lost.sum() - np.cumsum(lost)
    best = np.flatnonzero(wrong == wrong.min())
    return Abuse(np.sort(keys[every]), 1, int(best[len(best) // 2]), True)


def policy_mask(policy: str) -> int:
    return sum(1 << k for k, rule in enumerate(RULES) if rule in POLICIES[policy])


def failures(measures: str, abuse: Abuse = KNOWN_INSULTS) -> Column:
    """Bits of the failed rules, from a struct column of measurements."""
    bits = F.lit(0).cast("long")
    for k, rule in enumerate(RULES.values()):
        failed = F.expr(rule.format(least=abuse.least, limit=abuse.limit, **{m: f"{measures}.{m}" for m in MEASURES}))
        bits = bits.bitwiseOR(F.when(failed, F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    return bits


def quality_ledger(documents: DataFrame, abuse: Abuse = KNOWN_INSULTS) -> DataFrame:
    """One row per document: doc_id, the measurements and ``failures`` (bits in the order of RULES).

    Takes ``doc_id`` and ``text``, and ``lang`` if ``abuse`` was learned; other columns are ignored. Null, empty and
    blank texts measure 0 and fail ``too_short``. Repeated rows are measured
    each on their own.
    """
    found = documents.select("doc_id", measured("text", abuse).alias("m"))
    return found.select("doc_id", "m.*", failures("m", abuse).alias("failures"))


def with_verdict(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Add ``kept``: no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    One pass of the ledger counts equal failure bits; the rules are then read
    off at most 2 ** len(RULES) rows.
    """
    counted = (ledger.select(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("bits"))
               .groupBy("bits").agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                      for k, r in enumerate(RULES) if r in POLICIES[policy]])
    return (counted.withColumn("r", F.explode(rules)).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone")))


def drop_low_quality(documents: DataFrame, policy: str = "v1", abuse: Abuse = KNOWN_INSULTS) -> DataFrame:
    """The documents that pass the policy, with all their columns."""
    name = unused_name(documents, "_measures")
    bits = failures(name, abuse).bitwiseAND(F.lit(policy_mask(policy)))
    return documents.withColumn(name, measured("text", abuse)).filter(bits == 0).drop(name)


def quality_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """Measurements and verdict of every document under the current policy."""
    documents = read_text_table(spark, base, "documents")
    ledger = quality_ledger(documents, learn_abuse(documents, read_text_table(spark, base, "labels")))
    judged = with_verdict(ledger).withColumn("base_failed", F.col("failures").bitwiseAND(F.lit(policy_mask("base"))) != 0)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))
