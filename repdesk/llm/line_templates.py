"""Boilerplate lines by a fixed-depth tree of line templates.

A line goes down the tree by its number of words and its leading words to
templates over the remaining words, in which one quarter may be a variable
field.  Numbers are variable everywhere.  A template found in many documents
is boilerplate: its first document keeps the lines, all others lose them, so
no text vanishes from the corpus altogether.

The more words a template fixes, the fewer documents it takes: a menu of three
words needs ten, a passage of fifty words two.  Where half of a document recurs
in a few others only, it is a copy of theirs and not a text with boilerplate in
it, and keeps such lines; finding copies is another operator's task.

The tree is never held in one place: a node is a 64-bit key, and the lines of
all documents meet at their nodes in one aggregation with map-side combine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.llm.tables import read_text_table, unused_name
from repdesk.llm.words import Words, mix, words_of
from repdesk.operators.joins import join_values
from repdesk.session import materialize

LEADING, PARTS = 2, 4       # leading words that choose a node; parts of the rest, one of which may vary
LEAST_WORDS = 3             # shorter lines are too common by chance to be templates
LEAST_VARIABLE = 6          # lines from this length on may have a variable part
FULL_WORDS = 10             # fixed words from which fewer than ``min_docs`` documents are enough
COPIED = 0.5                # share of a document's words in rare lines that makes it a copy
_NUMBER = np.uint64(0x5851F42D4C957F2D)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) < 58)


def line_nodes(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number, words, node keys and fixed words by node of each line.

    The first key is that of the line without a variable part. Keys that a line doesn't have repeat it.
    """
    breaks = np.append(0, np.cumsum(w.data == 10))
    line = breaks[w.start] - breaks[w.offsets[:-1]][w.row]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (w.row[1:] != w.row[:-1])
    first = np.flatnonzero(new)
    if not len(first):
        return first, first, first, np.zeros((0, PARTS + 1), np.uint64), np.zeros((0, PARTS + 1), np.int64)
    size = np.diff(np.append(first, len(line)))
    place = np.arange(len(line)) - np.repeat(first, size)
    digits = np.append(0, np.cumsum(_DIGIT[w.data]))
    word = np.where(digits[w.end] > digits[w.start], _NUMBER, w.hash)
    word = mix(word + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    long = np.repeat(size, size)
    part = np.where(place < LEADING, 0, 1 + (place - LEADING) * PARTS // np.maximum(long - LEADING, 1))
    whole = np.add.reduceat(word, first)
    keys = np.empty((len(first), PARTS + 1), np.uint64)
    fixed = np.stack([size - np.add.reduceat((part == k).astype(np.int64), first) if k else size for k in range(PARTS + 1)], 1)
    for k in range(PARTS + 1):
        rest = whole - np.add.reduceat(np.where(part == k, word, np.uint64(0)), first) if k else whole
        keys[:, k] = mix(rest + size.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(k))
    keys[size < LEAST_VARIABLE, 1:] = keys[size < LEAST_VARIABLE, :1]
    kept = size >= LEAST_WORDS
    return w.row[first][kept], line[first][kept], size[kept], keys[kept], fixed[kept]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in words_of(batch.column(1)):
            row, line, size, keys, fixed = line_nodes(w)
            used = np.ones(keys.shape, bool)
            used[:, 1:] = keys[:, 1:] != keys[:, :1]
            fixed[:, 0] = np.maximum(fixed[:, 0], FULL_WORDS)       # without a variable part, short lines need no more than min_docs
            edges = pa.array(np.append(0, np.cumsum(used.sum(1))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(w.first, w.rows).take(pa.array(row)), pa.array(line, pa.int32()), pa.array(size, pa.int32()),
                pa.ListArray.from_arrays(edges, pa.array(keys[used].view(np.int64))), pa.ListArray.from_arrays(edges, pa.array(fixed[used], pa.int32()))],
                ["doc_id", "line", "words", "node", "fixed"])


def repeated_lines(documents: DataFrame, min_docs: int = 10) -> DataFrame:
    """Lines that other documents should lose: doc_id and ``lines`` (their numbers from 0, ascending).

    A line is returned when one of its templates occurs in enough documents
    and the document is not the first of them. A template with ``f`` fixed
    words takes 10 * ``min_docs`` / f documents, two at least; ``min_docs`` are
    enough for any line without a variable part. Lines that recur in fewer than
    ``min_docs`` documents stay where they make up half of the document's words.
    """
    docs = documents.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = materialize(docs.mapInArrow(_lines, "doc_id long, line int, words int, node array<long>, fixed array<int>"), "lines")
    nodes = lines.select("doc_id", "line", "words", F.inline(F.arrays_zip("node", "fixed")))
    enough = F.greatest(F.lit(2), F.ceil(F.lit(min_docs * FULL_WORDS) / F.col("fixed")))
    often = (nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.any_value("fixed").alias("fixed"))
             .filter((F.col("n") >= enough) & (F.col("first") < F.col("last"))).select("node", "n", enough.alias("enough")))
    # a template may recur within one document, so the few that are left are counted by document
    spread = (join_values(nodes.drop("fixed"), materialize(often, "frequent"), "node", size="n")
              .groupBy("node", "doc_id").agg(F.collect_set("line").alias("lines"), F.any_value("words").alias("words"), F.any_value("enough").alias("enough")))
    spread = materialize(spread, "templates")
    first = (spread.groupBy("node").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"), F.any_value("enough").alias("_enough"))
             .filter("docs >= _enough").drop("_enough"))
    found = materialize(join_values(spread, first, "node", size="docs").filter("doc_id <> first")
                        .select("doc_id", "words", "docs", F.explode("lines").alias("line"))
                        .groupBy("doc_id", "line").agg(F.any_value("words").alias("words"), (F.max("docs") < min_docs).alias("rare")), "repeated")
    rare = found.filter("rare").groupBy("doc_id").agg(F.sum("words").alias("rare_words"))
    copies = (lines.groupBy("doc_id").agg(F.sum("words").alias("words")).join(rare, "doc_id")
              .filter(F.col("rare_words") >= COPIED * F.col("words")).select("doc_id", F.lit(True).alias("rare")))
    return found.join(copies, ["doc_id", "rare"], "left_anti").groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def drop_repeated_lines(documents: DataFrame, min_docs: int = 10, count: str = "n_dropped_lines") -> DataFrame:
    """Remove boilerplate lines from every document but the first that has them.

    Takes ``doc_id``, ``text`` and any other columns and returns them with the
    shortened text, plus the number of lines dropped in a new column ``count``.
    Null texts stay null, and rows without doc_id stay as they are. Repeated
    rows of a doc_id count as one document and lose the same lines.
    """
    key, lines = unused_name(documents, "_id"), unused_name(documents, "_lines")
    lost = repeated_lines(documents, min_docs).select(F.col("doc_id").alias(key), F.col("lines").alias(lines))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda x, i: ~F.array_contains(lines, i)), "\n")
    return (documents.join(lost, F.col("doc_id").cast("long") == F.col(key), "left")
            .withColumn("text", F.when(F.col(lines).isNull(), F.col("text")).otherwise(left))
            .withColumn(count, F.coalesce(F.size(lines), F.lit(0))).drop(key, lines))


def drop_boilerplate(documents: DataFrame, min_docs: int = 10) -> DataFrame:
    """Documents without boilerplate lines, in their own columns, whatever their names; n_chars follows the text.

    A document that consisted of nothing but lines kept elsewhere goes.
    """
    n = unused_name(documents, "_dropped")
    left = drop_repeated_lines(documents, min_docs, n)
    left = left.filter((F.col(n) == 0) | F.col("text").rlike("[^ \\t-\\r]"))
    if "n_chars" in documents.columns:
        left = left.withColumn("n_chars", F.when(F.col(n) == 0, F.col("n_chars")).otherwise(F.length("text")))
    return left.select(*[F.col(f"`{c}`") for c in documents.columns])


def line_templates_job(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines whose template recurs: in ten documents, or fewer for long lines."""
    documents = read_text_table(spark, base, "documents")
    return drop_repeated_lines(documents.select("doc_id", "text"))
