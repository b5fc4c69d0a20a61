"""Documents that contain benchmark questions, also with other numbers and names.

Texts are reduced to templates: letters and digits count, case and
punctuation don't, and numbers, names and units of measurement become typed
placeholders.  Windows of template words are hash-joined between benchmark
and documents.  Where windows line up, each value of the question must stand
for one value in the document throughout (slot consistency), so a question
about 3 trains and Ann is found as one about 7 trains and Tom, but not in a
text that merely has numbers in the same places.

A capitalised word that opens a sentence may be a name or not, so windows are
joined in both readings.  Windows of plain words find verbatim copies, however
many numbers and names they have and whatever became of their capitals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.llm.tables import read_text_table, unused_name
from repdesk.llm.words import SPACE, Words, chunks, split_words, text_buffers
from repdesk.operators.joins import bounded_broadcast, has_at_most
from repdesk.session import materialize

WINDOW = 8              # template words that are joined at a time
LEAST_WORDS = 13        # words of a question that a document must have; of shorter ones, four fifths
FILTER_ROWS = 2_000_000     # benchmark windows that tasks may hold to discard others before the shuffle

# Units of measurement, as written after a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr kmh mph w kw kwh v "
         "meter meters metre metres kilometer kilometers inch inches foot feet yard yards mile miles gram grams "
         "kilogram kilograms pound pounds ounce ounces liter liters litre litres second seconds minute minutes "
         "hour hours day days week weeks month months year years percent dollars euros cents")

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES < 58)
_UPPER = (_BYTES >= 65) & (_BYTES < 91)
_TEXT = _DIGIT | _UPPER | ((_BYTES >= 97) & (_BYTES < 123)) | (_BYTES >= 128) | SPACE
_ENDS = np.isin(_BYTES, list(b".!?:;\n\""))
_unit = np.frombuffer(UNITS.encode(), np.uint8)
_UNIT_HASHES = np.sort(split_words(_unit, np.array([0, len(_unit)])).hash)
_NUMBER, _NAME, _MEASURE = np.uint64(1), np.uint64(2), np.uint64(3)


def known(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _split(data: np.ndarray, offsets: np.ndarray, first: int) -> tuple[Words, np.ndarray]:
    """Words of letters and digits, and where in ``data`` their bytes were."""
    kept = _TEXT[data]
    at = np.flatnonzero(kept)
    return split_words(data[at], np.append(0, np.cumsum(kept))[offsets], first), at


def word_forms(data: np.ndarray, offsets: np.ndarray, lower: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Three readings of the texts' words, each with the values that its placeholders stand for (else 0).

    Templates in which words that open a sentence are no names, templates in
    which capitalised ones are, and the plain words. ``lower`` has the words
    of the same texts in lower case.
    """
    none = np.zeros(len(lower.hash), np.uint64)
    w, at = _split(data, offsets, lower.first)
    if not len(w.hash):
        return [(lower.hash, none)] * 3
    start, end = at[w.start], at[w.end - 1] + 1
    opens = np.ones(len(start), bool)
    ends = np.append(0, np.cumsum(_ENDS[data]))
    opens[1:] = (w.row[1:] != w.row[:-1]) | (ends[start[1:]] > ends[end[:-1]])
    initial = w.data[w.start]
    second = w.data[np.minimum(w.start + 1, w.end - 1)]
    number = _DIGIT[initial]
    capital = _UPPER[initial] & ~_UPPER[second]
    unit = np.zeros(len(start), bool)
    unit[1:] = number[:-1] & (w.row[1:] == w.row[:-1]) & known(w.hash[1:], _UNIT_HASHES)
    forms = [(np.select([number, unit, name], [_NUMBER, _MEASURE, _NAME], lower.hash), np.where(number | unit | name, lower.hash, np.uint64(0)))
             for name in (capital & ~opens, capital)]
    return [*forms, (lower.hash, none)]


def _windows(only: np.ndarray | None, short: list[int] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of items if ``short`` is None, else those of documents, also of the lengths ``short``."""
    def run(batches):
        for batch in batches:
            offsets, data = text_buffers(batch.column(1))
            low_offsets, low_data = text_buffers(pc.utf8_lower(batch.column(1).fill_null("")))
            for a, b in chunks(offsets):
                lower, _ = _split(low_data[low_offsets[a]:low_offsets[b]], low_offsets[a:b + 1] - low_offsets[a], a)
                counts = lower.per_row()
                found, seen = [], None
                for form, (words, values) in enumerate(word_forms(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lower)):
                    at, key = replace(lower, hash=words).windows(WINDOW)
                    fits = np.ones(len(at), bool) if only is None else known(key, only)
                    if seen is None:
                        seen = key
                    elif short is not None:     # a document needs no window twice, as items have theirs in every form
                        fits &= key != seen
                    at, key = at[fits], key[fits]
                    slots = values[at[:, None] + np.arange(WINDOW)] if len(at) else np.zeros((0, WINDOW), np.uint64)
                    plain = (slots == 0).sum(1) * 2 >= WINDOW
                    found.append((form, at[plain], key[plain], slots[plain]))
                for n in range(1, WINDOW) if short is None else short:
                    at, key = lower.windows(n)
                    fits = counts[lower.row[at]] == n if short is None else np.ones(len(at), bool) if only is None else known(key, only)
                    found.append((2, at[fits], key[fits], np.zeros((int(fits.sum()), WINDOW), np.uint64)))
                for form, at, key, slots in found:
                    place = at - np.searchsorted(lower.row, lower.row[at])
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(a, b - a).take(pa.array(lower.row[at])), pa.array(counts[lower.row[at]], pa.int32()), pa.array(place, pa.int32()),
                        pa.array(np.full(len(at), form), pa.int32()), pa.array(key.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, slots.size + 1, WINDOW, dtype=np.int32)), pa.array(slots.ravel().view(np.int64)))],
                        ["id", "n_words", "place", "form", "key", "slots"])
    return run


def _template_windows(texts: DataFrame, key: str, only: np.ndarray | None = None, short: list[int] | None = None) -> DataFrame:
    return (texts.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text")).filter("id IS NOT NULL")
            .mapInArrow(_windows(only, short), "id long, n_words int, place int, form int, key long, slots array<long>"))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Takes doc_id and text, and item_id and text; other columns are ignored.
    Returns doc_id, item_id, item_words and matched_words, once per pair. An
    item is contained if windows of eight template words with consistent
    slots cover 13 of its words, or four fifths of a shorter one. Windows with
    more than four placeholders count only where all values are equal. Items
    of fewer than eight words are contained where all their words follow each
    other. Null and empty texts and rows without id match nothing. Repeated
    rows change nothing.
    """
    items = materialize(_template_windows(benchmark, "item_id"), "benchmark")
    # Windows that no item has could match nothing in the join below; tasks drop them first where the benchmark is small enough.
    only = np.sort(items.select("key").distinct().toPandas()["key"].to_numpy(np.int64).view(np.uint64)) if has_at_most(items, FILTER_ROWS) else None
    short = [r.n_words for r in items.filter(F.col("n_words") < WINDOW).select("n_words").distinct().collect()]
    met = (_template_windows(documents, "doc_id", only, short).alias("d").join(items.alias("b"), "key")
           .select(F.col("d.id").alias("doc_id"), F.col("b.id").alias("item_id"), F.col("b.n_words").alias("item_words"), F.col("b.form").alias("form"),
                   F.col("b.place").alias("place"), (F.col("d.place") - F.col("b.place")).alias("shift"),
                   F.filter(F.arrays_zip(F.col("b.slots").alias("asked"), F.col("d.slots").alias("found")), lambda s: s["asked"] != 0).alias("slots")))
    # One form and shift has each window of an item once at most, so its lists are no longer than the item.
    lines = (met.dropDuplicates(["doc_id", "item_id", "form", "shift", "place"]).groupBy("doc_id", "item_id", "item_words", "form", "shift")
             .agg(F.collect_list("place").alias("places"), F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"))
             .filter(F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["asked"])))))
    words = lines.select("doc_id", "item_id", "item_words", F.explode("places").alias("place")).select(
        "doc_id", "item_id", "item_words", F.explode(F.sequence("place", F.col("place") + F.least(F.lit(WINDOW), "item_words") - 1)).alias("word"))
    return (words.groupBy("doc_id", "item_id", "item_words").agg(F.count_distinct("word").alias("matched_words"))
            .filter(F.col("matched_words") >= F.least(F.lit(LEAST_WORDS), F.ceil(F.col("item_words") * 0.8))))


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item."""
    name = unused_name(documents, "_leaking")
    leaking = materialize(benchmark_leaks(documents, benchmark).select(F.col("doc_id").alias(name)).distinct(), "leaks")
    return documents.join(bounded_broadcast(leaking, 1_000_000), F.col("doc_id").cast("long") == F.col(name), "left_anti")


def benchmark_leaks_job(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in any document."""
    return benchmark_leaks(read_text_table(spark, base, "documents"), read_text_table(spark, base, "benchmark"))
