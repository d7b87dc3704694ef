"""Quality rules by distribution divergence.

One pass over the texts measures every document, including a histogram of
character classes and one of common words.  Both histograms, added up over all
documents of a language, are that language's reference.  A document is rejected
when it is too short or repeats itself too much, or when one of its histograms
is too far from its language's reference by Jensen-Shannon distance.  The
distances are only read for documents that are long enough to have a stable
histogram.

Languages without a list of common words are compared by characters alone.
Documents without a language take their smallest distance to any reference, and
so do those of a language with too few documents for a reference.  Only where
such a document is mostly in letters beyond ASCII is it judged by the first two
rules alone, as scripts differ from each other more than junk does from prose.

The measures are a few hundred bytes for each document, so the second step
never touches the texts.  Null texts count as empty.  Every input row gives one
output row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.llm.storage import run_folder, stored
from grouplend.llm.word_arrays import IS_SPACE, Words, find_words, mix, span_hashes, text_batches, windows

# Frequent function words.
COMMON_WORDS = {
    "en": "the of and to in is that for it as was with be by on not he at are this from or an which a",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au plus pas ne se il sont ce",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
}
SYMBOLS = b"#*$%&|<>"
UNKNOWN = ""  # language of documents that name none
MIN_DOCUMENTS = 100  # for a reference of a language without a list of common words


@dataclass(frozen=True)
class Limits:
    """A histogram is only compared with its reference in texts of so many words, as shorter ones vary too much.

    Common words vary more than characters, so their limit falls with length: ``max_word_distance`` has the
    limits, each with the number of words from which it holds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_words_for_characters: int = 50
    max_character_distance: float = 0.28
    max_word_distance: tuple[tuple[int, float], ...] = ((50, 0.32), (75, 0.30), (100, 0.28), (150, 0.26))


def _byte_classes() -> np.ndarray:
    """Lower case, upper case, digit, white space, sentence mark, other ASCII, beyond ASCII; 7: not a character's first byte."""
    classes = np.full(256, 5)
    for value, members in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 10, 11, 12, 13, 32), b".,;:!?'\"-()")):
        classes[list(members)] = value
    classes[128:] = 7
    classes[192:] = 6
    return classes


_CLASSES = _byte_classes()
_MEASURES = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, characters array<long>, common array<long>")
_HISTOGRAMS = ("characters", "common")
_JUDGED = _MEASURES.replace("characters array<long>, common array<long>", "character_distance double, word_distance double")


def _later_copies(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which items equal an earlier item of the same document."""
    _, first = np.unique(mix(doc.astype(np.uint64)) ^ hashes, return_index=True)
    later = np.ones(len(doc), dtype=bool)
    later[first] = False
    return later


def _repeat_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Which words stand in a three-word window that their text holds more than once."""
    starts, ends = windows(words, 3)
    keys = span_hashes(hashes, starts, ends) ^ mix(words.doc[starts].astype(np.uint64))
    _, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = starts[count[inverse] > 1]
    covered = np.zeros(len(words.doc), dtype=bool)
    for shift in range(3):
        covered[again + shift] = True
    return covered


def measure(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every document."""
    vocabulary = sorted({w for text in COMMON_WORDS.values() for w in text.split()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = find_words([" ".join(vocabulary).encode()]).hashes()
        order = np.argsort(known)
        is_symbol = np.isin(np.arange(256), list(SYMBOLS))
        for batch, texts in text_batches(batches):
            words, n = find_words(texts), len(texts)
            hashes, data = words.hashes(), words.data
            per_doc = lambda mask: np.add.reduceat(mask, words.text_starts, dtype=np.int64)
            line_ends = np.flatnonzero(data == 10)
            line_starts = np.concatenate([[0], line_ends[:-1] + 1])
            full = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
            line_starts, line_ends = line_starts[full], line_ends[full]
            line_doc = np.searchsorted(words.text_starts, line_starts, side="right") - 1
            copies = line_doc[_later_copies(line_doc, span_hashes(mix(data.astype(np.uint64)), line_starts, line_ends))]
            classes = _CLASSES[data]
            characters = np.stack([per_doc(classes == c) for c in range(7)], axis=1)
            characters[:, 3] -= 1  # the separator after each text
            at = np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)
            hit = known[order][at] == hashes
            common = np.bincount(words.doc[hit] * len(known) + order[at[hit]], minlength=n * len(known)).reshape(n, -1)
            common = np.column_stack([common, words.per_doc - common.sum(axis=1)])
            columns = [
                words.per_doc, per_doc(~IS_SPACE[data] & (classes != 7)), per_doc(is_symbol[data]),
                np.bincount(copies, minlength=n), np.bincount(words.doc[_repeat_words(words, hashes)], minlength=n),
                pa.FixedSizeListArray.from_arrays(characters.ravel(), 7).cast(pa.list_(pa.int64())),
                pa.FixedSizeListArray.from_arrays(common.ravel(), common.shape[1]).cast(pa.list_(pa.int64())),
            ]
            yield pa.record_batch([batch.column("doc_id"), batch.column("lang"), *map(pa.array, columns)],
                                  [f.split()[0] for f in _MEASURES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(count, _MEASURES)


def distance(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of each row of counts to the reference."""
    p = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / max(reference.sum(), 1), p.shape)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.maximum(terms.sum(axis=1) / 2, 0))


def _references(measures: DataFrame) -> dict[str, dict[str, np.ndarray]]:
    """Both histograms of each language, added up over its documents; those without a language count as one."""
    found: dict[str, dict[str, np.ndarray]] = {}
    for name in _HISTOGRAMS:
        bins = measures.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.posexplode(name))
        sums = bins.groupBy("lang", "pos").agg(F.sum("col").alias("n"), F.count("*").alias("n_docs"))
        enough = F.col("lang").isin(list(COMMON_WORDS)) | (F.col("n_docs") >= MIN_DOCUMENTS)
        for r in sums.filter(enough).orderBy("lang", "pos").collect():
            found.setdefault(r["lang"], {}).setdefault(name, []).append(r["n"])
    return {lang: {name: np.array(n, dtype=np.float64) for name, n in both.items()} for lang, both in found.items()}


def judge(measures: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The measures with both distances, ``base_failed`` and ``kept``."""
    references = _references(measures)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array([x or UNKNOWN for x in batch.column("lang").to_pylist()], dtype=object)
            characters = batch.column("characters").flatten().to_numpy().reshape(len(lang), -1)
            no_own = np.array([x == UNKNOWN or x not in references for x in lang], dtype=bool)
            no_own &= characters[:, 6] <= characters[:, 0] + characters[:, 1]
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name not in _HISTOGRAMS]
            for name in _HISTOGRAMS:
                counts = batch.column(name).flatten().to_numpy().reshape(len(lang), -1)
                found = np.full(len(lang), np.nan)
                for known in references.keys() - {UNKNOWN}:
                    if name == "characters" or known in COMMON_WORDS:
                        found[lang == known] = distance(counts[lang == known], references[known][name])
                others = no_own if name == "characters" else no_own & (lang == UNKNOWN)
                for both in references.values():
                    found[others] = np.fmin(found[others], distance(counts[others], both[name]))
                columns.append(pa.array(found, from_pandas=True))
            yield pa.record_batch(columns, [f.split()[0] for f in _JUDGED.split(", ")])

    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))
    unlike = (F.col("n_words") >= limits.min_words_for_characters) & (F.col("character_distance") > limits.max_character_distance)
    for n_words, most in limits.max_word_distance:
        unlike |= (F.col("n_words") >= n_words) & (F.col("word_distance") > most)
    return measures.mapInArrow(compare, _JUDGED).withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(unlike, F.lit(False)))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    judged = judge(stored(measure(docs), f"{run_folder(spark, 'quality')}/measures"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "character_distance", "word_distance")
