"""Frequent phrases whose words belong together, by dynamic itemset counting.

Counting every phrase of up to four words would mostly count phrases that stand
nowhere else.  A phrase can only be frequent if the phrase without its last
word and the one without its first are.  So the corpus is cut into shards that are
scanned in a circle, and a phrase is counted from the first stop at which both
have reached the threshold, while these are still being counted
themselves.  It is complete once every shard was scanned since then.  Lengths
thus overlap: two-word phrases start after the first shard, not after the corpus.

After each shard, the phrases that have reached the threshold so far are marked
in a bitmap.  A scan compares two of them, the present one and the one that the same
shard was scanned with before, and counts what only the present one allows; so each
place counts once.  The bitmap's size is fixed when the run starts and has a
limit.  If it fills up, phrases are counted that needn't be, which takes longer
but changes no count: the final table holds exact counts.

Words are hashed once, and every scan reads the stored hashes.  Tasks count their own
phrases before anything is shuffled, so a word that makes up a third of the corpus counts
once for each task.  Counts travel and are kept as sorted arrays, one for each range of
hashes, and a range is merged by one task.  Phrases are compared by 63-bit hashes of their words and
language; the last bit tells the longest phrases, on which no others build.  Everything after
the counting is SQL on the few frequent phrases.

Null texts count as empty, null languages as ``und``.  Repeated rows count each time.  The
ids and other columns play no part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grouplend.llm.storage import run_folder, stored
from grouplend.llm.word_arrays import BATCH_BYTES, byte_span_hashes, hash_strings, mix, text_batches

BREAKS = b".,;:!?\n\x0b\x0c\r"  # end a piece of text; phrases don't reach across them
BUCKET_BITS = 1 << 15  # of one row of Spark's bitmap functions
MOST_BUCKETS = 1 << 14  # 64 MB in all
PARTS = 16  # in which texts are stored; at most so many shards
BUFFERED = 4 << 20  # phrases that a task sorts and counts at a time
RANGE_BYTES = 8 << 20  # bytes of text for each range of hashes, whose counts one task merges
COUNTS = "range int, phrases binary, n binary, since binary"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + BREAKS, b"abcdefghijklmnopqrstuvwxyz" + b"\n" * len(BREAKS))


@dataclass(frozen=True)
class Settings:
    """``cover_percent``: a phrase goes if a longer one has at least this share of its places."""

    longest: int = 4
    min_count: int = 30
    cover_percent: int = 80
    shards: int = 2
    most_phrases: int = 2000  # of each language in the result


def lengthened(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return mix(hashes * np.uint64(0x9E3779B97F4A7C15) + words)


def marked_length(hashes: np.ndarray, longest: bool) -> np.ndarray:
    return hashes | np.uint64(1) if longest else hashes & ~np.uint64(1)


def binary_array(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """values[begins[i]:begins[i + 1]] as the bytes of row i."""
    offsets = (begins * values.itemsize).astype(np.int64)
    rows = pa.Array.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
    return rows.cast(pa.binary())


class Pieces:
    """Words of a batch of texts; ``phrases(k)`` are the hashes of all k words from each word on."""

    def __init__(self, texts: list[bytes], languages: np.ndarray):
        joined = b"\n".join([*texts, b""]).translate(_FOLD)
        self.data = np.frombuffer(joined, dtype=np.uint8)
        inside = np.zeros(len(self.data) + 2, dtype=np.int8)
        inside[1:-1] = (self.data != 32) & (self.data != 9) & (self.data != 10)
        edges = np.diff(inside)
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.piece = np.cumsum(self.data == 10, dtype=np.int32)[self.starts]
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        self.text = np.searchsorted(text_ends, self.starts, side="right")
        # Languages are mixed first: unmixed, "es" in de and "de" in es would have the same hash.
        self.words = mix(byte_span_hashes(self.data, self.starts, self.ends) ^ mix(languages)[self.text])

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number of words, hash from each word on, and whether so many words are left in the piece."""
        hashes, whole = self.words, np.ones(len(self.words), dtype=bool)
        yield 1, marked_length(hashes, longest == 1), whole
        for k in range(2, longest + 1):
            hashes = lengthened(hashes[:-1], self.words[k - 1 :])
            yield k, marked_length(hashes, k == longest), self.piece[: len(hashes)] == self.piece[k - 1 :]

    def stored_words(self, n_texts: int) -> pa.Array:
        """For each text the hashes of its words, with a zero before each piece."""
        first = np.diff(self.piece, prepend=-1) != 0
        place = np.arange(len(first)) + np.cumsum(first)
        out = np.zeros(len(first) + np.count_nonzero(first), dtype=np.uint64)
        out[place] = self.words
        begins = np.append(place - 1, len(out))[np.searchsorted(self.text, np.arange(n_texts + 1))]
        return binary_array(out, begins)


class Bitmap:
    """A set of hashes in fixed space; it may hold more than was put in."""

    def __init__(self, buckets: int, rows: dict[int, bytes]):
        self.bits = buckets * BUCKET_BITS
        self.table = np.frombuffer(b"".join(rows.get(i, bytes(BUCKET_BITS // 8)) for i in range(buckets)), dtype=np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(1) & np.uint64(self.bits - 1)
        return (self.table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def buckets_for(size: int) -> int:
    """Size of the bitmaps for so many bytes of text."""
    return min(MOST_BUCKETS, 1 << max(0, (size // 16 // BUCKET_BITS).bit_length()))


def marked(phrases: DataFrame, buckets: int) -> Bitmap:
    """Bitmap of a table of phrases."""
    place = F.shiftright("phrase", 1).bitwiseAND(buckets * BUCKET_BITS - 1)
    rows = phrases.groupBy(F.shiftright(place, 15).cast("int").alias("bucket")).agg(F.bitmap_construct_agg(place % BUCKET_BITS).alias("bits"))
    return Bitmap(buckets, {r["bucket"]: bytes(r["bits"]) for r in rows.collect()})


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    return hash_strings(batch.column("lang").cast(pa.large_binary()))


def with_words(docs: DataFrame) -> DataFrame:
    """Texts (lang, text, part) with the hashes of their words."""

    def run(batches):
        for batch, texts in text_batches(batches):
            words = Pieces(texts, _languages(batch)).stored_words(len(texts))
            yield pa.record_batch([*batch.columns, words], [*batch.schema.names, "words"])

    return docs.mapInArrow(run, "lang string, text string, part int, words binary")


def _word_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The hashes of many texts at a time."""
    for batch in batches:
        column = batch.column("words").cast(pa.large_binary())
        if not len(column):
            continue
        ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        data, begin = column.buffers()[2], 0
        while begin < len(column):
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + BATCH_BYTES, side="right")) - 1)
            if ends[end] > ends[begin]:
                yield np.frombuffer(data, np.uint64, (ends[end] - ends[begin]) // 8, ends[begin])
            begin = end


def _counted(hashes: list[np.ndarray], groups: int, step: int) -> pa.RecordBatch:
    found = np.sort(np.concatenate(hashes))
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    return _packed(found[first], np.diff(first, append=len(found)), np.full(len(first), step, dtype=np.int32), groups)


def _packed(phrases: np.ndarray, n: np.ndarray, since: np.ndarray, groups: int) -> pa.RecordBatch:
    """Sorted phrases as one row for each range of hashes that has any."""
    size = (1 << 64) // groups
    begins = np.append(np.searchsorted(phrases, np.array([i * size for i in range(groups)], dtype=np.uint64)), len(phrases))
    used = np.flatnonzero(np.diff(begins))
    begins = np.append(begins[used], len(phrases))
    return pa.record_batch([pa.array(used, pa.int32()), *(binary_array(x, begins) for x in (phrases, n, since))], ["range", "phrases", "n", "since"])


def _unpacked(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype=kind)
                 for name, kind in (("phrases", np.uint64), ("n", np.int64), ("since", np.int32)))


def scan(shard: DataFrame, now, before, longest: int, groups: int, step: int) -> DataFrame:
    """Counts of the phrases of a shard that ``now`` allows and ``before``, the shard's last bitmap, did not.

    Both are broadcast bitmaps; ``before`` is None at the first scan, which counts single words, too.
    """

    def run(batches):
        waiting, size = [], 0
        for words in _word_arrays(batches):
            at = np.flatnonzero(words)
            hashes, found, counted = words.copy(), words[at], before is not None  # counted: by the shard's last scan
            if before is None:
                waiting.append(marked_length(found, longest == 1))
                size += len(found)
            for k in range(2, longest + 1):
                shorter = np.zeros(len(words) + 1, dtype=bool)
                shorter[at] = now.value.holds(found)
                if before is not None:
                    earlier = np.zeros(len(words) + 1, dtype=bool)
                    earlier[at] = counted & before.value.holds(found)
                at = np.flatnonzero(shorter[:-1] & shorter[1:])
                if not len(at):
                    break
                found = hashes[at] = lengthened(hashes[at], words[at + k - 1])
                if before is not None:
                    counted = earlier[at] & earlier[at + 1]
                due = found if before is None else found[~counted]
                waiting.append(marked_length(due, k == longest))
                size += len(due)
            if size > BUFFERED:
                yield _counted(waiting, groups, step)
                waiting, size = [], 0
        if size:
            yield _counted(waiting, groups, step)

    return shard.select("words").mapInArrow(run, COUNTS)


def merged(counts: DataFrame, groups: int, min_count: int, open_since: int) -> DataFrame:
    """One count for each phrase that is frequent or was first counted after step ``open_since``."""

    def merge(rows: pa.Table) -> pa.Table:
        phrases, n, since = _unpacked(rows)
        order = np.argsort(phrases)
        phrases = phrases[order]
        first = np.flatnonzero(np.concatenate([[True], phrases[1:] != phrases[:-1]]))
        n, since = np.add.reduceat(n[order], first), np.minimum.reduceat(since[order], first)
        kept = (n >= min_count) | (since > open_since)
        return pa.Table.from_batches([_packed(phrases[first][kept], n[kept], since[kept], groups)])

    return counts.groupBy("range").applyInArrow(merge, COUNTS)


def frequent(counts: DataFrame, min_count: int) -> DataFrame:
    """``phrase`` (a hash) and ``n`` of the frequent phrases, one to a row."""

    def run(batches):
        for batch in batches:
            phrases, n, _ = _unpacked(batch)
            kept = n >= min_count
            yield pa.record_batch([pa.array(phrases[kept].view(np.int64)), pa.array(n[kept])], ["phrase", "n"])

    return counts.mapInArrow(run, "phrase long, n long")


def count_phrases(docs: DataFrame, folder: str, settings: Settings = Settings()) -> DataFrame:
    """``phrase`` (a hash) and ``n`` of every phrase found often enough.

    ``docs`` has ``words``, text, and ``part``, a whole number below ``PARTS``.
    """
    spark, cycle = docs.sparkSession, settings.shards
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets, groups = buckets_for(size), 1 << (size // RANGE_BYTES).bit_length()
    counts = spark.createDataFrame([], COUNTS)
    bitmaps, step = [spark.sparkContext.broadcast(Bitmap(buckets, {}))], 0
    while step < cycle or not all(np.array_equal(bitmaps[-1].value.table, b.value.table) for b in bitmaps[-1 - cycle : -1]):
        before = bitmaps[step - cycle] if step >= cycle else None
        if before is not None and np.array_equal(bitmaps[step].value.table, before.value.table):  # nothing new in this shard
            bitmaps.append(bitmaps[step])
            step += 1
            continue
        new = scan(docs.filter(F.col("part") % cycle == step % cycle), bitmaps[step], before, settings.longest, groups, step)
        # A phrase is complete one circle after its first scan, and then stays only if it is frequent.
        counts = stored(merged(counts.union(new), groups, settings.min_count, step + 1 - cycle), f"{folder}/counts-{step}")
        shorter = frequent(counts, settings.min_count).filter(F.col("phrase").bitwiseAND(1) == 0)
        bitmaps.append(spark.sparkContext.broadcast(marked(shorter, buckets)))
        step += 1
    return frequent(counts, settings.min_count)


def _spelled(docs: DataFrame, wanted: Bitmap, longest: int) -> DataFrame:
    """Words of the phrases in the bitmap (and some others), and rows without a phrase for the words ``n`` of each language."""
    marked = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches):
        seen: set[int] = set()
        for batch, texts in text_batches(batches):
            pieces, names = Pieces(texts, _languages(batch)), batch.column("lang").to_pylist()
            rows, n_words = [], Counter()
            for k, hashes, whole in pieces.phrases(longest):
                held = np.flatnonzero(whole & marked.value.holds(hashes))
                for phrase, at in dict(zip(hashes[held].view(np.int64).tolist(), held.tolist())).items():
                    if phrase not in seen:
                        seen.add(phrase)
                        words = pieces.data[pieces.starts[at] : pieces.ends[at + k - 1]].tobytes().replace(b"\t", b" ").split(b" ")
                        rows.append((phrase, names[pieces.text[at]], b" ".join(filter(None, words)), None))
            for name, n in zip(names, np.bincount(pieces.text, minlength=len(texts)).tolist()):
                n_words[name] += n
            phrase, lang, text, n = zip(*rows, *((None, name, None, n) for name, n in n_words.items()))
            yield pa.record_batch([pa.array(phrase, pa.int64()), pa.array(lang, pa.string()), pa.array(text, pa.binary()).cast(pa.string()),
                                   pa.array(n, pa.int64())], ["phrase", "lang", "text", "n"])

    return docs.select("lang", "text").mapInArrow(run, "phrase long, lang string, text string, n long")


def spell(docs: DataFrame, counts: DataFrame, folder: str, longest: int) -> tuple[DataFrame, DataFrame]:
    """Words and language of every phrase in ``counts``, and the number of words of each language.

    A frequent phrase stands in many places.  Reading a small part of the texts first spells most of
    them, and each larger part is only asked for the rest, so few are spelled twice.
    """
    size, missing, found = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0], counts.select("phrase"), []
    for number, end in enumerate([1, 2, 4, 8, PARTS]):
        part = docs.filter((F.col("part") >= end // 2) & (F.col("part") < end))
        found.append(stored(_spelled(part, marked(missing, buckets_for(size)), longest), f"{folder}/spelled-{number}"))
        missing = stored(missing.join(found[-1].select("phrase"), "phrase", "left_anti"), f"{folder}/missing-{number}")
    found = reduce(DataFrame.union, found)
    names = counts.join(found.select("phrase", "lang", "text").distinct(), "phrase")
    return names, found.filter("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))


def score(phrases: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Phrases (lang, phrase, a) of two words and more that no longer one covers, by how closely their parts belong together.

    A phrase is cut in two where the parts, found l and r times, say least for it: its score is
    the lowest of 2,000,000 * a / (l + r), rounded down; 1,000,000 means that neither part stands elsewhere.
    """
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    several = phrases.withColumn("words", words).withColumn("size", F.size("words")).filter("size > 1")

    inner = several.filter("size > 2").select("lang", "a", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("k")).select(
        "lang", "a", "words", "k", F.explode(F.expr("sequence(1, size - k + 1)")).alias("start"))
    cover = inner.groupBy("lang", part(F.col("start"), F.col("k")).alias("phrase")).agg(F.max("a").alias("longer"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    covered = exact("longer") * 100 >= exact("a") * settings.cover_percent
    left_over = several.join(cover, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))

    cuts = left_over.select("lang", "phrase", "a", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    count = lambda side, n: phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(n))
    cuts = cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"])
    value = F.expr("cast(a as decimal(20,0)) * 2000000 div (l + r)").alias("score")
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(value, "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, folder: str, settings: Settings = Settings()) -> DataFrame:
    """The best phrases of each language with their counts, score, rank, and the language's number of words ``n``."""
    part = F.monotonically_increasing_id() % PARTS
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", part.cast("int").alias("part"))
    texts = with_words(texts)
    texts.write.partitionBy("part").option("compression", "zstd").parquet(f"{folder}/texts")
    texts = docs.sparkSession.read.schema(texts.schema).parquet(f"{folder}/texts")

    names, totals = spell(texts, count_phrases(texts, folder, settings), folder, settings.longest)
    phrases = stored(names.select("lang", F.col("text").alias("phrase"), F.col("n").alias("a")), f"{folder}/phrases")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score(phrases, settings).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= settings.most_phrases)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"), run_folder(spark, "phrases"))
