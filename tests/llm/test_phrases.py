"""Phrases against counting them all in plain Python, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from grouplend.llm import phrases
from grouplend.llm.storage import run_folder


def made_up_rows():
    rng = random.Random(11)
    common, rare = ["the", "of", "Ünter", "and", "to", "a", "中文"], [f"w{i}" for i in range(60)]
    fixed = ["New York City", "as soon as possible", "very very very very well", "at\tleast  once"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice([rng.choice(common), rng.choice(common), rng.choice(rare), rng.choice(fixed)]) + rng.choice([" "] * 8 + [", ", "\n", ".", " \t"])
                       for _ in range(rng.randrange(60)))
        rows.append((i, text, rng.choice(["en", "de", None, "und"])))
    return rows + [(None, None, "en"), (1, "", "en"), (2, " .\n;", None), (3, "the of " * 20_000, "en")] + rows[:20]


def brute_force(rows, settings):
    found, words = {}, Counter()
    for _, text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for k in range(1, settings.longest + 1):
                counts.update(tuple(own[i : i + k]) for i in range(len(own) - k + 1))
    result = []
    for lang, counts in found.items():
        frequent = {p: n for p, n in counts.items() if len(p) > 1 and n >= settings.min_count}
        longest = Counter()
        for p, n in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longest[p[i : i + size]] = max(longest[p[i : i + size]], n)
        scored = []
        for p, n in frequent.items():
            if p not in longest or 100 * longest[p] < settings.cover_percent * n:
                value, _, left, right = min((2_000_000 * n // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-value, -n, " ".join(p).encode(), left, right))
        for rank, (value, n, p, left, right) in enumerate(sorted(scored)[: settings.most_phrases], 1):
            result.append((lang, rank, p.decode(), -n, left, right, words[lang], -value))
    return sorted(result)


@pytest.mark.parametrize("settings", [phrases.Settings(), phrases.Settings(longest=5, min_count=4, cover_percent=50, shards=3, most_phrases=40)])
def test_phrases_equal_counting_them_all(spark, settings):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n int, phrase string").repartition(5)
    got = sorted(map(tuple, phrases.collocations(docs, run_folder(spark, "test"), settings).collect()))
    assert len(got) > 40 and got == brute_force(rows, settings)


def test_words_spelled_like_a_language_count_in_their_own_language(spark):
    rows = [(1, "es gibt, " * 40 + "de gibt, " * 3, "de"), (2, "casa de campo. " * 50 + "es de; " * 35, "es"), (3, "en fin, " * 31, "en"), (4, "de fin, " * 33, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = sorted(map(tuple, phrases.collocations(docs, run_folder(spark, "test")).collect()))
    assert got and got == brute_force(rows, phrases.Settings())


def test_a_full_bitmap_changes_nothing(spark, monkeypatch):
    marked = phrases.marked

    def crowded(*args):
        bitmap = marked(*args)
        bitmap.table = bitmap.table | 0b01110111
        return bitmap

    monkeypatch.setattr(phrases, "marked", crowded)
    rows, settings = made_up_rows()[:150], phrases.Settings(min_count=5)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(2)
    assert sorted(map(tuple, phrases.collocations(docs, run_folder(spark, "test"), settings).collect())) == brute_force(rows, settings)


def test_the_longest_phrases_cause_no_further_scan(spark, monkeypatch):
    scans, scan = [], phrases.scan
    monkeypatch.setattr(phrases, "scan", lambda *args: scans.append(args) or scan(*args))
    rows = [(i, "a b c d, " * 40, "en") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    assert sorted(map(tuple, phrases.collocations(docs, run_folder(spark, "test")).collect())) == brute_force(rows, phrases.Settings())
    assert len(scans) == 5  # the last one counts "a b c d" in the other shard


def test_scores_stay_exact_beyond_64_bits(spark):
    n = (1 << 60) + 1
    table = spark.createDataFrame([("en", "a", n), ("en", "b", n + 2), ("en", "a b", n)], "lang string, phrase string, a long")
    assert [tuple(r) for r in phrases.score(table).collect()] == [("en", "a b", n, n, n + 2, 2_000_000 * n // (2 * n + 2))]


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.collocations(docs, run_folder(spark, "test")).count() == 0
