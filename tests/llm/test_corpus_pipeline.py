"""Stages of the corpus pipeline on small texts made up for the test."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in texts], SCHEMA)


def test_one_stays_of_texts_that_are_80_percent_alike(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles of five words
    changed = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(words))
    docs = table(spark, [(1, changed()), (2, changed(30, 60)), (3, changed(20, 40, 70, 90))])  # 90 and 80 shingles shared
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_rows_with_one_id_or_none_are_judged_by_their_own_texts(spark):
    text = lambda i: " ".join(f"{a}{b}{i}" for a in "abcdefgh" for b in ("ne", "ta", "li", "or", "um", "es", "an"))
    docs = table(spark, [(1, text(1)), (1, "too short"), (None, "short too"), (None, text(2)), (3, text(2)), (4, text(4)), (4, text(5))])
    good = corpus_pipeline.keep_good_texts(spark, docs, "")
    assert good.columns == docs.columns
    assert sorted(r["text"] for r in good.collect()) == sorted(text(i) for i in (1, 2, 2, 4, 5))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, good, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(1, text(1)), (3, text(2)), (4, text(4)), (4, text(5))]


def test_rows_without_an_id_lose_shared_lines(spark):
    line = "A line that forty and more characters fill, shared."
    docs = table(spark, [(None, f"{line}\nown {i}") for i in range(4)] + [(7, f"{line}\nown 7")])
    got = corpus_pipeline.drop_shared_lines(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == [(0, f"own {i}") for i in range(4)] + [(7, f"{line}\nown 7")]
