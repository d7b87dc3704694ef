"""Long runs of blanks, private keys, repeated rows and clashing column names; all texts and keys are made up for the test."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from grouplend.llm import encoding, line_dedup, packing, secret_scan, word_table_bpe
from grouplend.llm.storage import run_folder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_millions_of_blanks_encode_decode_and_pack(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    both = word_table_bpe.decode(word_table_bpe.encode(docs, RANKS), RANKS)
    got = {r["doc_id"]: r["digest"] for r in both.select("doc_id", F.sha2("decoded", 256).alias("digest")).collect()}
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}
    lengths = packing.pack_documents(docs, RANKS, run_folder(spark, "test")).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    vocabulary = encoding.rank_vocabulary(RANKS)
    assert {r["doc_id"]: r["n"] for r in lengths} == {i: len(encoding.encode_text(vocabulary, t)) + 1 for i, t in enumerate(texts)}


@pytest.mark.parametrize("text", ["", "a b", "  \n", "x" + " " * 9 + "y", "　" * 7 + "\n\nz", " " * 8, "a\x1c" + "\t" * 6 + " 1"])
def test_cutting_out_blanks_changes_no_ids(monkeypatch, text):
    import re

    vocabulary = encoding.rank_vocabulary(RANKS)
    expected = vocabulary.encode_ordinary(text)
    monkeypatch.setattr(encoding, "_BLANKS", re.compile(encoding._BLANKS.pattern.replace(str(encoding.LONG_BLANKS), "2")))
    monkeypatch.setattr(encoding, "LONG_BLANKS", 2)
    assert encoding.encode_text(vocabulary, text) == expected


def test_whole_private_keys_are_masked(spark):
    rng = np.random.default_rng(4)
    body = ["".join(rng.choice(list("ABCDEFabcdef0123456789+/"), 64)) for _ in range(5)] + ["Zm9vYmFy=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = ["\n".join(["Before", begin, *body, end, "after it"]), "\n".join(["Before", begin, *body, "after it"]),
             "\\n".join(["Before ", begin, *body]) + '" after it', "\n".join([begin, "Proc-Type: 4,ENCRYPTED", "", *body, end]), f"Before {begin} after it"]
    masked = secret_scan.mask_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    got = [r["text"] for r in masked]
    assert not any(line in text for text in got for line in [*body, begin])
    assert got[0] == got[1] == "Before\n[removed]\nafter it" and got[2].endswith('[removed]" after it') and got[3:] == ["[removed]", "Before [removed] after it"]


def test_a_table_loaded_twice_loses_no_more_lines(spark):
    line = "A line that forty and more characters fill, shared by some."
    docs = spark.createDataFrame([(i, f"{line}\nown {i}") for i in range(4)], "doc_id long, text string")
    got = line_dedup.dedup_lines(docs.union(docs), run_folder(spark, "test")).select("n_dropped").distinct().collect()
    assert [r[0] for r in got] == [0]


def test_stages_keep_columns_of_any_name(spark):
    line = "A line that forty and more characters fill, shared by all."
    text = lambda i: " ".join(f"{a}{b}{i}" for a in "abcdefgh" for b in ("ne", "ta", "li", "or", "um", "es", "an"))
    names = ["n_lines", "n_dropped", "_lines", "_kept", "_lost", "_row", "row", "own_id", "others", "_doc_id", "a.b"]
    rows = [(i, f"{line}\n{text(i)}", "en", *[f"{n} {i}" for n in names]) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(i, text(i) if i < 5 else t, *rest) for i, t, *rest in rows]


def test_whole_pipeline_packs_what_the_stages_keep(spark, tmp_path):
    text = lambda i: " ".join(f"{a}{b}{i}" for a in "abcdefgh" for b in ("ne", "ta", "li", "or", "um", "es", "an"))
    rows = [(1, text(1)), (2, text(1)), (3, text(3) + " password=abcdefghijkl0123"), (4, "short"), (5, None)]
    for name, data in (("full", rows), ("empty", [])):
        docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in data], "doc_id long, text string, lang string, source string, n_chars long")
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    assert {r["doc_id"] for r in packed} == {1, 3}
    hidden = encoding.rank_vocabulary(RANKS).encode_ordinary(text(3) + " [removed]")
    assert sum(r["length"] for r in packed if r["doc_id"] == 3) == len(hidden) + 1
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
