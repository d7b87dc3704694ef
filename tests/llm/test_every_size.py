"""The same results whichever way the size of the data selects."""

import os
import zlib

import numpy as np

from pyspark.sql import functions as F

from grouplend.llm import encoding, line_dedup, token_files
from grouplend.llm.storage import run_folder


def test_lines_are_tested_alike_with_shared_and_with_dealt_filters(spark):
    common = "a line of more than forty characters that every document holds"
    several = [f"line {i} of more than forty characters that some documents hold" for i in range(40)]
    texts = [(i, "\n".join([common, several[i % 40], f"line {i} of more than forty characters in one document only"])) for i in range(400)]
    docs = spark.createDataFrame([*texts, (None, common), (900, None), (901, "")], "doc_id long, text string")
    index = line_dedup.postings(docs)
    frequent = line_dedup.references(index)
    runs = [line_dedup.drop_lines(docs, index, frequent, line_dedup.build_filters(frequent, shards), shards, most, 50)
            for shards, most in ((64, 1 << 30), (64, 0), (3, 0))]
    first, *others = [{(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in run.collect()} for run in runs]
    assert all(other == first for other in others)
    assert sum(n for *_, n in first) == 399 + 360

    hashed = index.select("doc_id", "key", line_dedup._hash().alias("hash"), line_dedup._shard(3).alias("shard"))
    one = hashed.filter(F.col("key") == line_dedup._key(F.lit(common)))
    passed = line_dedup._tested_by_shard(one, line_dedup.build_filters(frequent, 3), 50)
    assert passed.count() == 400  # though one line fills its shard, it is dealt over eight parts


def test_ids_beyond_16_bits_are_written_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_files.id_type(path, 1) == np.uint16 and token_files.id_type(path, 1 << 16) == np.uint32
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    files = token_files.write_token_files(docs, path, run_folder(spark, "wide"), end=70_000)
    got = {r["doc_id"]: r["ids_crc32"] for r in token_files.read_documents(files).collect()}
    ids = encoding.word_end_encoder(path)([b"some words"])[0].tolist()
    assert got == {1: zlib.crc32(np.array([*ids, 70_000], dtype="<u4")), 2: zlib.crc32(np.array([70_000], dtype="<u4"))}
