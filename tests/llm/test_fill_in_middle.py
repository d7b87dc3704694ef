"""Fill-in-the-middle rearrangement against plain Python, on texts made up for the test."""

import hashlib
import re

import pytest

from grouplend.llm import fill_in_middle

TEXTS = [None, "", " ", "one", " two  words\n", "\t\n", "Straße …  中文 naïve\r\n end", "has a <M> marker", "a < b <P", "<S", "P> x <",
         "word " * 30_000, "x" * 100_000, "same text here", "same text here"]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 50:
        form, out, sizes = "plain", text, (None, None)
    elif d % 100 < 80:
        form, out, sizes = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (len(prefix), len(middle))
    else:
        form, out, sizes = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (len(prefix), len(middle))
    digests = [hashlib.sha256(x.encode()).hexdigest() for x in (out, text)]
    return (doc_id, len(units), form, *sizes, *digests)


@pytest.fixture(scope="module")
def rows():
    return [(i, TEXTS[i % len(TEXTS)]) for i in range(20 * len(TEXTS))] + [(None, "no id, but words"), (3, "one"), (3, "one")]


def test_report_equals_plain_python(spark, rows, tmp_path):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, form string, draw0 int").repartition(3)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    got = list(map(tuple, fill_in_middle.rearrangement_report(spark, str(tmp_path)).collect()))
    assert sorted(got, key=str) == sorted((expected(*r) for r in rows), key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.restore(fill_in_middle.rearrange(docs)).count() == 0
