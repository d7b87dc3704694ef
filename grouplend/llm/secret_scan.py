"""Secret scan with a trigram index.

Each rule is a regular expression.  From its parse tree come the trigrams
that every match must contain, as an AND of ORs.  Every batch of texts gets an
inverted index (trigram -> texts that hold it, as a bitmap) over the trigrams
that the rules ask for; the postings are intersected and only the remaining
texts are searched with the expression.  A rule without mandatory trigrams
searches every text.  The index stays with its batch, so no text is shuffled.

Null texts count as empty and have no findings; every input row gives one
output row, whatever its id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as tree
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.llm.word_arrays import text_batches

MOST_STRINGS = 64  # a longer list of alternatives is cut into two conditions


@dataclass(frozen=True)
class Rule:
    """Matches count when ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published prefixes of further credentials.  A private key reaches to its END line; one that breaks off ends
# with its lines of base64, whose line breaks may be written as \n.
PREFIX_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
         r"(?:(?:(?!-----)[\s\S])*-----END [A-Z ]*PRIVATE KEY-----|(?:(?:\s|\\[nr])+[A-Za-z0-9+/]{20,}={0,2})*(?:(?:\s|\\[nr])+[A-Za-z0-9+/]+={1,2})?)"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + PREFIX_RULES


def _all_strings(items) -> set[str] | None:
    """Every string that a sequence of parse-tree items matches, or None if they are too many to list."""
    found = {""}
    for item in items:
        choices = _item_strings(*item)
        if choices is None or len(found) * len(choices) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, choices)}
    return found


def _item_strings(op, arg) -> set[str] | None:
    if op is tree.LITERAL:
        return {chr(arg)}
    if op is tree.AT:
        return {""}
    if op is tree.SUBPATTERN:
        return _all_strings(arg[3])
    if op is tree.BRANCH:
        parts = [_all_strings(x) for x in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is tree.IN and all(kind is tree.LITERAL for kind, _ in arg):
        return {chr(code) for _, code in arg}
    if op in (tree.MAX_REPEAT, tree.MIN_REPEAT) and arg[1] != tree.MAXREPEAT and arg[1] <= 3:
        once = _all_strings(arg[2])
        return None if once is None else {"".join(p) for n in range(arg[0], arg[1] + 1) for p in product(once, repeat=n)}
    return None


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """Conditions that all hold in a text with a match; each is met by any one of its trigram sets.

    Trigrams are lower-cased bytes.  An empty list means that nothing is mandatory.
    """
    conditions, run = [], {""}

    def close() -> None:
        texts = [x.encode().lower() for x in run]
        if min(map(len, texts)) >= 3:
            conditions.append([frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts])

    for op, arg in _parser.parse(pattern, re.ASCII):
        choices = _item_strings(op, arg)
        if choices is None or len(run) * len(choices) > MOST_STRINGS:
            close()
            run = choices or {""}
        else:
            run = {a + b for a, b in product(run, choices)}
    close()
    return conditions


class TrigramIndex:
    """Which texts of a batch hold which of the asked trigrams."""

    def __init__(self, trigrams: Sequence[bytes]):
        self.row = {t: i for i, t in enumerate(sorted(set(trigrams)))}
        self._slot = np.full(1 << 24, -1, dtype=np.int16)
        for t, i in self.row.items():
            self._slot[int.from_bytes(t, "big")] = i
        self.postings = np.zeros((len(self.row), 0), dtype=bool)

    def fill(self, texts: list[bytes]) -> None:
        self.postings = np.zeros((len(self.row), len(texts)), dtype=bool)
        data = np.frombuffer(b"\0\0".join([*texts, b""]).lower(), dtype=np.uint8).astype(np.int32)
        if len(data) < 3:
            return
        slots = self._slot[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
        at = np.flatnonzero(slots >= 0)
        starts = np.cumsum([0, *(len(t) + 2 for t in texts[:-1])])
        self.postings[slots[at], np.searchsorted(starts, at, side="right") - 1] = True

    def candidates(self, query: list[list[frozenset[bytes]]]) -> np.ndarray:
        """Numbers of the texts that meet every condition."""
        keep = np.ones(self.postings.shape[1], dtype=bool)
        for condition in query:
            keep &= np.logical_or.reduce([self.postings[[self.row[t] for t in s]].all(axis=0) for s in condition])
        return np.flatnonzero(keep)


def _scanned(batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]):
    """Batches with their texts and, for each text, the (start, rule number, end) of its findings in order."""
    queries = [trigram_query(r.pattern) for r in rules]
    expressions = [re.compile(r.pattern, re.ASCII) for r in rules]
    index = TrigramIndex([t for q in queries for c in q for s in c for t in s])
    for batch, raw in text_batches(batches):
        index.fill(raw)
        texts = [x.decode("utf-8", "replace") for x in raw]
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, (rule, query, expression) in enumerate(zip(rules, queries, expressions)):
            for i in index.candidates(query):
                for m in expression.finditer(texts[i]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                        found[i].append((m.start(), number, m.end()))
        for spans in found:
            spans.sort()
        yield batch, texts, found


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id and ``findings`` (kind, start, end), by start and then rule order; code points, end exclusive."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch, _, found in _scanned(batches, rules):
            spans = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in x] for x in found]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "findings"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, findings array<struct<kind:string,start:long,end:long>>")


def mask_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[removed]") -> DataFrame:
    """The documents, columns unchanged, with every found secret (overlapping ones together) replaced by ``mask``."""

    def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, at = [], 0
        for start, _, end in spans:
            if end > at:
                if start >= at:
                    parts += [text[at:start], mask]
                at = end
        return "".join([*parts, text[at:]])

    def rewrite(batches):
        for batch, texts, found in _scanned(batches, rules):
            nulls = batch.column("text").is_null().to_pylist()
            new = [None if null else masked(t, s) if s else t for t, s, null in zip(texts, found, nulls)]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(new, batch.schema.field(place).type))

    plain = docs.toDF(*[c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)])  # names with dots don't get through
    return plain.mapInArrow(rewrite, plain.schema).toDF(*docs.columns)


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document: counts of the base kinds, a digest of their places, and all places as text."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    place = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    base = F.filter("findings", lambda x: x["kind"].isin([r.kind for r in BASE_RULES]))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(F.concat_ws(",", F.transform(base, place)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("findings", place)).alias("spans"))
