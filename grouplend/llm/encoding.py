"""Token ids of whole texts, encoding each distinct word once.

Texts are cut where no tokenizer used here joins characters: before a single
space between two visible characters, and between an ASCII letter and a
following sentence mark.  Equal pieces get equal ids, so each batch encodes its
distinct pieces and copies the ids to every place; a bounded cache carries them
to the next batches of the same Python worker.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from grouplend.llm.word_arrays import IS_SPACE

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANKS = 10_000  # white-space characters in a row
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANKS)  # as the pattern's \s
MOST_CACHED = 400_000
ENCODE_BYTES = 8 << 20  # of text at a time; longer batches repeat more words

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.isin(np.arange(256), list(b".,;:!?"))
# A character that may be white space begins with one of these bytes; 28 to 31 count as such in some libraries.
_MAYBE_SPACE = IS_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3, 28, 29, 30, 31])
_TWO_BYTE_LETTER = (np.arange(256) >= 0xC3) & (np.arange(256) <= 0xDF)


def split_pieces(joined: bytes, text_starts: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of texts laid end to end, and the number of pieces before each text (and after the last)."""
    data = np.frombuffer(joined, dtype=np.uint8)
    is_bound = np.zeros(len(data) + 1, dtype=bool)
    is_bound[cuts(data)] = is_bound[text_starts] = True
    bounds = np.flatnonzero(is_bound)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(joined)])
    return pieces.dictionary_encode(), np.searchsorted(bounds, text_starts)


def spread(values: np.ndarray, first: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """values[first[c]:first[c + 1]] for every c in ``code``, end to end, and where each begins (and the last ends)."""
    size = np.diff(first)[code]
    ends = np.concatenate([[0], np.cumsum(size)])
    place = np.repeat((first[:-1][code] - ends[:-1]).astype(np.int32), size)
    place += np.arange(ends[-1], dtype=np.int32)
    return values[place], ends


def cuts(data: np.ndarray) -> np.ndarray:
    """Places before which a text can be cut without changing its token ids."""
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64)
    before, here, after = data[:-2], data[1:-1], data[2:]
    earlier = np.concatenate([[np.uint8(32)], data[:-3]])
    visible = np.where(before < 128, ~_MAYBE_SPACE[before], _TWO_BYTE_LETTER[earlier])
    return np.flatnonzero(((here == 32) & visible & ~_MAYBE_SPACE[after]) | (_MARK[here] & _LETTER[before])) + 1


class PieceEncoder:
    """Encodes texts through ``encode``, which maps a list of distinct pieces to lists of ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], fold_case: bool = False):
        self._encode, self._fold_case, self._cache = encode, fold_case, {}

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has."""
        joined = b"".join(texts)
        coded, before = split_pieces(joined.lower() if self._fold_case else joined, np.cumsum([0, *map(len, texts)]))
        ids, first = self._ids(coded.dictionary.to_pylist())
        out, starts = spread(ids, first, coded.indices.to_numpy())
        return out, np.diff(starts[before])

    def _ids(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._cache) > MOST_CACHED:
            self._cache.clear()
        found = [self._cache.get(p) for p in pieces]
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._encode([pieces[i].decode("utf-8", "replace") for i in new])):
            found[i] = self._cache[pieces[i]] = array("I", ids).tobytes()
        first = np.cumsum([0, *map(len, found)]) // 4
        return np.frombuffer(b"".join(found), dtype=np.uint32), first


_encoders: dict = {}  # by path, for all tasks of a Python worker


def rank_vocabulary(path: str) -> "tiktoken.Encoding":
    """A byte-level vocabulary stored as ranks (one base64 token and its id in each line), without special tokens."""
    if path not in _encoders:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[path] = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encoders[path]


def encode_text(vocabulary: "tiktoken.Encoding", text: str) -> list[int]:
    """Ids of a text under a byte-level vocabulary.

    The split expression overflows on about a million blanks in a row.  It takes such a run, but
    for the blank in front of what follows, as one word; so long runs are cut out and encoded as that.
    """
    if len(text) < LONG_BLANKS:
        return vocabulary.encode_ordinary(text)
    ids, at = [], 0
    for run in _BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += vocabulary.encode_ordinary(text[at : run.start()])
        ids += vocabulary._encode_single_piece(text[run.start() : end])
        at = end
    return ids + vocabulary.encode_ordinary(text[at:])


def vocabulary_size(path: str) -> int:
    """One more than the largest id of a vocabulary file, added tokens included."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    return max([*content["model"]["vocab"].values(), *(token["id"] for token in content.get("added_tokens", []))]) + 1


def word_end_encoder(path: str) -> PieceEncoder:
    """For a lower-casing vocabulary whose last token of every word ends in ``</w>``."""
    if path not in _encoders:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        alone = lambda pieces: [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

        def encode(pieces: list[str]) -> list[list[int]]:
            """Plain words go through together, as the end of each shows in its ids; others one by one."""
            out: list = [None] * len(pieces)
            plain = [i for i, p in enumerate(pieces) if p.strip(" ").isalpha()]
            for at in range(0, len(plain), 1000):
                some = plain[at : at + 1000]
                ids = alone([" ".join(pieces[i].strip(" ") for i in some)])[0]
                ends = [0, *(np.flatnonzero(ends_word[ids]) + 1).tolist()]
                if len(ends) == len(some) + 1:
                    for i, a, b in zip(some, ends, ends[1:]):
                        out[i] = ids[a:b]
            rest = [i for i, ids in enumerate(out) if ids is None]
            for i, ids in zip(rest, alone([pieces[i] for i in rest])):
                out[i] = ids
            return out

        _encoders[path] = PieceEncoder(encode, fold_case=True)
    return _encoders[path]
