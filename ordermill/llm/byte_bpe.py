"""Byte-level BPE encoding of whole texts, each different word once.

The tokenizer cuts a text into runs of letters, digits, signs or white space before it merges bytes, and always cuts before
a space that a visible character follows. A text's ids are thus those of its parts between such cuts in turn. The different
parts of many texts are cut into runs, and only runs not met before are passed to the library's model; a worker remembers
their ids. Parts with characters that Unicode versions class differently are left to the library as they are.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

#: Runs to remember; beyond that a worker starts afresh.
REMEMBER = 1_000_000
#: Runs to merge at a time, since the library keeps much about each.
LEARN = 20_000
#: Below are Latin, Greek and Cyrillic characters, whose classes are the same in all versions of Unicode in use.
SETTLED = 0x530
_UNSETTLED = re.compile(f"[^\0-{chr(SETTLED - 1)}]").search
_LETTERS, _DIGITS = ("".join(re.escape(c) for c in map(chr, range(SETTLED)) if unicodedata.category(c)[0] == kind) for kind in "LN")
_SPACES = r"\t-\r \x85\xA0"
#: Where the tokenizer cuts a text of settled characters before it merges bytes.
_RUNS = re.compile(rf" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{_DIGITS}]+| ?[^{_SPACES}{_LETTERS}{_DIGITS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+").findall
#: First bytes of visible characters. Those that some white space starts with too are left out: texts need not be cut there.
_VISIBLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and sizes, one after another."""
    at = np.repeat(starts - np.cumsum(sizes, dtype=starts.dtype) + sizes, sizes)
    at += np.arange(len(at), dtype=at.dtype)
    return values[at]


def text_bytes(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """The bytes of all texts in turn, and where each begins and the last one ends. ``texts``: large strings without nulls."""
    if not len(texts):
        return pa.py_buffer(b""), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, "i8")[texts.offset : texts.offset + len(texts) + 1]
    return (data or pa.py_buffer(b"")).slice(offsets[0], offsets[-1] - offsets[0]), offsets - offsets[0]


class WordEncoder:
    """Encodes with a tokenizer given as the contents of its JSON file. Strings of special tokens are ordinary text."""

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.merger = Tokenizer(self.tokenizer.model)  # merges the bytes of runs that are already cut
        self.merger.pre_tokenizer = WhitespaceSplit()
        self.sizes = np.array([len(x) for x in byte_values(model)])
        self._forget()
        self.signs = [(chr(b), c) for c, b in byte_signs().items() if chr(b) != c]

    def _forget(self) -> None:
        self.runs: defaultdict[str, int] = defaultdict(count().__next__)  # numbers the runs as they are met
        self.run_ids, self.run_sizes = np.empty(0, "<u4"), np.empty(0, "i4")  # their ids in turn, and how many each has

    def _upto(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Where each of some strings ends among their joined ids, found by the number of bytes that ids stand for."""
        return np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes)) + 1

    def _merge(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all runs in turn, and how many each has: write every byte as the sign that stands for it in the vocabulary, and merge these."""
        data = "\udcff".join(runs).encode("utf-8", "surrogateescape")  # no text holds the byte 255, which parts the runs
        text = data.decode("latin-1")
        for byte, sign in self.signs:
            text = text.replace(byte, sign)
        ids = np.array(self.merger.encode_batch_fast([text.replace("\xff", " ")], add_special_tokens=False)[0].ids, "<u4")
        sizes = np.diff(np.flatnonzero(np.frombuffer(b"\xff" + data + b"\xff", "u1") == 255)) - 1
        return ids, np.diff(self._upto(ids, sizes), prepend=0).astype("i4")

    def _by_runs(self, text: str) -> np.ndarray:
        if len(self.runs) > REMEMBER:
            self._forget()
        runs, known = _RUNS(text), len(self.runs)
        number = np.fromiter(map(self.runs.__getitem__, runs), np.int64, len(runs))
        new = list(islice(reversed(self.runs), len(self.runs) - known))[::-1]
        if new:
            merged = [self._merge(new[at : at + LEARN]) for at in range(0, len(new), LEARN)]
            self.run_ids = np.concatenate([self.run_ids, *(ids for ids, _ in merged)])
            self.run_sizes = np.concatenate([self.run_sizes, *(sizes for _, sizes in merged)])
        starts = np.cumsum(self.run_sizes, dtype="i4") - self.run_sizes
        return gather(self.run_ids, starts[number], self.run_sizes[number])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different parts of texts, none empty, and each part's start and size among them."""
        data, offsets = text_bytes(parts)
        data, n_bytes = np.frombuffer(data, "u1"), np.diff(offsets)
        joinable = n_bytes > 1
        first = offsets[:-1][joinable]
        joinable[joinable] = (data[first] == 32) & _VISIBLE[data[first + 1]]
        unsettled = np.logical_or.reduceat(data >= chr(SETTLED).encode()[0], offsets[:-1])
        unsettled[unsettled] = [bool(_UNSETTLED(x)) for x in parts.filter(pa.array(unsettled)).to_pylist()]
        found, sizes, order = [], [], []
        for chosen, encode in ((joinable & ~unsettled, self._by_runs), (joinable & unsettled, lambda text: self._ids([text])[0])):
            if chosen.any():
                found.append(encode(text_bytes(parts.filter(pa.array(chosen)))[0].to_pybytes().decode()))
                sizes.append(np.diff(self._upto(found[-1], n_bytes[chosen]), prepend=0))
                order.append(np.flatnonzero(chosen))
        alone = self._ids(parts.filter(pa.array(~joinable)).to_pylist())  # mostly starts of texts
        order = np.concatenate([*order, np.flatnonzero(~joinable)])
        size = np.concatenate([*sizes, np.array([len(x) for x in alone], np.int64)])
        starts, by_part = np.empty(len(parts), "i4"), np.empty(len(parts), "i4")
        starts[order], by_part[order] = np.cumsum(size) - size, size
        return np.concatenate([*found, *alone]), starts, by_part

    def encode_joined(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and where each text ends among them. A null is an empty text."""
        data, offsets = text_bytes(texts.fill_null("").cast(pa.large_string()))
        text = np.frombuffer(data, "u1")
        if not len(text):
            return np.empty(0, "<u4"), np.zeros(len(texts), np.int64)
        cut = np.append((text[:-1] == 32) & _VISIBLE[text[1:]], False)
        cut[offsets[1:][offsets[1:] > 0] - 1] = False  # what follows is another text
        cut[offsets[:-1][offsets[:-1] < len(text)]] = True
        starts = np.flatnonzero(cut)
        parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(text))), data]).dictionary_encode()
        ids, at, sizes = self._encode_parts(parts.dictionary)
        part = parts.indices.to_numpy()
        sizes = sizes[part]
        ends = np.append(0, np.cumsum(sizes))[np.searchsorted(starts, offsets[1:])]
        return gather(ids, at[part], sizes), ends

    def encode(self, texts: pa.Array | Iterable[str | None]) -> list[np.ndarray]:
        ids, ends = self.encode_joined(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string(), from_pandas=True))
        return np.split(ids, ends[:-1]) if len(ends) else []


@lru_cache(1)
def word_encoder(model: str) -> WordEncoder:
    """The encoder of this process, which keeps its memory from one task to the next."""
    return WordEncoder(model)


def byte_signs() -> dict[str, int]:
    """The byte that each sign of the vocabulary stands for: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_values(model: str) -> list[bytes]:
    """The bytes that each id stands for."""
    of = byte_signs()
    tokenizer = Tokenizer.from_str(model)
    special = {i: x.content for i, x in tokenizer.get_added_tokens_decoder().items()}
    return [special[i].encode() if i in special else bytes(of[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
