"""Fill-in-the-middle training texts: a document's middle part moves to its end, behind marks that tell the parts.

Cuts are counted in characters (code points), texts are stored in bytes. A sparse index of a batch of texts holds only
its multibyte characters: their positions and the bytes they take beyond one. A binary search in it turns character
cuts into byte cuts and back; between two such characters, as in all plain ASCII text, the two differ by a constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
#: Percent of documents to cut, and percent of these whose suffix comes first.
CUT, SUFFIX_FIRST = 90, 20
#: Bytes of text indexed at a time, unless a single document has more.
PIECE = 4 << 20


class CharacterIndex:
    """Sparse index of the multibyte characters in UTF-8 ``data``."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.character = self.at - self.excess[:-1]

    def to_bytes(self, characters: np.ndarray) -> np.ndarray:
        """Bytes before each number of characters."""
        return characters + self.excess[np.searchsorted(self.character, characters)]

    def to_characters(self, offsets: np.ndarray) -> np.ndarray:
        """Characters before each byte offset (between two characters)."""
        return offsets - self.excess[np.searchsorted(self.at, offsets)]


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``PIECE`` bytes of text each."""
    ends, first = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PIECE, "right")))
        yield first, last
        first = last


def rearrange(batch: pa.RecordBatch, cut: int, suffix_first: int) -> pa.RecordBatch:
    """``batch`` (``doc_id``, ``text``, ``draws``) with each text's form, cuts and rearranged text."""
    texts = batch.column("text").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets - offsets[0]
    index = CharacterIndex(data)
    first = index.to_characters(starts)
    n = np.diff(first)
    draws = np.asarray(batch.column("draws").flatten()).reshape(-1, 4)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    marked = pc.match_substring_regex(batch.column("text"), MARKS).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= cut)
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm"))
    at = index.to_bytes(first[:-1, None] + cuts)
    text, out = memoryview(data), []
    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
    for f, a, b, c, d in zip(form, starts[:-1].tolist(), *at.T.tolist(), starts[1:].tolist()):
        if f == "plain":
            out.append(bytes(text[a:d]))
        elif f == "psm":
            out.append(b"".join([p, text[a:b], s, text[c:d], m, text[b:c]]))
        else:
            out.append(b"".join([s, text[c:d], p, text[a:b], m, text[b:c]]))
    number = lambda x: pa.array(x, pa.int64(), mask=plain)
    columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()), number(cuts[:, 0]), number(cuts[:, 1] - cuts[:, 0]), pa.array(out, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1, cut: int = CUT, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row of ``docs`` (``doc_id``, ``text``).

    ``form`` is ``psm`` or ``spm`` after the order of the parts, or ``plain`` for a text left as it is: ``cut`` percent
    of texts are cut, but none that is empty or holds a mark itself. A null text is empty. Draws depend on ``seed`` and
    the id alone, so reruns and repeated rows agree; all rows without an id share one draw. Other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), draws.alias("draws"))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in _pieces(batch.column("text")):
                yield rearrange(batch.slice(first, last - first), cut, suffix_first)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(of, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    part = F.split(output, MARKS)
    joined = lambda *order: F.concat(*[F.get(part, F.lit(i)) for i in order])
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's rearranged and restored text."""
    made = fill_in_middle(spark.read.parquet(f"{base_dir}/documents.parquet"))
    restored = restore(F.col("form"), F.col("output"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
