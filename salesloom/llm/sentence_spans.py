"""Substring deduplication over sliding spans of sentences.

Every run of a few consecutive sentences is hashed. Where a run occurs more
than once in the corpus, its sentences stay in the first place and are removed
from all others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.storage import staged

#: A sentence with the white space after it.
SENTENCE = re.compile(r"[^\n]*?(?:[.!?]+(?=\s)\s+|\n\s*|$)|[^\n]+", re.S)
WORD = re.compile(r"\s*\S+\s*")


def sentences(text: str, longest: int) -> list[str]:
    """The text in pieces that join to it again: its sentences. One of more
    than ``longest`` words is cut after the word with the smallest checksum in
    each window of half that many words. So equal passages are cut alike
    wherever they begin, and no piece is longer than a window."""
    window = longest // 2
    out: list[str] = []
    for part in SENTENCE.findall(text):
        if part.count(" ") < longest:
            out.append(part)
            continue
        words, begin = WORD.findall(part) or [part], 0
        for end in _window_cuts([crc32(word.encode()) for word in part.lower().split()], window):
            out.append("".join(words[begin:end]))
            begin = end
        out.append("".join(words[begin:]))
    return [part for part in out if part]


def _window_cuts(sums: list[int], window: int) -> list[int]:
    """The places after the first smallest number of each window, in order."""
    if len(sums) < window:
        return []
    # Number and place in one, so that minima over 1, 2, 4, ... neighbours tell both.
    least, seen = (np.array(sums, np.int64) << 31) + np.arange(1, len(sums) + 1), 1
    while seen < window:
        step = min(seen, window - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    return list(dict.fromkeys((least & (1 << 31) - 1).tolist()))


def spans(parts: list[str], run: int, min_words: int) -> tuple[list[int], list[int], list[int]]:
    """From every sentence on, the shortest run of at least ``run`` sentences
    and ``min_words`` words: its hash, its first sentence and the one after its
    last. Case and white space do not matter."""
    words = [part.lower().encode().split() for part in parts]
    joined = [b" ".join(w) for w in words]
    counts = np.cumsum([0] + [len(w) for w in words])
    ends = np.maximum(np.arange(len(parts)) + run, np.searchsorted(counts, counts[:-1] + min_words))
    at = np.flatnonzero(ends <= len(parts)).tolist()
    ends = ends[at].tolist()
    return [xxhash.xxh3_64_intdigest(b"\n".join(joined[i:j])) - (1 << 63) for i, j in zip(at, ends)], at, ends


def remove_repeated_spans(
    docs: DataFrame, run: int = 3, min_words: int = 12, longest: int = 16,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every document without the sentences that repeat an earlier passage.

    One row per input row: doc_id, n_sentences, n_removed, text. The first
    occurrence is the one with the smallest id, then the earliest in its text;
    a null id comes first. Null texts become empty. Rows that share id and text
    are one document.
    """
    key_type = docs.select(id_col).schema[0].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = [spans(sentences(t.as_py() or "", longest), run, min_words)[:2] for t in batch.column("text")]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f[1]) for f in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(owner), batch.column("h").take(owner),
                 pa.array([x for f in found for x in f[0]], pa.int64()), pa.array([x for f in found for x in f[1]], pa.int32())],
                ["doc_id", "h", "span", "at"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = []
            for text, first in zip(batch.column("text"), batch.column("starts")):
                parts = sentences(text.as_py() or "", longest)
                copied = set(first.as_py() or ())
                _, at, ends = spans(parts, run, min_words) if copied else ((), (), ())
                gone = {k for i, j in zip(at, ends) if i in copied for k in range(i, j)}
                rows.append((len(parts), len(gone), "".join(p for i, p in enumerate(parts) if i not in gone)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[k] for r in rows], kind)
                                           for k, kind in enumerate((pa.int32(), pa.int32(), pa.string())))],
                ["doc_id", "n_sentences", "n_removed", "text"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("h"))
    all_spans = staged(rows.mapInArrow(hashed, f"doc_id {key_type}, h long, span long, at int"), "spans")
    place = F.struct("doc_id", "h", "at")
    repeated = staged(
        all_spans.groupBy("span").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first <> last").select("span", "first"), "repeated-spans")
    later = (
        all_spans.join(repeated, "span").where(place != F.col("first"))
        .groupBy("doc_id", "h").agg(F.collect_set("at").alias("starts")))
    later = staged(later.select(F.col("doc_id").alias("in_doc"), F.col("h").alias("in_h"), "starts"), "span-copies")
    marked = rows.join(later, (F.col("h") == F.col("in_h")) & F.col("doc_id").eqNullSafe(F.col("in_doc")), "left")
    return marked.select("doc_id", "text", "starts").mapInArrow(
        cleaned, f"doc_id {key_type}, n_sentences int, n_removed int, text string")


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in small parts, so that results take little memory."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
