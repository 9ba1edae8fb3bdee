"""Importance resampling towards a target collection by hashed word runs.

Every text is reduced to its words with one space between them and scanned once,
keeping the running CRC at each word's end. CRCs are linear over GF(2): shifting
the CRC of what comes before a run by the run's length cancels it from the CRC up
to the run's end, which leaves the run's own. So runs of any number of words cost
the same, and none is cut out or hashed again.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.storage import staged
from salesloom.operators.keys import number_rows

#: Bytes of text whose runs are hashed at once.
SLICE_BYTES = 4_000_000
_WORD_BYTES = (string.digits + string.ascii_lowercase).encode() + bytes(range(128, 256))
#: Lowers A-Z and turns every other byte that is no part of a word into a space.
NORMAL = bytes(b if b in _WORD_BYTES else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))
#: A word with the space before it.
WORD = re.compile(rb" ?[^ ]+")


@lru_cache(maxsize=None)
def _shift_tables(power: int) -> np.ndarray:
    """What 2**power zero bytes after a text add to each byte of its CRC."""
    if power:
        half = _shift_tables(power - 1)
        basis = _look_up(half, _look_up(half, np.uint32(1) << np.arange(32, dtype=np.uint32)))
    else:
        zero = zlib.crc32(b"\0")
        basis = np.array([zlib.crc32(b"\0", 1 << bit) ^ zero for bit in range(32)], np.uint32)
    bits = np.arange(256)[:, None] >> np.arange(8) & 1
    return np.stack([np.bitwise_xor.reduce(bits * basis[k:k + 8], axis=1) for k in range(0, 32, 8)]).astype(np.uint32)


def _look_up(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce([table[crcs >> 8 * k & 255] for k, table in enumerate(tables)])


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs as parts of the CRC of a text that is longer by ``lengths`` bytes."""
    for power in range(int(lengths.max(initial=0)).bit_length()):
        crcs = np.where(lengths >> power & 1, _look_up(_shift_tables(power), crcs), crcs)
    return crcs


def run_crcs(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of 1 to ``longest`` words, the text it is in, and
    the number of words of each text."""
    ends, sizes, counts = [], [], []
    for text in texts:
        words = WORD.findall(b" ".join(text.translate(NORMAL).split()))
        counts.append(len(words))
        sizes.append(np.fromiter(map(len, words), np.int64, len(words)))
        ends.append(np.fromiter(accumulate(words, lambda crc, word: zlib.crc32(word, crc), initial=0),
                                np.uint32, len(words) + 1)[1:])
    n_words = np.array(counts, np.int64)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    if not len(text_of):
        return np.array([], np.uint32), text_of, n_words
    end, stop = np.concatenate(ends), np.cumsum(np.concatenate(sizes))
    # What precedes a word: nothing in front of a text's first one, else a space too.
    first = np.diff(text_of, prepend=-1) != 0
    before = np.concatenate(([0], end[:-1])).astype(np.uint32)
    before = np.where(first, 0, shifted(before, np.ones_like(stop)) ^ np.uint32(zlib.crc32(b" "))).astype(np.uint32)
    start = np.concatenate(([0], stop[:-1])) + ~first
    crcs, owners = [], []
    for more in range(min(longest, len(end))):
        to = slice(more, None)
        whole = np.flatnonzero(text_of[:len(end) - more] == text_of[to])
        crcs.append(end[to][whole] ^ shifted(before[whole], stop[to][whole] - start[whole]))
        owners.append(text_of[whole])
    return np.concatenate(crcs), np.concatenate(owners), n_words


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows and their texts, a few megabytes at a time; null texts are empty."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for i, text in enumerate(batch.column(column), 1):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= SLICE_BYTES or i == batch.num_rows:
                yield batch.slice(start, len(texts)), texts
                start, size, texts = i, 0, []


def bucket_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> DataFrame:
    """How many runs of all texts fall into each bucket: bucket, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for _, texts in _slices(batches, 0):
            counts += np.bincount(run_crcs(texts, longest)[0] % buckets, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    return (docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str, longest: int, buckets: int) -> list[int]:
    """1000 times the log of how much likelier the target's runs fall into each
    bucket than those of ``docs``, with one run added to every bucket."""
    ours, theirs = (
        {r.bucket: r.n for r in bucket_counts(df, text_col, longest, buckets).collect()} for df in (docs, target))
    all_ours, all_theirs = sum(ours.values()) + buckets, sum(theirs.values()) + buckets
    return [math.floor(1000 * math.log((theirs.get(b, 0) + 1) * float(all_ours) / ((ours.get(b, 0) + 1) * float(all_theirs))))
            for b in range(buckets)]


def _weigher(gains: list[int], longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_bucket = np.array(gains, np.int64)
        for rows, texts in _slices(batches, 1):
            crcs, owners, n_words = run_crcs(texts, longest)
            n_runs, total = np.bincount(owners, minlength=len(texts)), np.zeros(len(texts), np.int64)
            np.add.at(total, owners, of_bucket[crcs % len(gains)])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(n_words), pa.array(n_runs), pa.array(total // np.maximum(n_runs, 1))],
                ["doc_id", "n_words", "n_features", "weight"])
    return run


def luck(doc_id: Column, seed: int) -> Column:
    """1000 times a draw from the standard Gumbel distribution, rounded down. It
    follows from the id and the seed alone. The highest sums of weight and luck
    are a draw without replacement in proportion to exp(weight / 1000)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0 ** 32
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
    buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the texts of ``target``.

    One row per input row: doc_id, n_words, n_features (runs of 1 to ``longest``
    words, repeats counted), weight (mean gain of its runs, rounded down), score
    (weight plus luck) and rank, from 1 by falling score and rising id, null if
    undrawn. Words are runs of digits, letters and everything beyond ASCII; A-Z
    are lowered. Only documents of ``min_words`` or more can be drawn.

    Null and empty texts have no runs and weight 0. Rows without an id share one
    draw of luck and come first in a tie; repeated rows are drawn one by one.
    """
    gains = bucket_gains(docs, target, text_col, longest, buckets)
    key_type = docs.select(id_col).schema[0].dataType.simpleString()
    scored = staged(
        docs.select(id_col, F.col(text_col).cast("binary"))
        .mapInArrow(_weigher(gains, longest), f"doc_id {key_type}, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + luck(F.col("doc_id"), seed)), "importance-scores")
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    placed = number_rows(scored.where(eligible), [-F.col("score"), F.col("doc_id")], "rank")
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))
