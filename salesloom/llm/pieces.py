"""Encoding texts into SentencePiece ids with the source bytes of every piece.

The normaliser replaces, from left to right, the longest prefix that the
model's compiled character map knows, and notes for every byte it writes the
source bytes it stands for. The pieces cover the normalised text without gaps,
so their lengths lead back to spans of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
#: Ids held before a result batch is handed on.
BATCH_IDS = 1_000_000
#: Distinct words whose pieces a Python worker remembers.
WORDS_KEPT = 200_000


class CharacterMap:
    """The compiled map of a model: a double-array trie of source strings whose
    values point to their replacements."""

    def __init__(self, blob: bytes) -> None:
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self.targets = blob[4 + size:]

    @staticmethod
    def _step(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of data[at:]."""
        if not self.units:
            return None
        found, node = None, self._step(self.units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= self._step(unit)
            if unit & 0x100:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, target = found
        return length, self.targets[target:self.targets.index(b"\0", target)]


class PieceCodec:
    """Encodes and decodes exactly as the model's library does."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = model_format.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        #: Bytes of normalised text by id; 0 where the id does not tell.
        self.lengths = np.array([
            1 if p.type == p.BYTE else 0 if p.type == p.UNKNOWN else len(p.piece.encode()) for p in spec.pieces], np.int64)
        # No piece goes on after a word's end, so words can be encoded one by one.
        joined = any(SPACE in p.piece.lstrip(SPACE) for p in spec.pieces) or spec.trainer_spec.treat_whitespace_as_suffix
        self.units = re.compile("(?s).+" if joined else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.known: dict[str, tuple[int, ...]] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text; for each of its bytes, where its source begins and ends."""
        data = text.encode()
        if self.map is None and not self.squeeze:
            source = np.repeat(np.arange(len(data)), np.where(np.frombuffer(data, np.uint8) == 32, 3, 1))
            out, begins, ends = text.replace(" ", SPACE), source, source + 1
        else:
            out, begins, ends = self._mapped(data)
        if self.prefix and out:
            pad = np.full(3, begins[0])
            return SPACE + out, np.concatenate((pad, begins)), np.concatenate((pad, ends))
        return out, begins, ends

    def _mapped(self, data: bytes) -> tuple[str, np.ndarray, np.ndarray]:
        chunks, at = [], 0
        while at < len(data):
            hit = self.map.longest(data, at) if self.map else None
            if hit is None:
                first = data[at]
                length = 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                hit = length, data[at:at + length]
            chunks.append((hit[1], at, at + hit[0]))
            at += hit[0]
        if self.squeeze:
            kept: list[tuple[bytes, int, int]] = []
            for out, begin, end in chunks:
                after_space = not kept or kept[-1][0].endswith(b" ")
                out = out.lstrip(b" ") if after_space else out
                if out:
                    kept.append((out, begin, end))
            while kept and not (last := kept[-1][0].rstrip(b" ")):
                kept.pop()
            if kept:
                kept[-1] = (last, *kept[-1][1:])
            chunks = kept
        chunks = [(out.replace(b" ", SPACE.encode()), begin, end) for out, begin, end in chunks]
        widths = [len(c[0]) for c in chunks]
        return (b"".join(c[0] for c in chunks).decode(),
                np.repeat(np.array([c[1] for c in chunks], np.int64), widths),
                np.repeat(np.array([c[2] for c in chunks], np.int64), widths))

    def _pieces(self, unit: str, kind: type) -> list:
        """The library's pieces of one normalised unit, as ids or as strings."""
        if self.prefix and unit == SPACE:
            return [SPACE if kind is str else self.processor.piece_to_id(SPACE)]
        return self.processor.encode(unit[len(SPACE):] if self.prefix else unit, out_type=kind)

    def _ids(self, unit: str) -> tuple[int, ...]:
        if len(self.known) >= WORDS_KEPT:
            self.known.clear()
        ids = self.known[unit] = tuple(self._pieces(unit, int))
        return ids

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and for each the first source byte and the one after its last."""
        out, begins, ends = self.normalise(text)
        units, known = self.units.findall(out), self.known
        ids = np.fromiter(chain.from_iterable([known.get(u) or self._ids(u) for u in units]), np.int32)
        if not len(ids):
            return ids, ids, ids
        lengths = self.lengths[ids]
        if not lengths.all():
            surfaces = (piece for unit in units for piece in self._pieces(unit, str))
            lengths = np.array([known or len(piece.encode()) for known, piece in zip(lengths, surfaces)])
        to = np.cumsum(lengths)
        return ids, begins[to - lengths].astype(np.int32), ends[to - 1].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist()) if len(ids) else ""


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode them again.

    One row per input row: doc_id, ids, begins and ends (byte spans in the
    original UTF-8 text; an empty span is the space put before the text), and
    decoded. Null texts count as empty and have no ids. No begin or end ids
    are added. ``model_path`` is read here and sent to the workers.
    """
    model = Path(model_path).read_bytes()
    key_type = docs.select(id_col).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model)
        for batch in batches:
            start, size, rows = 0, 0, []
            for i, text in enumerate(batch.column(1), 1):
                rows.append(coder.encode(text.as_py() or ""))
                size += len(rows[-1][0])
                if size >= BATCH_IDS or i == batch.num_rows:
                    offsets = pa.array(np.cumsum([0] + [len(r[0]) for r in rows]), pa.int32())
                    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(c), pa.int32())) for c in zip(*rows)]
                    texts = pa.array([coder.decode(r[0]) for r in rows], pa.string())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(rows)), *lists, texts],
                                                     ["doc_id", "ids", "begins", "ends", "decoded"])
                    start, size, rows = i, 0, []

    return docs.select(id_col, text_col).mapInArrow(
        run, f"doc_id {key_type}, ids array<int>, begins array<int>, ends array<int>, decoded string")
