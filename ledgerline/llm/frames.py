"""Long texts as independently compressed frames that can be entered anywhere.

A stored text is a row of zstandard frames with, for each, the number of characters
up to its end. A span of the text takes over the frames inside it as they are; only a
frame that the span cuts is decompressed. Digests read one frame after another.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from ledgerline.llm.common import byte_texts, small_batches, without

FRAME_CHARACTERS = 1 << 15
#: ``data``: the frames in order; ``ends``: characters up to the end of each.
FRAMES = StructType().add("data", ArrayType(BinaryType())).add("ends", ArrayType(LongType()))
_ARROW = pa.struct([("data", pa.list_(pa.binary())), ("ends", pa.list_(pa.int64()))])


@cache
def _packer() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


@cache
def _unpacker() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()


class Frames:
    """A stored text. Positions count characters (code points) from 0."""

    def __init__(self, data: Iterable[bytes] = (), ends: Iterable[int] = ()):
        self.data, self.ends = list(data), list(ends)

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def add(self, frame: bytes, characters: int) -> None:
        self.data.append(frame)
        self.ends.append(len(self) + characters)

    def write(self, text: str) -> Frames:
        """Append a text."""
        for start in range(0, len(text), FRAME_CHARACTERS):
            part = text[start:start + FRAME_CHARACTERS]
            self.add(_packer().compress(part.encode()), len(part))
        return self

    def read(self) -> Iterator[bytes]:
        """The text's bytes, a frame at a time."""
        return map(_unpacker().decompress, self.data)

    def copy(self, source: Frames, start: int = 0, stop: int | None = None) -> Frames:
        """Append the characters of another text from ``start`` to before ``stop``."""
        stop = len(source) if stop is None else stop
        at = bisect_right(source.ends, start)
        while start < stop:
            first, end = source.ends[at - 1] if at else 0, source.ends[at]
            if start == first and end <= stop:
                self.add(source.data[at], end - first)
            else:
                text = _unpacker().decompress(source.data[at]).decode()
                self.write(text[start - first:stop - first])
            start, at = end, at + 1
        return self

    def find(self, mark: str, start: int = 0) -> int:
        """Where ``mark`` first occurs from ``start`` on, across frames too; -1 if nowhere."""
        at = bisect_right(self.ends, start)
        before, held = self.ends[at - 1] if at else 0, ""
        for frame in self.data[at:]:
            text = held + _unpacker().decompress(frame).decode()
            found = text.find(mark, max(0, start - before))
            if found >= 0:
                return before + found
            kept = min(len(text), len(mark) - 1)
            before, held = before + len(text) - kept, text[len(text) - kept:]
        return -1

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.read():
            digest.update(part)
        return digest.hexdigest()


def frame_column(column: pa.Array) -> Iterator[Frames]:
    """Stored texts of an Arrow column; a null is empty."""
    for value in column.to_pylist():
        yield Frames(value["data"], value["ends"]) if value else Frames()


def arrow_frames(texts: Iterable[Frames]) -> pa.Array:
    return pa.array([{"data": t.data, "ends": t.ends} for t in texts], _ARROW)


def store_texts(docs: DataFrame, text: str = "text", frames: str = "frames") -> DataFrame:
    """Replace the text column by frames, as the last column.

    A null or empty text has no frames; bytes that are not UTF-8 become replacement
    characters. A column of ``docs`` named like the output is replaced.
    """
    docs = without(docs, (frames,) if frames.lower() != text.lower() else ())
    at = docs.columns.index(text)
    schema = StructType([f for f in docs.schema.fields if f.name != text]).add(frames, FRAMES)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            stored = arrow_frames(Frames().write((data or b"").decode("utf-8", "replace"))
                                  for data in byte_texts(batch.column(at)))
            others = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*others, stored], schema.names)

    return docs.mapInArrow(store, schema)


def with_digests(docs: DataFrame, digests: Mapping[str, str]) -> DataFrame:
    """Replace columns of frames by the SHA-256 of their texts, in lower-case hex.

    ``digests`` maps the columns of frames to the names of their digests.
    """
    schema = StructType()
    for field in docs.schema.fields:
        schema.add(digests.get(field.name, field.name),
                   "string" if field.name in digests else field.dataType)
    hashed = [field.name in digests for field in docs.schema.fields]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([t.sha256() for t in frame_column(c)], pa.string()) if h else c
                 for c, h in zip(batch.columns, hashed)], schema.names)

    return docs.mapInArrow(digest, schema)
