"""Files of any size as pieces, read by many tasks at once.

A Spark data source cuts every file into ranges and packs small files together.
A task reads its ranges a few MB at a time, so neither a file nor a range is ever
held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from charstats.plans.workspace import qualified
from charstats.sources.storage import located

RANGE_BYTES = 128 << 20
PIECE_BYTES = 4 << 20
#: What opening a file costs, in bytes that could be read meanwhile; keeps tasks from getting too many small files.
OPEN_BYTES = 1 << 20
SCHEMA = "file string, start bigint, content binary"


@dataclass(frozen=True)
class FileRange:
    """The bytes of ``path`` (below the source's folder) from ``start`` up to ``stop``."""

    path: str
    start: int
    stop: int


class Ranges(InputPartition):
    """What one task reads."""

    def __init__(self, ranges: list[FileRange]):
        super().__init__(ranges)
        self.ranges = ranges


def packed(files: list[tuple[str, int]], range_bytes: int) -> Iterator[list[FileRange]]:
    """Files (path and size) cut into ranges and packed into partitions of about ``range_bytes``.

    A compressed file can't be entered in the middle, so it is one range.
    """
    part: list[FileRange] = []
    size = 0
    for path, length in files:
        step = length if path.endswith(".gz") else range_bytes
        for start in range(0, length, max(step, 1)):
            stop = min(start + step, length)
            if part and size + stop - start > range_bytes:
                yield part
                part, size = [], 0
            part.append(FileRange(path, start, stop))
            size += stop - start + OPEN_BYTES
    if part:
        yield part


def _continues(data: bytes) -> int:
    """How many bytes at the start belong to a UTF-8 character that began before (3 at most)."""
    at = 0
    while at < min(len(data), 3) and data[at] & 0xC0 == 0x80:
        at += 1
    return at


class ByteRangeReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"].rstrip("/")
        self.range_bytes = int(options.get("rangeBytes", RANGE_BYTES))
        self.piece_bytes = int(options.get("pieceBytes", PIECE_BYTES))
        self.characters = options.get("wholeCharacters", "false").lower() == "true"
        self.decompress = options.get("decompress", "false").lower() == "true"

    def _files(self) -> list[tuple[str, int]]:
        store, top = located(self.folder)
        info = store.get_file_info(top)
        if info.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.folder)
        if info.is_file:
            return [("", info.size)]
        found = [(f.path[len(top.rstrip("/")) :], f.size) for f in store.get_file_info(fs.FileSelector(top, recursive=True)) if f.is_file]
        visible = [f for f in found if not any(part[:1] in ("_", ".") for part in f[0].strip("/").split("/"))]
        return sorted(f for f in visible if f[1] and not f[0].endswith("._COPYING_"))

    def partitions(self) -> list[InputPartition]:
        return [Ranges(part) for part in packed(self._files(), self.range_bytes)]

    def read(self, partition: Ranges) -> Iterator[pa.RecordBatch]:
        store, top = located(self.folder)
        for part in partition.ranges:
            name = self.folder + part.path
            if self.decompress and name.endswith(".gz"):
                pieces = self._stream(store.open_input_stream(top + part.path, compression="gzip"))
            else:
                pieces = self._slices(store.open_input_file(top + part.path), part)
            for start, content in pieces:
                yield pa.record_batch([pa.array([name]), pa.array([start]), pa.array([content], pa.binary())], names=["file", "start", "content"])

    def _slices(self, file: pa.NativeFile, part: FileRange) -> Iterator[tuple[int, bytes]]:
        """Pieces of a range. With whole characters, one that a border cuts belongs to the piece it begins in."""
        with file:
            for start in range(part.start, part.stop, self.piece_bytes):
                size = min(self.piece_bytes, part.stop - start)
                data = file.read_at(size + 3, start)
                first = _continues(data) if self.characters and start else 0
                last = size + (_continues(data[size:]) if self.characters else 0)
                if data[first:last]:
                    yield start + first, data[first:last]

    def _stream(self, file: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
        """Pieces of a compressed file, which can only be read from the front."""
        with file:
            start, data = 0, file.read(self.piece_bytes)
            while data:
                following = file.read(self.piece_bytes)
                cut = _continues(following) if self.characters else 0
                yield start, data + following[:cut]
                start, data = start + len(data) + cut, following[cut:]


class ByteRangeSource(DataSource):
    """Format ``byte_ranges``: every visible, non-empty file below ``path`` as pieces ``(file, start, content)``."""

    @classmethod
    def name(cls) -> str:
        return "byte_ranges"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ByteRangeReader:
        return ByteRangeReader(self.options)


def read_ranges(
    spark: SparkSession,
    path: str,
    decompress: bool = False,
    whole_characters: bool = False,
    range_bytes: int = RANGE_BYTES,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """``(file, start, content)``: the files under ``path`` in pieces of a few MB, whatever their size.

    A file's pieces, ordered by ``start``, are its bytes without gaps. One task
    reads about ``range_bytes``, so a large file is read by many. Files and
    folders whose name starts with '_' or '.' are skipped, and empty files have
    no row. With ``whole_characters`` no piece ends inside a UTF-8 character, so
    ``content`` can be counted as text. With ``decompress`` the content of files
    ending in ``.gz`` is decompressed, by one task each.
    """
    spark.dataSource.register(ByteRangeSource)
    options = {"rangeBytes": range_bytes, "pieceBytes": piece_bytes, "wholeCharacters": whole_characters, "decompress": decompress}
    return spark.read.format("byte_ranges").options(**options).load(qualified(spark, path))
