"""Text files that keep growing, read as a stream of whole lines.

A Spark streaming source written in Python.  Its progress is one byte position per
file, which Spark keeps in the query's checkpoint: appended lines come once, also
after a restart, and an unfinished line waits for its line feed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sensorflow.session import prepare

# Bytes that one task reads, and that are searched at a time for the last line feed.
SPLIT_BYTES, TAIL_BYTES = 64 << 20, 1 << 16


@dataclass
class LineRange(InputPartition):
    """The lines of a file that begin at ``start`` or later and before ``stop``."""

    file: str
    start: int
    stop: int
    first: bool  # whether a line begins at ``start`` for certain


def complete_bytes(files: fs.FileSystem, path: str, size: int) -> int:
    """The position after the last line feed within the first ``size`` bytes."""
    with files.open_input_file(path) as source:
        stop = size
        while stop > 0:
            start = max(0, stop - TAIL_BYTES)
            found = source.read_at(stop - start, start).rfind(b"\n")
            if found >= 0:
                return start + found + 1
            stop = start
    return 0


def read_lines(files: fs.FileSystem, part: LineRange) -> Iterator[tuple[str, int, str]]:
    """``(file, position, line)`` for the lines of a range; only a line feed ends a line."""
    with files.open_input_file(part.file) as source:
        at = part.start if part.first else part.start - 1
        source.seek(at)
        rest, skip = b"", not part.first  # the line that holds the byte before ``start`` belongs to the range before
        while at < part.stop or rest:
            more = source.read(TAIL_BYTES * 16)
            if not more:
                return
            *lines, rest = (rest + more).split(b"\n")
            for line in lines:
                if at >= part.stop:
                    return
                if not skip:
                    yield part.file, at, line.decode("utf-8", "replace")
                skip = False
                at += len(line) + 1


class GrowingLinesReader(DataSourceStreamReader):
    """Positions are kept per file name; files may appear at any time, but must only grow."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def _files(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder) if ":/" in self.folder else (fs.LocalFileSystem(), self.folder)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, folder = self._files()
        found = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return {info.path: complete_bytes(files, info.path, info.size) for info in found if info.type == fs.FileType.File}

    def partitions(self, start: dict, end: dict) -> list[LineRange]:
        parts = []
        for file, stop in sorted(end.items()):
            begin = start.get(file, 0)
            parts += [LineRange(file, at, min(at + SPLIT_BYTES, stop), at == begin) for at in range(begin, stop, SPLIT_BYTES)]
        return parts

    def read(self, partition: LineRange) -> Iterator[tuple[str, int, str]]:
        return read_lines(self._files()[0], partition)


class GrowingLines(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "file string, position bigint, line string"

    def streamReader(self, schema) -> GrowingLinesReader:
        return GrowingLinesReader(self.options["path"])


def stream_growing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in ``folder`` as a stream: ``file``, ``position`` (bytes before the line), ``line``."""
    prepare(spark)
    spark.dataSource.register(GrowingLines)
    return spark.readStream.format("growing_lines").load(folder)
