import pytest
from pyarrow import fs

from sensorflow.sources import growing
from sensorflow.streaming import jobs


def lines_of(path):
    content, at, rows = path.read_bytes(), 0, []
    for line in content.split(b"\n")[:-1]:
        rows.append((str(path), at, line.decode()))
        at += len(line) + 1
    return rows


def append(path, data):
    with open(path, "ab") as out:
        out.write(data)


def test_appended_lines_come_once_and_whole(spark, tmp_path):
    """Files grow between runs, and while a run is on; steps end inside lines and characters."""
    folder, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    folder.mkdir()
    a, b = folder / "a b.txt", folder / "b.log"
    text = "one\r\n\n two three \nsame\nsame\n中文 é\n".encode()
    append(a, text[:-4])
    jobs.follow_files(spark, str(folder), out, ckpt)
    append(a, text[-4:] + b"open")
    append(b, b"x\n")
    query = jobs.follow_files(spark, str(folder), out, ckpt, available_now=False)
    try:
        query.processAllAvailable()
        append(b, text)
        query.processAllAvailable()
    finally:
        query.stop()
    append(a, b" line\n")
    jobs.follow_files(spark, str(folder), out, ckpt)
    jobs.follow_files(spark, str(folder), out, ckpt)
    found = sorted(tuple(row) for row in jobs.read_batches(spark, out).select("file", "position", "line").collect())
    assert found == sorted(lines_of(a) + lines_of(b))


@pytest.mark.parametrize("split", [1, 2, 3, 7, 1000])
def test_ranges_share_out_every_line(tmp_path, monkeypatch, split):
    monkeypatch.setattr(growing, "SPLIT_BYTES", split)
    monkeypatch.setattr(growing, "TAIL_BYTES", 2)
    path = tmp_path / "file"
    path.write_bytes(b"\n\nab\nlonger line\n\nc\nunfinished")
    size = growing.complete_bytes(fs.LocalFileSystem(), str(path), path.stat().st_size)
    parts = growing.GrowingLinesReader(str(tmp_path)).partitions({}, {str(path): size})
    found = [row for part in parts for row in growing.read_lines(fs.LocalFileSystem(), part)]
    assert found == lines_of(path)
