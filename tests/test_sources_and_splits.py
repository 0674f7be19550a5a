"""CSV and image sources, split stacking and report ordering."""

import os
import struct
import tempfile
import zlib
from datetime import datetime

import numpy as np
import pytest
from tessera.sources.csv import read_csv


def test_csv_missing_markers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "homes.csv"), "w") as f:
        f.write("id,area,zone\n1,NA,RL\n2,,RM\n3,NaN,NA\n4,5.5,RL\n")
    df = read_csv(spark, folder, "id long, area double, zone string")
    rows = {r.id: r for r in df.collect()}
    assert rows[1].area is None and rows[2].area is None and rows[3].area is None
    assert rows[3].zone is None and rows[4].area == 5.5


def test_csv_text_and_times(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "notes.csv"), "w", newline="") as f:
        f.write('id,note,at\n'
                '1,"says ""hello, you""",2025-01-02 03:04:05.123456\n'
                '2,"two\nlines\r\nand three",2025-01-02T03:04:05\n'
                '3,"NA",NA\n4,"","2025-01-02"\n5, na ,\n6,None,\n7,"back\\slash",\n8,"""",\n')
    rows = {r.id: r for r in read_csv(spark, folder, "id long, note string, at timestamp_ntz").collect()}
    assert [rows[i].note for i in range(1, 9)] == [
        'says "hello, you"', "two\nlines\r\nand three", None, None, " na ", "None", "back\\slash", '"']
    assert rows[1].at == datetime(2025, 1, 2, 3, 4, 5, 123456) and rows[2].at == datetime(2025, 1, 2, 3, 4, 5)
    assert rows[3].at is None and rows[4].at == datetime(2025, 1, 2)


def test_csv_with_another_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("area,id\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, folder, "id long, area double").collect()


def _png(path, rgb):
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].tobytes() for y in range(h))

    def chunk(kind, data):
        body = kind + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
                + chunk(b"IEND", b""))
