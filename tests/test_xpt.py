"""SAS transport files written here decode back exactly (numbers, missing codes, zeros, text)."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest

from surveyspark.sources.xpt import XptFormatError, decode_component_files, ibm_to_double, read_xpt


def double_to_ibm(x: float) -> bytes:
    """IEEE double to 8-byte IBM 370 float (written only to build test files)."""
    if x == 0:
        return b"\x00" * 8
    sign = 0x80 if x < 0 else 0
    x = abs(x)
    exp = 0
    while x >= 1:
        x /= 16.0
        exp += 1
    while x < 1 / 16:
        x *= 16.0
        exp -= 1
    mant = int(round(x * 2**56))
    if mant >= 2**56:
        mant //= 16
        exp += 1
    return bytes([sign | (exp + 64)]) + mant.to_bytes(7, "big")


def rec(text: bytes) -> bytes:
    return text.ljust(80, b" ")


def write_xpt(path: str, member: str, variables: list[tuple[str, bool, int]], rows: list[list]) -> None:
    """Write a one-member transport file; each variable is (name, numeric, length)."""
    out = [
        rec(b"HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!000000000000000000000000000000"),
        rec(b"SAS     SAS     SASLIB  9.4     X64_10PR                        01JAN25:00:00:00"),
        rec(b"01JAN25:00:00:00"),
        rec(b"HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!000000000000000001600000000140"),
        rec(b"HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!000000000000000000000000000000"),
        rec(b"SAS     " + member.encode().ljust(8) + b"SASDATA 9.4     X64_10PR                        01JAN25:00:00:00"),
        rec(b"01JAN25:00:00:00"),
        rec(b"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!000000" + str(len(variables)).zfill(4).encode() + b"00000000000000000000"),
    ]
    desc = b""
    pos = 0
    for i, (name, numeric, length) in enumerate(variables):
        d = struct.pack(">hhhh", 1 if numeric else 2, 0, length, i + 1) + name.encode().ljust(8)
        d += b" " * 40 + b" " * 8 + struct.pack(">hhh", 0, 0, 0) + b"\x00\x00" + b" " * 8 + struct.pack(">hh", 0, 0)
        d += struct.pack(">i", pos) + b"\x00" * 52
        assert len(d) == 140
        desc += d
        pos += length
    desc += b" " * (-len(desc) % 80)
    body = b""
    for row in rows:
        for (name, numeric, length), v in zip(variables, row):
            if numeric:
                if isinstance(v, str):  # a missing-value code such as "." or "A"
                    body += v.encode() + b"\x00" * (length - 1)
                else:
                    body += double_to_ibm(v)[:length]
            else:
                body += v.encode("latin-1").ljust(length)[:length]
    body += b" " * (-len(body) % 80)
    with open(path, "wb") as f:
        f.write(b"".join(out) + desc + rec(b"HEADER RECORD*******OBS     HEADER RECORD!!!!!!!000000000000000000000000000000") + body)


def test_ibm_conversion_known_values():
    raw = np.frombuffer(bytes.fromhex("4110000000000000" "C276A00000000000" "0000000000000000" "4080000000000000"), np.uint8).reshape(4, 8)
    assert list(ibm_to_double(raw)) == [1.0, -118.625, 0.0, 0.5]


def test_round_trip(spark, scratch):
    variables = [("SEQN", True, 8), ("MCQ160C", True, 8), ("BMXWT", True, 5), ("NOTE", False, 6)]
    rows = [
        [100001.0, 1.0, 85.75, "café"],
        [100002.0, ".", 0.0, ""],
        [100003.0, "A", -12.5, "abc"],
        [100004.0, 2.0, 1e-5, "zz"],
    ]
    path = os.path.join(scratch, "mcq_x.xpt")
    write_xpt(path, "MCQ_X", variables, rows)
    got = {(r["record"], r["variable"]): r for r in read_xpt(spark, path).collect()}
    assert len(got) == 16
    for i, row in enumerate(rows, start=1):
        for (name, numeric, length), v in zip(variables, row):
            r = got[(i, name)]
            assert r["member"] == "MCQ_X"
            if not numeric:
                assert r["text"] == v and r["value"] is None
            elif isinstance(v, str):
                assert r["value"] is None
            elif length == 8:
                assert r["value"] == v
            else:
                assert r["value"] == pytest.approx(v, rel=1e-8)
    assert got[(2, "BMXWT")]["value"] == 0.0  # a stored zero stays exactly zero
    only = read_xpt(spark, path, variables=["mcq160c"]).select("variable").distinct().collect()
    assert [r[0] for r in only] == ["MCQ160C"]


def test_corrupt_file_fails_unless_skipped(spark, scratch):
    # Deliberately corrupted bytes, made up for the test.
    bad = os.path.join(scratch, "bad.xpt")
    with open(bad, "wb") as f:
        f.write(b"not a transport file" * 10)
    with pytest.raises(Exception):
        read_xpt(spark, bad).collect()
    assert read_xpt(spark, bad, skip_corrupt=True).count() == 0
    assert issubclass(XptFormatError, ValueError)


def test_component_files_attach_ids_and_skip_error_pages(spark, scratch):
    # Made-up files for the test: a whole one, one that breaks off in its second observation, an error page.
    cols = [("SEQN", True, 8), ("BMXWT", True, 8), ("BMXHT", True, 8)]
    path = os.path.join(scratch, "bmx.xpt")
    write_xpt(path, "BMX", cols, [[1.0, 70.5, 170.0], [2.0, ".", 0.0]])
    with open(path, "rb") as f:
        whole = f.read()
    start = whole.index(b"OBS     HEADER RECORD") - 20 + 80
    rows = [(1, "c1", "BMX.XPT", whole), (2, "c2", "BMX_B.XPT", whole[: start + 24 + 10]), (3, "c2", "MCQ_B.XPT", b"<html>Not found</html>")]
    files = spark.createDataFrame(rows, "file_id bigint, cycle string, file_name string, content binary")
    got = sorted((r["file_id"], r["cycle"], r["SEQN"], r["variable"], r["value"]) for r in decode_component_files(files).collect())
    assert got == [
        (1, "c1", 1, "BMXHT", 170.0),
        (1, "c1", 1, "BMXWT", 70.5),
        (1, "c1", 2, "BMXHT", 0.0),
        (1, "c1", 2, "BMXWT", None),
        (2, "c2", 1, "BMXHT", 170.0),
        (2, "c2", 1, "BMXWT", 70.5),
    ]


def test_a_file_is_decoded_in_ranges_by_several_tasks(spark, scratch):
    path = os.path.join(scratch, "big.xpt")
    write_xpt(path, "BIG", [("SEQN", True, 8), ("A", True, 5), ("NOTE", False, 3)], [[float(i), i / 4, f"n{i % 7}"] for i in range(1, 501)])
    with open(path, "rb") as f:
        files = spark.createDataFrame([(1, "c", "BIG.XPT", f.read())], "file_id bigint, cycle string, file_name string, content binary")
    whole, ranges = decode_component_files(files), decode_component_files(files, piece_bytes=400)
    assert sorted(map(str, whole.collect())) == sorted(map(str, ranges.collect())) and whole.count() == 1000
    assert ranges.where("variable = 'A' AND value = SEQN / 4").count() == 500
    assert read_xpt(spark, path).where("variable = 'SEQN' AND value = record").count() == 500
