"""SAS transport (XPORT version 5) files decoded on executors into long rows.

Files are read with Spark's `binaryFile` source, so any file system the
cluster can read works. Ranges of their observations are decoded by different
tasks with NumPy: one row per (record, variable), numbers in `value` and text
in `text`.

Format (public SAS transport specification): 80-byte header records, a
140-byte (136 on VAX/VMS) description per variable, then fixed-length
observations padded with blanks to a multiple of 80 bytes. Numbers are IBM
System/370 floating point, big-endian, 2 to 8 bytes long (shorter ones are
truncated on the right). A number whose first byte is '.', '_' or 'A'-'Z'
and whose other bytes are zero is missing. Text is Latin-1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of a file that one task decodes at a time, and values that one of its batches of observations gives.
PIECE_BYTES, BATCH_CELLS = 4 << 20, 200_000

RECORD = 80
LIBRARY_HEADER = b"HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!"
MEMBER_HEADER = b"HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!"
NAMESTR_HEADER = b"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!"
OBS_HEADER = b"HEADER RECORD*******OBS     HEADER RECORD!!!!!!!"
MISSING_MARKERS = set(b"._ABCDEFGHIJKLMNOPQRSTUVWXYZ")


class XptFormatError(ValueError):
    """The bytes are not a readable SAS transport file."""


def ibm_to_double(raw: np.ndarray) -> np.ndarray:
    """IBM 370 floats (rows of 8 big-endian bytes) to IEEE doubles; zero stays exactly zero."""
    b = raw.astype(np.uint64)
    hi = (b[:, 0] << 24) | (b[:, 1] << 16) | (b[:, 2] << 8) | b[:, 3]
    lo = (b[:, 4] << 24) | (b[:, 5] << 16) | (b[:, 6] << 8) | b[:, 7]
    sign = np.where(hi & 0x80000000, -1.0, 1.0)
    exponent = ((hi >> 24) & 0x7F).astype(np.int64) - 64
    mantissa = ((hi & 0x00FFFFFF).astype(np.float64) * 2.0**32 + lo.astype(np.float64)) / 2.0**56
    return sign * mantissa * np.power(16.0, exponent.astype(np.float64))


def _names(block: bytes, count: int, size: int) -> list[dict]:
    out = []
    for i in range(count):
        d = block[i * size:(i + 1) * size]
        if len(d) < 88:
            raise XptFormatError("truncated variable description")
        out.append(
            {
                "name": d[8:16].decode("latin-1").strip(),
                "numeric": int.from_bytes(d[0:2], "big") == 1,
                "length": int.from_bytes(d[4:6], "big"),
                "position": int.from_bytes(d[84:88], "big"),
            }
        )
    return out


def member_ranges(path: str, content: bytes, piece_bytes: int) -> Iterator[tuple[str, int, list[dict], bytes]]:
    """Member, first record, variables and bytes of every range of whole observations of a file."""
    if not content.startswith(LIBRARY_HEADER):
        raise XptFormatError(f"{path}: not a SAS transport file")
    pos = 3 * RECORD
    while pos < len(content):
        if not content.startswith(MEMBER_HEADER, pos):
            if content[pos:].strip(b" ") == b"":
                break
            raise XptFormatError(f"{path}: member header expected at byte {pos}")
        desc_size = int(content[pos + 74:pos + 78].decode("ascii").strip() or "140")
        member = content[pos + 2 * RECORD + 8:pos + 2 * RECORD + 16].decode("latin-1").strip()
        pos += 4 * RECORD
        if not content.startswith(NAMESTR_HEADER, pos):
            raise XptFormatError(f"{path}: variable header expected at byte {pos}")
        count = int(content[pos + 54:pos + 58].decode("ascii"))
        pos += RECORD
        block_len = -(-count * desc_size // RECORD) * RECORD
        names = _names(content[pos:pos + block_len], count, desc_size)
        pos += block_len
        if not content.startswith(OBS_HEADER, pos):
            raise XptFormatError(f"{path}: observation header expected at byte {pos}")
        pos += RECORD
        nxt = content.find(MEMBER_HEADER, pos)
        end = len(content) if nxt < 0 else nxt
        obs_len = sum(v["length"] for v in names)
        n = (end - pos) // obs_len if obs_len else 0
        # An all-blank observation that starts inside the final 80 bytes is padding.
        while n and (n - 1) * obs_len >= end - pos - RECORD and not content[pos + (n - 1) * obs_len:pos + n * obs_len].strip(b" "):
            n -= 1
        step = max(1, piece_bytes // max(1, obs_len))
        for first in range(0, n, step):
            yield member, first + 1, names, content[pos + first * obs_len:pos + min(n, first + step) * obs_len]
        pos = end


def decode_variable(rows: np.ndarray, variable: dict) -> tuple[np.ndarray, np.ndarray | None]:
    """Numbers (NaN if missing) of one variable in all observations, or no numbers and its texts."""
    cells = rows[:, variable["position"]:variable["position"] + variable["length"]]
    if not variable["numeric"]:
        texts = np.array([bytes(cell).decode("latin-1").rstrip(" ") for cell in cells], object)
        return np.full(len(rows), np.nan), texts
    raw = np.zeros((len(rows), 8), np.uint8)
    raw[:, : variable["length"]] = cells
    values = ibm_to_double(raw)
    values[np.all(raw[:, 1:] == 0, axis=1) & np.isin(raw[:, 0], list(MISSING_MARKERS))] = np.nan
    return values, None


def decode_files(files: DataFrame, variables: Sequence[str] | None = None, key: str | None = None, skip_corrupt: bool = False,
                 piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Decode files, given by name in their last column but one and by content in the last, into long rows.

    Each file is cut into ranges of observations, which are dealt out over tasks, so a large file is decoded by
    several of them, some observations at a time. Returns the columns before the content, then member, record
    (from 1), variable, value (NULL if missing) and text. With a `key`, that variable gives the column `id`
    instead of rows of its own.
    """
    kept = [field for field in files.schema.fields if field.name != "content"]
    given = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in kept)
    wanted = {name.upper() for name in variables} if variables else None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                content = row.pop("content")
                try:
                    for member, first, names, data in member_ranges(str(row[kept[-1].name]), content or b"", piece_bytes):
                        yield pa.RecordBatch.from_pylist([row | {"member": member, "first": first, "variables": names, "data": data}], schema=pieces)
                except (XptFormatError, ValueError):
                    if not skip_corrupt:
                        raise

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (row for batch in batches for row in batch.to_pylist()):
            names, width = piece["variables"], sum(v["length"] for v in piece["variables"])
            rows = np.frombuffer(piece["data"], np.uint8).reshape(-1, width)
            step = max(1, BATCH_CELLS // len(names))
            for at in range(0, len(rows), step):
                some = rows[at:at + step]
                ids = next((decode_variable(some, v)[0] for v in names if v["name"].upper() == key), np.full(len(some), np.nan))
                for v in names:
                    if v["name"].upper() == key or wanted is not None and v["name"].upper() not in wanted:
                        continue
                    values, texts = decode_variable(some, v)
                    same = {name: piece[name] for name in [*(field.name for field in kept), "member"]} | {"variable": v["name"]}
                    columns = {name: pa.repeat(pa.scalar(value, decoded.field(name).type), len(some)) for name, value in same.items()}
                    columns["record"] = pa.array(np.arange(piece["first"] + at, piece["first"] + at + len(some)))
                    columns["id"] = pa.array(np.where(np.isnan(ids), 0, np.round(ids)).astype(np.int64), mask=np.isnan(ids))
                    columns["value"] = pa.array(values, mask=np.isnan(values))
                    columns["text"] = pa.nulls(len(some), pa.string()) if texts is None else pa.array(texts, pa.string())
                    yield pa.RecordBatch.from_pydict({name: columns[name] for name in decoded.names}, schema=decoded)

    ranges = f"{given}, member string, first bigint, variables array<struct<name:string,numeric:boolean,length:int,position:int>>, data binary"
    rows = f"{given}, member string, record bigint, id bigint, variable string, value double, text string"
    pieces, decoded = (to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (ranges, rows))
    key = key.upper() if key else None
    dealt = files.mapInArrow(cut, ranges).repartition(*[field.name for field in kept], "member", "first")
    out = dealt.mapInArrow(decode, rows)
    return out if key else out.drop("id")


def read_xpt(spark: SparkSession, paths: str | Sequence[str], variables: Sequence[str] | None = None,
             skip_corrupt: bool = False) -> DataFrame:
    """Decode SAS transport files into (path, member, record, variable, value, text) rows.

    `variables` limits the decoded variables (names compare upper-cased). A
    corrupt file raises unless `skip_corrupt` is set, in which case it gives
    no rows.
    """
    files = spark.read.format("binaryFile").load(list(paths) if not isinstance(paths, str) else paths).select("path", "content")
    return decode_files(files, variables, skip_corrupt=skip_corrupt)


COMPONENT_FILE_SCHEMA = "file_id bigint, cycle string, file_name string, SEQN bigint, variable string, value double, text string"


def decode_component_files(files: DataFrame, key: str = "SEQN", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Decode a table of fetched transport files into component rows.

    `files` has file_id, cycle, file_name and content (the bytes). Error pages and
    other contents that are no transport file give no rows; a file that breaks
    off gives its whole observations. Output: file_id, cycle, file_name, SEQN,
    variable, value (NULL when missing) and text (for character variables).
    """
    rows = decode_files(files.select("file_id", "cycle", "file_name", "content"), key=key, skip_corrupt=True, piece_bytes=piece_bytes)
    return rows.select("file_id", "cycle", "file_name", F.col("id").alias("SEQN"), "variable", "value", "text")
