"""Remove word passages that repeat earlier ones, by sorting the windows of super-k-mers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from surveyspark.llm.repeats import Windows, without_repeats
from surveyspark.llm.texts import span_hashes


def sorted_windows(length: int):
    """Compare windows of so many words by sorting them."""

    def compare(strings: list[bytes], doc: np.ndarray, at: np.ndarray, n: np.ndarray) -> np.ndarray:
        data = np.frombuffer(b"".join(strings), np.uint8)
        ends = np.flatnonzero(data == 32) + 1  # each word is followed by one blank
        words = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.concatenate(([0], ends)).astype(np.int32)), pa.py_buffer(data)])
        codes = words.dictionary_encode().indices.to_numpy()
        sizes = n.astype(np.int64) + length - 1
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        first = np.repeat(np.cumsum(sizes) - sizes, n) + place
        doc, start = np.repeat(doc, n), np.repeat(at, n) + place
        hashes = span_hashes(codes, first, first + length)
        order = np.lexsort((start, doc, hashes))
        same = hashes[order][1:] == hashes[order][:-1]
        a, b = first[order][:-1][same], first[order][1:][same]
        if any(np.any(codes[a + k] != codes[b + k]) for k in range(length)):  # different windows with one hash: sort by the words themselves
            rows = codes[first[:, None] + np.arange(length)]
            order = np.lexsort((start, doc, *rows.T))
            same = np.all(rows[order][1:] == rows[order][:-1], axis=1)
        earlier = np.zeros(len(first), bool)
        earlier[order[1:][same]] = True
        return earlier

    return compare


def dedupe_substrings(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word inside a window of `length` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one; windows are judged on
    the input. Words are taken as they are. Consecutive windows with the same minimiser travel as one
    string to the place where sorting finds equal windows.

    Returns doc_id, kept (the kept words joined by one blank, as bytes), n_tokens, n_removed and n_spans. Null
    and empty texts and those shorter than a window keep all they have. Every row gives one: those
    that share a doc_id come in an order drawn from their texts, and those without one after all others.
    """
    return without_repeats(docs, Windows(length, min(5, length), words=True), sorted_windows(length))
