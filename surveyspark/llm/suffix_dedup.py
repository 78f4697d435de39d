"""Remove byte strings that repeat earlier ones, by backward extension of suffix intervals."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from surveyspark.llm.repeats import Windows, without_repeats


def extended_intervals(length: int):
    """Compare windows of so many bytes by growing their common prefixes backward.

    All suffixes that start at the end of a window form one interval at first. Each step puts the bytes
    before the suffixes (their Burrows-Wheeler transform) in front: sorting by them, and keeping the
    order otherwise, gives the intervals of all longer strings at once, breadth first. Intervals of one
    suffix can't hold a repeat and are left; at `length` bytes the rest are the equal windows.
    """
    widths = [2] * (length // 2) + [1] * (length % 2)

    def compare(strings: list[bytes], doc: np.ndarray, at: np.ndarray, n: np.ndarray) -> np.ndarray:
        data = np.frombuffer(b"".join(strings), np.uint8)
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        sizes = n.astype(np.int64) + length - 1
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        first = np.repeat(np.cumsum(sizes) - sizes, n) + place
        window, interval, depth = np.arange(len(first)), np.zeros(len(first), np.int64), 0
        for width in widths:
            depth += width
            before = (pairs if width == 2 else data)[first[window] + (length - depth)]
            order = np.argsort(before, kind="stable")
            window, interval, before = window[order], interval[order], before[order]
            new = np.ones(len(window) + 1, bool)
            new[1:-1] = (interval[1:] != interval[:-1]) | (before[1:] != before[:-1])
            shared = ~(new[:-1] & new[1:])
            window, interval = window[shared], np.cumsum(new[:-1])[shared]
        earlier = np.zeros(len(first), bool)
        if len(window):
            order = np.lexsort(((np.repeat(at, n) + place)[window], np.repeat(doc, n)[window], interval))
            window, interval = window[order], interval[order]
            earlier[window[1:][interval[1:] == interval[:-1]]] = True
        return earlier

    return compare


def dedupe_suffixes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte inside a string of `length` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one; overlaps count, and
    strings are judged on the input. Matches stay within one text's UTF-8 bytes.

    Returns doc_id, kept (the remaining bytes; a removed stretch may begin or end within a character),
    n_tokens (bytes of the text), n_removed and n_spans. Null texts are empty; texts shorter than `length` stay
    as they are. Every row gives one: those that share a doc_id come in an order drawn from their
    texts, and those without one after all others.
    """
    return without_repeats(docs, Windows(length, min(32, length), words=False), extended_intervals(length))
