"""Find windows of consecutive tokens that also start earlier in a corpus.

A token is a byte or a word. A window's minimiser is the smallest hash of its short token groups, so equal
windows have equal minimisers. Neighbouring windows with one minimiser form a run. Runs whose minimiser
occurs once in the corpus are dropped; the others travel as packed strings to the place where all runs
of their minimiser meet and their windows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.identity import has_own_ids, number_rows
from surveyspark.llm.texts import blocks, mix, span_hashes, utf8, word_bounds
from surveyspark.session import materialize

#: A minimiser is frequent from so many runs on, or from a millionth of all repeated runs if that is more.
FREQUENT = 10_000
SHARE = 1_000_000
CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Windows:
    """Windows of `length` tokens with minimisers over groups of `group` tokens."""

    length: int
    group: int
    words: bool

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Values and starts of the tokens (with the end of the data last), and each text's first token."""
        if not self.words:
            return data, np.arange(len(data) + 1), offsets
        starts, ends = word_bounds(data, offsets)
        return span_hashes(data, starts, ends), np.append(starts, len(data)), np.searchsorted(starts, offsets)

    def runs(self, values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, first window (counted from the first token of the block), number of windows and minimiser of all runs.

        Last comes whether the minimiser stands in the run more than once, so that its own windows may be equal.
        """
        n, width = len(values) - self.length + 1, self.length - self.group + 1
        if n <= 0:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, bool))
        at = np.arange(len(values) - self.group + 1)
        groups = least = span_hashes(values, at, at + self.group)
        step = 1
        while 2 * step <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        least = np.minimum(least[:n], least[width - step : width - step + n])
        sizes = np.diff(firsts)
        whole = np.repeat(firsts[1:], sizes)[:n] >= np.arange(self.length, self.length + n)
        new = np.ones(n, bool)
        new[1:] = least[1:] != least[:-1]
        new[firsts[:-1][firsts[:-1] < n]] = True
        start = np.flatnonzero(new & whole)
        count = np.diff(np.append(np.concatenate(([0], np.cumsum(whole)))[start], whole.sum()))
        # The minimiser leaves with the first group of a window, yet the next window still has it.
        again = np.flatnonzero((groups[: n - 1] == least[:-1]) & ~new[1:] & whole[1:])
        loops = np.searchsorted(again, start + count) > np.searchsorted(again, start)
        return np.searchsorted(firsts, start, side="right") - 1, start, count, least[start], loops


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def repeated_runs(texts: DataFrame, windows: Windows) -> tuple[DataFrame, np.ndarray]:
    """For each document the first windows of its runs with a minimiser that occurs again; frequent minimisers.

    Runs that share a minimiser within a batch are known to repeat. One of them carries their number to
    the others' meeting place, the rest go elsewhere, so no task gets all runs of a frequent minimiser.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            ids, parts = batch["doc_id"].to_numpy(zero_copy_only=False), []
            for a, b in blocks(offsets):
                values, _, firsts = windows.tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                row, start, _, least, loops = windows.runs(values, firsts)
                parts.append((ids[a + row], start - firsts[row], least, loops))
            if not parts:
                continue
            doc, at, least, loops = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(least)
            new = np.ones(len(least), bool)
            new[1:] = least[order][1:] != least[order][:-1]
            first, n = order[new], np.full(len(least), 2)
            n[first] = np.add.reduceat(1 + loops[order], np.flatnonzero(new)) if len(least) else 0
            # Rows stay in the order of the documents, which compresses best.
            route = mix(least ^ mix(doc.astype(np.uint64) * np.uint64(0x9E3779B1) + at.astype(np.uint64)))
            route[first] = least[first]
            yield pa.RecordBatch.from_pydict({"route": _signed(route), "n": n.astype(np.int32), "doc_id": doc.astype(np.int64), "at": at.astype(np.int32)})

    runs = texts.mapInArrow(run, "route long, n int, doc_id long, at int")
    total = F.sum("n").over(Window.partitionBy("route"))
    again = runs.withColumn("total", total).where("total > 1")
    frequent = F.when(F.col("total") >= FREQUENT, F.struct("route", "total"))
    marks = materialize(again.groupBy("doc_id").agg(F.collect_list("at").alias("at"), F.collect_set(frequent).alias("frequent")))
    marked = marks.agg(F.sum(F.size("at"))).first()[0] or 0
    least = max(FREQUENT, marked // SHARE)  # so about SHARE minimisers are frequent at most
    known = marks.select(F.explode("frequent").alias("f")).where(F.col("f.total") >= least).select("f.route").distinct()
    return marks.select("doc_id", "at"), np.array([row["route"] for row in known.collect()], np.int64).view(np.uint64)


def packed_runs(texts: DataFrame, windows: Windows, frequent: np.ndarray) -> DataFrame:
    """Packed strings of the marked runs, each on its way to the place of its minimiser.

    `texts` has doc_id, text and at. Of equal strings in a batch only the first travels; the others are
    repeats already and have no string. A run with a frequent minimiser is cut into its single windows,
    each of which goes by its own hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = np.flatnonzero(batch["at"].is_valid().to_numpy(zero_copy_only=False))
            batch = batch.take(pa.array(marked))
            data, offsets = utf8(batch["text"])
            if windows.words:
                packed = [b" ".join(data[a:b].tobytes().split()) + b" " for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in packed], dtype=np.int64)))
                data = np.frombuffer(b"".join(packed), np.uint8)
            ids, marks = batch["doc_id"].to_numpy(), batch["at"]
            first: dict[bytes, tuple[int, int, int, int, bool]] = {}
            known: list[tuple[int, int, int]] = []

            def meet(string: bytes, doc: int, at: int, count: int, route: int, loops: bool) -> None:
                other = first.get(string)
                if other is None:
                    first[string] = (doc, at, count, route, loops)
                elif (doc, at) < other[:2]:
                    first[string] = (doc, at, count, route, loops)
                    known.append(other[:3])
                else:
                    known.append((doc, at, count))

            for a, b in blocks(offsets):
                raw = data[offsets[a] : offsets[b]]
                values, starts, firsts = windows.tokens(raw, offsets[a : b + 1] - offsets[a])
                row, start, count, least, loops = windows.runs(values, firsts)
                wanted = marks.slice(a, b - a)
                of = np.repeat(np.arange(b - a), wanted.value_lengths().to_numpy(zero_copy_only=False))
                wanted = np.sort(firsts[of] + wanted.flatten().to_numpy())
                kept = np.isin(start, wanted)
                row, start, count, least, loops = row[kept], start[kept], count[kept], least[kept], loops[kept]
                often = np.isin(least, frequent)
                whole, at = raw.tobytes(), start - firsts[row]
                ends = starts[start + count + windows.length - 1]
                columns = (ids[a + row], at, count, start, ends, _signed(least), loops, often)
                for doc, p, c, t, e, key, loop, many in zip(*(column.tolist() for column in columns), strict=True):
                    if not many:
                        meet(whole[starts[t] : e], doc, p, c, key, loop)
                        continue
                    for k in range(c):
                        string = whole[starts[t + k] : starts[t + k + windows.length]]
                        meet(string, doc, p + k, 1, xxhash.xxh3_64_intdigest(string) - (1 << 63), False)
            rows = [(route, doc, at, count, loops, string) for string, (doc, at, count, route, loops) in first.items()]
            rows += [(doc * 0x9E3779B1 + at & 0x7FFFFFFFFFFFFFFF, doc, at, count, False, None) for doc, at, count in known]
            columns = list(zip(*rows, strict=True)) or [()] * len(PACKED)
            yield pa.RecordBatch.from_pydict({name: pa.array(column, kind) for (name, kind), column in zip(PACKED, columns, strict=True)})

    return texts.mapInArrow(run, "route long, doc_id long, at int, n int, loops boolean, string binary")


PACKED = (("route", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()), ("n", pa.int32()), ("loops", pa.bool_()), ("string", pa.binary()))
#: Takes packed strings with doc_id and first window of each; tells for all their windows, in order, which also start earlier.
Compare = Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def repeats_in(rows: pa.Table, compare: Compare) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_id, first window and number of windows of all stretches that also start earlier.

    The rows hold all strings of their minimisers.
    """
    route, doc, at, n = (rows[name].to_numpy() for name in ("route", "doc_id", "at", "n"))
    strings = rows["string"].to_pylist()
    order = np.lexsort((at, doc))
    first: dict[bytes, int] = {}
    again = np.ones(len(doc), bool)
    for i in order.tolist():
        if strings[i] is not None and strings[i] not in first:
            first[strings[i]] = i
            again[i] = False
    own = np.array(sorted(first.values()), np.int64)
    _, group, size = np.unique(route[own], return_inverse=True, return_counts=True)
    own = own[(size[group] > 1) | rows["loops"].to_numpy()[own]]
    out = [(doc[again], at[again], n[again])]
    if len(own):
        earlier = compare([strings[i] for i in own.tolist()], doc[own], at[own], n[own])
        string = np.repeat(np.arange(len(own)), n[own])
        place = np.arange(len(string)) - np.repeat(np.cumsum(n[own]) - n[own], n[own])
        begins = earlier & ~(np.concatenate(([False], earlier[:-1])) & (place > 0))
        starts = np.flatnonzero(begins)
        sums = np.concatenate(([0], np.cumsum(earlier)))
        out.append((doc[own][string[starts]], at[own][string[starts]] + place[starts], np.diff(np.append(sums[starts], sums[-1]))))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def repeated_windows(packed: DataFrame, compare: Compare) -> DataFrame:
    """Stretches of windows (doc_id, at, n) that also start earlier in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(held: pa.Table) -> pa.RecordBatch:
            doc, at, n = repeats_in(held, compare)
            return pa.RecordBatch.from_pydict({"doc_id": doc, "at": at.astype(np.int32), "n": n.astype(np.int32)})

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) < CHUNK_BYTES:
                continue
            rows = pa.Table.from_batches(held)
            route = rows["route"].to_numpy()
            cut = int(np.searchsorted(route, route[-1]))  # the last minimiser may go on in the next batch
            if cut:
                yield solved(rows.slice(0, cut))
            held = rows.slice(cut).combine_chunks().to_batches()
        if held:
            yield solved(pa.Table.from_batches(held))

    return packed.repartition("route").sortWithinPartitions("route").mapInArrow(run, "doc_id long, at int, n int")


def without_repeats(docs: DataFrame, windows: Windows, compare: Compare) -> DataFrame:
    """Every text without the tokens of windows that also start earlier.

    Returns doc_id, kept (bytes: the kept bytes, or the kept words joined by one blank), n_tokens, n_removed
    and n_spans, the number of stretches removed. Every row gives one; those that share a doc_id stand in the
    order of `number_rows`, and those without one come last.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    if has_own_ids(texts):
        return cut_repeats(texts, windows, compare)
    rows = number_rows(texts)
    found = cut_repeats(rows.select(F.col("row_id").alias("doc_id"), "doc.text"), windows, compare)
    return rows.select("row_id", "doc.doc_id").join(found.withColumnRenamed("doc_id", "row_id"), "row_id").drop("row_id")


def cut_repeats(texts: DataFrame, windows: Windows, compare: Compare) -> DataFrame:
    """The same for texts that each have a doc_id of their own."""
    marks, frequent = repeated_runs(texts, windows)
    # Left joins leave the side of the texts alike, so that it is shuffled once for both.
    marked = texts.join(marks, "doc_id", "left").select("doc_id", F.when(F.col("at").isNotNull(), F.col("text")).alias("text"), "at")
    repeats = repeated_windows(packed_runs(marked, windows, frequent), compare)
    repeats = repeats.groupBy("doc_id").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            rows = []
            for i, (at, n) in enumerate(zip(batch["at"], batch["n"], strict=True)):
                text = data[offsets[i] : offsets[i + 1]]
                tokens = text.tobytes().split() if windows.words else text
                if not at.is_valid:
                    rows.append((b" ".join(tokens) if windows.words else text.tobytes(), len(tokens), 0, 0))
                    continue
                first = at.values.to_numpy().astype(np.int64)
                depth = np.zeros(len(tokens) + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, first + n.values.to_numpy() + windows.length - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans = int(np.count_nonzero(gone & ~np.concatenate(([False], gone[:-1]))))
                kept = b" ".join([t for t, g in zip(tokens, gone.tolist(), strict=True) if not g]) if windows.words else text[~gone].tobytes()
                rows.append((kept, len(tokens), int(gone.sum()), spans))
            kept, size, removed, spans = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "kept": pa.array(kept, pa.binary()), "n_tokens": pa.array(size, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
            })

    return texts.join(repeats, "doc_id", "left").mapInArrow(keep, "doc_id long, kept binary, n_tokens long, n_removed long, n_spans long")
