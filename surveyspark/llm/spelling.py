"""Group spelling variants: words one edit apart, found by scanning sorted lists of words."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.session import materialize

PARTS = 3
#: Lines of a list that are scanned at a time (or one larger group), and searches that advance together.
LINES, SEARCHES = 200_000, 20_000
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column, shortest: int = 1) -> Column:
    """All maximal runs of at least so many letters up to `ÿ`, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return F.array_remove(F.split(F.translate(F.array_join(runs, " "), UPPER, LOWER), " "), "")


def shared_lines(words: DataFrame, shortest: int) -> DataFrame:
    """Every word as lines (size, part, shared, rest, n), so that words one edit apart share a line's beginning.

    The shorter of two such words has `size` letters and falls into three parts. The edit lies in one of them,
    so both words agree in all before and after it: `shared`. The letters between, which may differ, are `rest`.
    """
    length = F.length("word")
    cuts = F.explode(F.array(*[F.struct((length - less).alias("size"), F.lit(part).alias("part")) for less in (0, 1) for part in range(PARTS)]))
    lines = words.select("word", "n", length.alias("length"), cuts.alias("cut")).select("word", "n", "length", "cut.*").where(F.col("size") >= shortest)
    start = F.floor(F.col("size") * F.col("part") / PARTS).cast("int")
    after = F.col("size") - F.floor(F.col("size") * (F.col("part") + 1) / PARTS).cast("int")
    text = F.col("word")
    shared = F.concat(F.substring(text, F.lit(1), start), F.substring(text, F.col("length") - after + 1, after))
    return lines.select("size", "part", shared.alias("shared"), F.substring(text, start + 1, F.col("length") - after - start).alias("rest"), "n")


def common_prefixes(codes: np.ndarray, first: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Letters that each line shares with the line before it; -1 where a group begins."""
    common = np.where(new, -1, 0)
    alive, depth = np.flatnonzero(~new), 0
    while len(alive):
        letter = codes[first[alive] + depth]
        alive = alive[(letter == codes[first[alive - 1] + depth]) & (letter > 0)]
        depth += 1
        common[alive] = depth
    return common


def near_lines(rests: list[str], group: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking line, line of its group) that are exactly one edit apart.

    Lines are sorted within their groups. A search holds a range of lines with a common beginning and one row of
    the edit matrix for it, cut to the three cells around the diagonal. A range splits where neighbours share no
    more letters than that, its row is carried on for all lines in it, and it is skipped once every cell exceeds
    one edit.
    """
    codes = np.frombuffer(("\0\0".join(rests) + "\0\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    length = np.fromiter(map(len, rests), np.int64, len(rests))
    first = np.concatenate(([0], np.cumsum(length + 2)))[:-1]
    new = np.concatenate(([True], group[1:] != group[:-1]))
    common = common_prefixes(codes, first, new)
    bounds = np.append(np.flatnonzero(new), len(rests))
    of = np.cumsum(new) - 1
    by_depth = np.argsort(common, kind="stable")
    edges = np.searchsorted(common[by_depth], np.arange(common.max(initial=0) + 2))
    asking = asking[(bounds[of + 1] - bounds[of])[asking] > 1]
    out = []
    for at in range(0, len(asking), SEARCHES):
        query = asking[at : at + SEARCHES]
        low, high = bounds[of[query]], bounds[of[query] + 1]
        behind, level, ahead = (np.full(len(query), k, np.int8) for k in (2, 0, 1))
        depth = 0
        while len(query):
            splits = by_depth[edges[depth] : edges[depth + 1]] if depth + 1 < len(edges) else by_depth[:0]
            a, b = np.searchsorted(splits, low, side="right"), np.searchsorted(splits, high)
            size = b - a + 1
            parent = np.repeat(np.arange(len(query)), size)
            place = np.arange(len(parent)) - np.repeat(np.cumsum(size) - size, size)
            begin, end = low[parent], high[parent]
            inner = place > 0
            begin[inner] = splits[(a[parent] + place - 1)[inner]]
            outer = place < size[parent] - 1
            end[outer] = splits[(a[parent] + place)[outer]]
            query, behind, level, ahead = query[parent], behind[parent], level[parent], ahead[parent]
            letter = codes[first[begin] + depth]
            whole = letter == 0  # the first line of the range ends here
            if whole.any():
                gap = length[query] - depth
                edits = np.where(gap == 0, level, np.where(gap == -1, behind, np.where(gap == 1, ahead, 2)))
                hit = whole & (edits == 1)
                out.append((query[hit], begin[hit]))
            own = first[query] + np.minimum(depth, length[query])
            back = np.where((codes[np.maximum(own - 1, 0)] == letter) & (depth > 0), behind, behind + 1)
            back = np.minimum(back, level + 1)
            same = np.minimum(np.where(codes[own] == letter, level, level + 1), np.minimum(ahead, back) + 1)
            front = np.minimum(np.where(codes[own + 1] == letter, ahead, ahead + 1), same + 1)
            go = ~whole & (np.minimum(np.minimum(back, same), front) <= 1)
            query, low, high = query[go], begin[go], end[go]
            behind, level, ahead = (np.minimum(x[go], 2).astype(np.int8) for x in (back, same, front))
            depth += 1
    pairs = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2
    return pairs[0], pairs[1]


def nearest_of(table: pa.Table) -> pa.Table:
    """For each word of whole sorted groups: how many others are near, and the most frequent of them."""
    size, part, n = (table[name].to_numpy() for name in ("size", "part", "n"))
    shared, rests = table["shared"].to_pylist(), table["rest"].to_pylist()
    code = table["shared"].combine_chunks().dictionary_encode().indices.to_numpy()
    group = np.cumsum(np.concatenate(([0], (code[1:] != code[:-1]) | (size[1:] != size[:-1]) | (part[1:] != part[:-1]))))
    before = size * part // PARTS
    inner = size * (part + 1) // PARTS - before
    length = np.fromiter(map(len, rests), np.int64, len(rests))
    a, b = near_lines(rests, group, np.flatnonzero(length == inner))
    longer = length[b] > length[a]
    # A letter inserted at the very start of this part can stand at the end of the part before, which has this pair too.
    twice = np.fromiter((p > 0 and rests[j][1:] == rests[i] for i, j, p in zip(a[longer].tolist(), b[longer].tolist(), part[a[longer]].tolist(), strict=True)), bool, int(longer.sum()))
    kept = np.ones(len(a), bool)
    kept[np.flatnonzero(longer)[twice]] = False
    a, b, longer = a[kept], b[kept], longer[kept]
    a, b = np.concatenate((a, b[longer])), np.concatenate((b, a[longer]))
    lines, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    words = pa.array([shared[i][: before[i]] + rests[i] + shared[i][before[i] :] for i in lines.tolist()], pa.string())
    rank = pc.rank(words, tiebreaker="dense").to_numpy().astype(np.int64) if len(words) else np.zeros(0, np.int64)
    own, other = place[: len(a)], place[len(a) :]
    order = np.lexsort((rank[other], -n[lines[other]], own))
    own, other = own[order], other[order]
    start = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1]))) if len(own) else np.zeros(0, np.int64)
    return pa.table({
        "word": words.take(pa.array(own[start])), "n_near": np.diff(np.append(start, len(own))),
        "near": words.take(pa.array(other[start])), "near_n": n[lines[other[start]]],
    })


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """word, n_near, and near with near_n (its most frequent near word) for words of at least so many letters.

    A word can come several times, each time with other near words.
    """
    key = ["size", "part", "shared"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(len(b) for b in held) < LINES:
                continue
            rows = pa.Table.from_batches(held)
            last = pa.array(np.ones(len(rows), bool))
            for name in key:  # the last group may go on in the next batch
                last = pc.and_(last, pc.equal(rows[name], rows[name][-1]))
            cut = len(rows) - int(pc.sum(last).as_py())
            yield from nearest_of(rows.slice(0, cut)).to_batches()
            held = rows.slice(cut).combine_chunks().to_batches()
        if held:
            yield from nearest_of(pa.Table.from_batches(held)).to_batches()

    lines = shared_lines(words, shortest).repartition(*key).sortWithinPartitions(*key, "rest")
    return lines.mapInArrow(search, "word string, n_near long, near string, near_n long")


def followed(forms: DataFrame, hops: int) -> DataFrame:
    """word and root: where each word ends up after following forms, at most so many times."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(max(1, hops)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, times: float = 10) -> DataFrame:
    """Lead rare spellings back to the frequent word one edit away.

    `words` has a column `word` with a row for each occurrence. Words of fewer than `shortest` letters or `least`
    occurrences are left out, and so are nulls. Two words are near if one inserted, deleted or replaced letter
    (code point) turns one into the other. A word's form is its most frequent near word (of equally frequent ones
    the first by code points) if that is at least `times` as frequent; its root is the last form of the chain.

    Returns word, n, n_near, form, form_n and root. Words without a form are their own root.
    """
    if times <= 1:
        raise ValueError("times must be above 1, or forms could go round in circles")
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counted = materialize(counted)
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("near", "string"), ("near_n", "long"))]
    rows = counted.select("word", "n", F.lit(0).cast("long").alias("n_near"), *none)
    near = near_words(counted, shortest).select("word", F.lit(None).cast("long").alias("n"), "n_near", "near", "near_n")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near"))).alias("best")
    found = rows.union(near).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    form = -F.col("best.less") >= F.col("n") * times
    found = materialize(found.select("word", "n", "n_near", F.when(form, F.col("best.near")).alias("form"), F.when(form, -F.col("best.less")).alias("form_n")))
    most = found.agg(F.max("form_n")).first()[0]
    if most is None:
        return found.withColumn("root", F.col("word"))
    # Each form is `times` as frequent as the word before it, which bounds the chain.
    roots = followed(found.where("form IS NOT NULL"), 1 + math.floor(math.log(most, times)))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
