"""Count the word pieces of documents under a greedy longest-match vocabulary."""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_KEPT = 500_000


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file, which has a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter(dict):
    """Words and their number of pieces; a word that is new runs through the automaton.

    The automaton is a trie of the vocabulary. A node that cannot go on knows how many pieces its text
    gives up for good (`popped`) and where the rest of it stands in the trie (`fail`), so each byte of a
    word is read once and no piece is ever built.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.step: dict[int, int] = {}
        ends, parent = [False], [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.step:
                    self.step[key] = len(ends)
                    ends.append(False)
                    parent.append((node, byte))
                node = self.step[key]
            ends[node] = node > 0
        self.fail, self.popped = [-1] * len(ends), [0] * len(ends)
        below: dict[int, list[int]] = {}
        for key, node in self.step.items():
            below.setdefault(key >> 8, []).append(node)
        queue = deque(below.get(0, []))
        while queue:
            node = queue.popleft()
            queue.extend(below.get(node, []))
            if ends[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            above, byte = parent[node]
            self.popped[node], at = self.popped[above], self.fail[above]
            while at >= 0 and at << 8 | byte not in self.step:
                self.popped[node], at = self.popped[node] + self.popped[at], self.fail[at]
            self.fail[node] = self.step[at << 8 | byte] if at >= 0 else -1

    def __reduce__(self):
        return _restore, (self.step, self.fail, self.popped)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        count = self[word] = self.count(b" " + word)
        return count

    def count(self, text: bytes) -> int:
        """Pieces of one word; 1 if the vocabulary cannot spell it."""
        step, fail, popped = self.step, self.fail, self.popped
        node = total = 0
        for byte in text:
            while (key := node << 8 | byte) not in step:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = step[key]
        while node > 0:
            total += popped[node]
            node = fail[node]
        return total if node == 0 else 1


def _restore(step: dict[int, int], fail: list[int], popped: list[int]) -> PieceCounter:
    counter = PieceCounter([])
    counter.step, counter.fail, counter.popped = step, fail, popped
    return counter


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every whole text.

    Words lie between blanks, tabs and line ends. Each is spelled, with one blank before it, by the
    longest piece of the vocabulary that fits, then the longest that fits the rest. `vocabulary` is a rank
    file that the Spark driver reads, by default the 50k byte-level one in the folder TOKENIZER_DIR.

    Returns doc_id, n_words and n_tokens; null and empty texts have 0 of both.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(read_pieces(path)))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = counter.value
        for batch in texts:
            words = [(text or "").encode().split() for text in batch]
            yield pd.DataFrame({"n_words": [len(w) for w in words], "n_tokens": [sum(map(pieces.__getitem__, w)) for w in words]})

    return docs.select("doc_id", count("text").alias("c")).select("doc_id", "c.n_words", "c.n_tokens")
