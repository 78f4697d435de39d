"""Find passages of benchmark items in documents, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.sizing import BROADCAST_ROWS
from surveyspark.session import materialize

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A text is told from others with its doc_id by a checksum.
TEXT = ("doc_id", "text_hash")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NO_WORD), "")


def item_windows(items: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Every window of every item with its rarest word and that word's place.

    A document that holds a window holds its rarest word, so this one word is all that the join needs.
    How rare a word is comes from counting the words of the items in all documents.
    """
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    first = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0))))
    windows = words.select("item_id", "words", first.alias("first")).select(
        "item_id", F.slice("words", F.col("first") + 1, F.lit(length)).alias("window")
    )
    windows = materialize(windows.groupBy("window").agg(F.collect_set("item_id").alias("items")))
    sought = materialize(windows.select(F.explode("window").alias("word")).distinct())
    told = docs.select(F.explode(words_of(F.col("text"))).alias("word"))
    if fits(sought):
        counts = told.join(F.broadcast(sought), "word").groupBy("word").count()
    else:  # words are counted where they are read, so few of them move
        counts = told.groupBy("word").count().join(sought, "word")
    counts = materialize(counts)
    placed = windows.select("window", "items", F.posexplode("window").alias("place", "word")).join(counts, "word", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "place", "word")).alias("rarest")
    return placed.groupBy("window").agg(rarest, F.first("items").alias("items")).select(
        F.col("rarest.word").alias("key"), F.col("rarest.place").alias("place"), "window", "items"
    )


def covered(spans: Column) -> Column:
    """Number of words inside any of the spans (start, size)."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["size"]
        new = F.greatest(F.lit(0), end - F.greatest(seen["upto"], span["start"]))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["upto"], end).alias("upto"))

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["n"])


def fits(side: DataFrame) -> bool:
    """Whether a table is small enough to be broadcast."""
    return side.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS


def hits_by_broadcast(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Words and places of windows in each text, where all windows fit into a broadcast."""
    # An empty word after the last one finds a window of no words: its place is the number of words.
    end = texts.sparkSession.range(1).select(
        F.lit("").alias("key"), F.lit(0).alias("place"), F.array().cast("array<string>").alias("window"), F.array().cast(windows.schema["items"].dataType).alias("items")
    )
    told = texts.select(*TEXT, "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("at", "key"))
    start, hit = F.col("at") - F.col("place"), F.col("key") != ""
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
    found = told.join(F.broadcast(windows.union(end)), "key").where(~hit | (start >= 0) & same)
    found = found.select(*TEXT, "at", "key", start.cast("int").alias("start"), F.size("window").alias("size"), "items")
    return found.groupBy(*TEXT).agg(
        F.max(F.when(~hit, F.col("at"))).cast("long").alias("n_words"),
        F.collect_set(F.when(hit, F.struct("start", "size"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set(F.when(hit, F.col("items"))))).alias("items"),
    )


def hits_by_shuffle(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """The same for any number of windows: rare words meet by a shuffle, and texts are read once more to compare.

    Only ids and places of words travel to the windows, and only places where one may stand come back.
    """
    told = texts.select(*TEXT, F.posexplode("words").alias("at", "key"))
    start = (F.col("at") - F.col("place")).cast("int").alias("start")
    places = told.join(windows, "key").where(F.col("at") >= F.col("place")).select(*TEXT, F.struct(start, "window", "items").alias("place"))
    places = places.groupBy(*[F.col(name).alias(f"of_{name}") for name in TEXT]).agg(F.collect_set("place").alias("places"))
    own = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in TEXT]
    met = texts.join(places, own[0] & own[1], "left").select(*TEXT, "words", F.coalesce("places", F.array()).alias("places"))
    true = F.filter("places", lambda p: F.slice("words", p["start"] + 1, F.size(p["window"])) == p["window"])
    return met.select(*TEXT, F.size("words").cast("long").alias("n_words"), true.alias("true")).select(
        *TEXT, "n_words", F.transform("true", lambda p: F.struct(p["start"].alias("start"), F.size(p["window"]).alias("size"))).alias("spans"),
        F.array_distinct(F.flatten("true.items")).alias("items"),
    ).distinct()


def benchmark_overlap(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Words of every document that stand inside a passage of a benchmark item.

    A passage is a window of `length` consecutive words of an item, or all words of a shorter item. Each
    word of a document is looked up among the rarest words of the windows; where one is found, the
    window must fit between the text's first and last word, and all its words are compared. The windows are
    broadcast if they are few and shuffled otherwise; how often the documents are read doesn't depend on them.

    Returns doc_id, text_hash, n_words, n_hit, items (ids of the items found, sorted as strings) and spans
    (start, size). Null and empty texts have no words; null and empty items have no windows. A null item_id
    marks words but isn't listed. Rows that repeat doc_id and text count once; different texts that share a
    doc_id give a row each.
    """
    windows = materialize(item_windows(items, docs, length))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    found = (hits_by_broadcast if fits(windows) else hits_by_shuffle)(texts, windows)
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(*TEXT, "n_words", covered(F.col("spans")).cast("long").alias("n_hit"), names.alias("items"), "spans")
