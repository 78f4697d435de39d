"""Mix sources of documents to target weights along a training curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.sizing import small
from surveyspark.llm.texts import WORD_PATTERN
from surveyspark.session import materialize

#: Weight of a source at the start and at the end of training; means of 3, 1 and 2.
SCHEDULE = ((4.0, 2.0), (0.5, 1.5), (1.5, 2.5))
SLICE_DOCS = 10_000


def source_targets(sizes: DataFrame, schedule: Sequence[tuple[float, float]], share: float, repeats: float) -> DataFrame:
    """Words to take from each source.

    Sources in order of their names, null last, take the weights of the schedule in turn. They share
    `share` times all words by weight, but none gives more than `repeats` times its own size; what is
    over goes to the others by weight.
    """
    means = F.array(*[F.lit((a + b) / 2) for a, b in schedule])
    begins, ends = (F.array(*[F.lit(float(pair[k])) for pair in schedule]) for k in (0, 1))
    everywhere = Window.partitionBy()
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
        .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    )
    turn = (F.col("rank") - 1) % len(schedule) + 1
    ranked = (
        ranked.withColumns({"weight": F.element_at(means, turn), "begin": F.element_at(begins, turn), "end": F.element_at(ends, turn)})
        .withColumn("most", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("fill", F.col("most") / F.col("weight"))
    )
    # Sources fill up in order of most / weight; one is full if the level that the rest reaches is higher.
    earlier = Window.orderBy("fill", "rank").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everywhere) * F.lit(float(share))
    left = total - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = ranked.withColumns({"total": total, "full": F.col("fill") <= left / open_weight})
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everywhere)
    weights = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everywhere)
    return levels.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * rest / weights)).select(
        "source", "rank", "source_size", "n_docs", "begin", "end", "target"
    )


def curriculum_mix(
    docs: DataFrame,
    schedule: Sequence[tuple[float, float]] = SCHEDULE,
    share: float = 1.5,
    repeats: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """Give every document its places in training and the number of its words that the mix takes.

    The weight of a source runs in a straight line from the start to the end of training. Its documents
    stand in an order drawn from their ids; the words before a document are the demand that must be met
    before its turn comes, and inverting the integral of the weight gives the time from 0 to 1 at which
    that happens. A source that gives more than its size starts again from its first document, so that
    a document has a place for each pass that reads it.

    Returns doc_id, size, source_size, target, taken (in all passes), position (of the first pass) and
    passes (position and taken of each; both columns are null if nothing is taken), sorted by position.
    `training_order` gives a row for each pass. Null and empty texts have size 0 and give nothing; an empty table gives no rows; the
    result depends on ids and texts only, so reruns agree. Columns of `docs` besides doc_id, text and source
    are not read. Rows that repeat a doc_id are documents of their own.
    """
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        )
    )
    targets = small(materialize(source_targets(sizes, schedule, share, repeats)).withColumnRenamed("source", "of"))
    # A large source is cut into slices by its draw, so that no task has to sort all of it.
    slices = F.ceil(F.col("n_docs") / F.lit(SLICE_DOCS))
    placed = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "slice", F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * slices)
    )
    before = Window.partitionBy("rank").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("rank", "slice")
        .agg(F.sum("size").alias("words"))
        .select("rank", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("slice_start"))
    )
    within = Window.partitionBy("rank", "slice").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("upto", F.sum("size").over(within)).join(starts, ["rank", "slice"])
    offset = F.col("slice_start") + F.col("upto") - F.col("size")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    part = F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long")
    taken = F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), F.col("part") - F.col("offset")))
    begin, end = F.col("begin"), F.col("end")

    def time(done: Column) -> Column:
        """When a pass reaches the document, after so many whole passes."""
        met = F.least(F.lit(1.0), (done * F.col("source_size") + F.col("offset")) / F.col("target"))
        return F.abs(F.when(begin == end, met).otherwise((F.sqrt(begin * begin + (end - begin) * (end + begin) * met) - begin) / (end - begin)))

    def one_pass(done: Column) -> Column:
        return F.struct(time(done).alias("position"), F.least(F.col("size"), F.col("taken") - done * F.col("size")).alias("taken"))

    passes = F.transform(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("taken") / F.col("size")) - 1), one_pass)
    return (
        placed.withColumns({"offset": offset, "rounds": rounds})
        .withColumn("part", part)
        .withColumn("taken", taken.cast("long"))
        .withColumn("passes", F.when(F.col("taken") > 0, passes))
        .select("doc_id", "size", "source_size", "target", "taken", F.col("passes")[0]["position"].alias("position"), "passes")
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )


def training_order(mix: DataFrame) -> DataFrame:
    """The documents of a mix as training reads them: a row for each of their passes, sorted by position.

    Taken and position become those of the pass; other columns stay.
    """
    others = [name for name in mix.columns if name not in ("taken", "position", "passes")]
    return mix.select(*others, F.inline("passes")).orderBy("position", "doc_id")
