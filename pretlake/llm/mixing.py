"""Mixes the documents of several sources so that each makes up its target share.

Every source is one long stream of words, cut into blocks of 512; only its last
block may be shorter. The mix consists of slots that hold one block each. Each
slot draws its output shard, so the numbers of blocks that a shard takes from the
sources are multinomial, while the source totals stay exactly at their targets.
The slots of a source pass through a pseudorandom permutation of its blocks, with
another key each time if it is repeated, and slots and blocks meet by block
number. The last slot is cut where the source reaches its target.

A source's documents are dealt into groups, and positions are counted within a
group first and then over groups, so that no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pretlake.llm.common import documents_of, stored
from pretlake.llm.native_text import named, word_count, words

#: Words of a block.
BLOCK_WORDS = 512
_GROUP_DOCUMENTS = 4_000
_SLOTS_AT_ONCE = 10_000
#: Rounds of the permutation, and how often it is applied to numbers that it sends out of range.
_ROUNDS, _MOST_WALKS = 4, 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """Target words of each source, for ``sizes`` (source, source_size).

    Sources weigh ``weights`` in turn, ordered by code point with null last.
    Together the targets make up all words. None exceeds ``most_repeats`` times
    its source; what is cut off goes to the others by weight. Sources are cut
    off in order of size to weight, so running sums in that order tell the level
    at which the rest fits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    weighed = sizes.select("*", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"))
    limit = F.col("source_size") * most_repeats
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(Window.partitionBy())
    rest = everything - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = weighed.select("*", limit.alias("limit"), (rest / F.sum("weight").over(after)).alias("level"))
    # The level rises with every source cut off and falls from the first that is not.
    final = F.max("level").over(Window.partitionBy())
    return level.select("source", "source_size", F.least(F.col("limit").cast("double"), final * F.col("weight")).alias("target"))


def _placed(documents: DataFrame, *more: str) -> DataFrame:
    """Documents with their size, group and the words before them in the group."""
    groups = 1 + documents.count() // _GROUP_DOCUMENTS
    sized = documents.select(
        "doc_id",
        "source",
        # A null source counts as a source, and joins compare this key.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stream"),
        F.xxhash64("text").alias("content"),
        word_count(F.col("text")).alias("size"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group"),
        *more,
    )
    before = Window.partitionBy("stream", "group").orderBy("doc_id", "content").rowsBetween(Window.unboundedPreceding, -1)
    return sized.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))


def _planned(placed: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """One row for each group of a source: the words before it in the source, and what holds for the source."""
    groups = stored(placed.groupBy("source", "stream", "group").agg(F.sum("size").alias("group_size")))
    targets = source_targets(groups.groupBy("source").agg(F.sum("group_size").alias("source_size")), weights, most_repeats)
    joined = groups.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    return stored(joined.select("source", "stream", "group", "source_size", "target", F.coalesce(F.sum("group_size").over(before), F.lit(0)).alias("first")))


def permuted(number: Column, count: Column, *key: Column) -> Column:
    """Another number below ``count`` for each number below it, in an order that only the key tells.

    A Feistel network: the number's place in a grid of ``count`` cells or a few
    more, whose row and column shift each other by turns. A number sent to one of
    the few cells beyond ``count`` is sent on until it comes back.
    """
    rows = F.ceil(F.sqrt(count.cast("double"))).cast("long")
    columns = F.ceil(count / rows).cast("long")

    def shuffled(value: Column) -> Column:
        own, other = (F.floor(value / columns), rows), (value % columns, columns)
        for turn in range(_ROUNDS):
            own, other = other, (F.pmod(own[0] + F.pmod(F.xxhash64(F.lit(turn), other[0], *key), own[1]), own[1]), own[1])
        return own[0] * columns + other[0]

    walks = F.sequence(F.lit(1), F.lit(_MOST_WALKS))
    return F.aggregate(walks, shuffled(number), lambda value, _: F.when(value < count, value).otherwise(shuffled(value)))


def _slots(plan: DataFrame, shards: int) -> DataFrame:
    """Source, block number, words taken of the block, output shard and place in it of every slot of the mix."""
    words = F.round("target").cast("long")
    whole, rest = F.expr("words div source_size"), F.expr("words % source_size")
    sources = plan.where("source_size > 0").select("stream", "source_size", words.alias("words")).distinct().where("words > 0")
    sources = sources.withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
    sources = sources.withColumn("slots", whole * F.col("blocks") + F.ceil(rest / BLOCK_WORDS))
    chunk = F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {_SLOTS_AT_ONCE}"))).alias("chunk")
    chunks = sources.select("*", chunk).repartition("stream", "chunk")
    first = F.col("chunk") * _SLOTS_AT_ONCE
    numbered = chunks.select("*", F.explode(F.sequence(first, F.least(F.col("slots"), first + _SLOTS_AT_ONCE) - 1)).alias("slot"))
    turn, place = F.expr("slot div blocks"), F.expr("slot % blocks")
    # A short last block ends each pass, so that all slots before a pass is cut off are full.
    full = F.expr(f"source_size div {BLOCK_WORDS}")
    return numbered.select(
        "stream",
        F.when(place < full, permuted(place, full, F.col("stream"), turn)).otherwise(place).alias("block"),
        (F.col("words") - turn * F.col("source_size") - place * BLOCK_WORDS).alias("wanted"),
        F.pmod(F.xxhash64(F.lit("shard"), "stream", "slot"), F.lit(shards)).cast("int").alias("shard"),
        F.xxhash64(F.lit("place"), "stream", "slot").alias("place"),
    )


def _blocks(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """The part of every document that lies in each block, and where in the block it begins."""
    # The plan grows with the corpus, so it is not to be broadcast; both sides are dealt by these keys already.
    own = placed.where("size > 0").join(plan.select("stream", "group", "first").hint("merge"), ["stream", "group"])
    start = F.col("first") + F.col("start")
    end = start + F.col("size")

    def part(all_words: Column, number: Column) -> Column:
        first = F.greatest(start, number * BLOCK_WORDS)
        last = F.least(end, (number + 1) * BLOCK_WORDS)
        taken = F.slice(all_words, (first - start + 1).cast("int"), (last - first).cast("int"))
        return F.struct(number.alias("block"), (first - number * BLOCK_WORDS).alias("at"), F.array_join(taken, " ").alias("text"))

    numbers = F.sequence(F.floor(start / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))
    parts = named(words(F.col("text")), lambda all_words: F.transform(numbers, lambda number: part(all_words, number)))
    return own.select("doc_id", "source", "stream", "group", "start", F.explode(parts).alias("part")).select(
        "doc_id", "source", "stream", "group", "start", "part.*"
    )


def _mixed(documents: DataFrame, plan: DataFrame, shards: int) -> DataFrame:
    # Slots are as many as blocks: never broadcast, whatever size Spark expects.
    mixed = _blocks(_placed(documents, "text"), plan).join(_slots(plan, shards).hint("merge"), ["stream", "block"]).where("at < wanted")
    cut = F.array_join(F.slice(F.split("text", " "), F.lit(1), (F.col("wanted") - F.col("at")).cast("int")), " ")
    return mixed.withColumn("text", F.when(F.col("wanted") < BLOCK_WORDS, cut).otherwise(F.col("text")))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3, shards: int = 64) -> DataFrame:
    """The mix, as texts with their place: order by ``shard``, ``place`` and ``at`` to write it.

    Takes ``doc_id``, ``source`` and ``text``; returns ``shard``, ``place`` (of
    the block in the shard), ``at`` (of the text in the block), ``source``,
    ``doc_id`` and ``text``, its words joined by one space. As many words as
    ``documents`` has are taken, the sources near their targets (see
    :func:`source_targets`) and no document over ``most_repeats`` times. Null
    and empty texts have no words; a null source counts as a source. Repeated
    rows and rows without an id are documents of their own. Reruns give the same
    mix.
    """
    plan = _planned(_placed(documents), weights, most_repeats)
    return _mixed(documents, plan, shards).select("shard", "place", "at", "source", "doc_id", "text")


def taken_words(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3, shards: int = 64) -> DataFrame:
    """Words of each document, and how many words of it the mix takes, repeats counted."""
    placed = _placed(documents)
    plan = _planned(placed, weights, most_repeats)
    taken = _mixed(documents, plan, shards).groupBy("stream", "group", "start").agg(F.sum(word_count(F.col("text"))).alias("taken"))
    sources = plan.select("stream", "source_size", "target").distinct()
    found = placed.join(taken.hint("merge"), ["stream", "group", "start"], "left").join(sources, "stream")
    # Documents without words start where the next one does.
    own = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    return found.select("doc_id", "size", "source_size", "target", own.alias("taken"))


def words_taken_by_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return taken_words(documents_of(spark, folder))
