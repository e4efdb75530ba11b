"""Learns a list of rules that reject low-quality documents, from labelled examples.

Sequential covering: a rule starts empty and takes the threshold condition that
best separates bad from good examples, then the next, until no good example is
left. Held-out examples decide how many of its conditions stay and whether the
rule is precise enough. The examples it covers are set aside and the next rule
is grown. The finished list is one ordered Spark conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pretlake.llm.common import documents_of, stored
from pretlake.llm.native_text import SPACES, named, words

SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Labelled documents that rules are learned from at most.
EXAMPLES = 5_000
FEATURES = ["symbol_share", "exclamation_share", "capital_share", "repeated_share", "word_length"]
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50


def _repeated_words(all_words: Column) -> Column:
    """Words in three-word windows that the text holds twice or more.

    Each window becomes its hash and its position. Sorted, equal windows are
    neighbours.
    """

    def covered(own: Column) -> Column:
        def window(at: Column) -> Column:
            return F.struct(F.xxhash64(F.get(own, at), F.get(own, at + 1), F.get(own, at + 2)).alias("hash"), at.cast("long").alias("at"))

        def repeated(keys: Column) -> Column:
            same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
            return F.filter(keys, lambda key, at: same(F.get(keys, at + 1), key) | same(F.get(keys, at - 1), key))

        keys = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(own) - 3), window))
        places = F.sort_array(F.transform(named(keys, repeated), lambda key: key["at"]))
        start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
        add = lambda sofar, at: F.struct((sofar["total"] + at + 3 - F.greatest(at, sofar["end"])).alias("total"), (at + 3).alias("end"))
        return F.when(F.size(own) < 3, F.lit(0).cast("long")).otherwise(F.aggregate(places, start, add, lambda sofar: sofar["total"]))

    return named(all_words, covered)


def text_statistics(text: Column) -> Column:
    """Counts of a text as one struct; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    without = lambda characters: F.length(F.translate(text, characters, ""))
    characters = F.length(text)

    def counts(all_words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
        return F.struct(
            F.size(all_words).cast("long").alias("n_words"),
            without(SPACES).cast("long").alias("word_chars"),
            (characters - without(SYMBOLS)).cast("long").alias("n_symbols"),
            named(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            _repeated_words(all_words).alias("n_repeat_words"),
            (characters - without("!")).cast("long").alias("n_exclamations"),
            (characters - without(UPPER)).cast("long").alias("n_capitals"),
        )

    return named(words(text), counts)


def features(counts: Column) -> dict[str, Column]:
    """What rules look at: shares, which don't depend on how long a text is."""
    a_word, a_character = F.greatest(counts["n_words"], F.lit(1)), F.greatest(counts["word_chars"], F.lit(1))
    shares = [
        counts["n_symbols"] / a_character,
        counts["n_exclamations"] / a_word,
        counts["n_capitals"] / a_character,
        counts["n_repeat_words"] / a_word,
        counts["word_chars"] / a_word,
    ]
    return dict(zip(FEATURES, shares, strict=True))


def too_poor(counts: Column) -> Column:
    """The base rule: too short, or mostly repeated."""
    return (counts["n_words"] < LEAST_WORDS) | (counts["n_repeat_words"] * 100 > counts["n_words"] * MOST_REPEATED_PERCENT)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


def _all_hold(rule: list[Condition], values: dict[str, Column]) -> Column:
    held = F.lit(True)
    for condition in rule:
        held = held & condition.holds(values)
    return held


def rejecting_rule(rules: list[list[Condition]], values: dict[str, Column]) -> Column:
    """Number of the first rule that holds, from 1; 0 if none does."""
    number = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        number = F.when(_all_hold(rule, values), k).otherwise(number)
    return number


def _thresholds(examples: DataFrame, names: list[str]) -> dict[str, list[float]]:
    """Middles between neighbouring quantiles of the good and of the bad examples."""
    steps = [k / 20 for k in range(21)]
    found: dict[str, set[float]] = {n: set() for n in names}
    for row in examples.groupBy("bad").agg(*(F.percentile_approx(n, steps, 1000).alias(n) for n in names)).collect():
        for n in names:
            found[n].update(row[n] or [])
    return {n: [(a + b) / 2 for a, b in zip(sorted(v), sorted(v)[1:])] for n, v in found.items()}


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> Condition | None:
    """The condition with the highest information gain among the rows; of equal neighbours the middle one.

    ``above`` of the rows tells for each feature how many of its thresholds the value exceeds.
    """
    counted = rows.select("bad", F.posexplode("above").alias("feature", "level")).groupBy("feature", "level")
    found = counted.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
    bad, good = (sum(r[k] for r in found if r.feature == 0) for k in ("bad", "good"))
    if not bad or not good:
        return None
    best, top = [], 1e-9
    for number, (name, own) in enumerate(thresholds.items()):
        levels = [r for r in found if r.feature == number]
        for above in (True, False):
            for k, threshold in enumerate(own):
                b, g = (sum(r[c] for r in levels if (r.level > k) == above) for c in ("bad", "good"))
                gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0
                if gain > top:
                    best, top = [], gain
                if gain == top and (not best or (best[0].feature, best[0].above) == (name, above)):
                    best.append(Condition(name, above, threshold))
    return best[len(best) // 2] if best else None


def learn_rules(examples: DataFrame, names: list[str], most_rules: int = 6, most_conditions: int = 3, precision: float = 0.95) -> list[list[Condition]]:
    """Ordered rules for ``examples``: the named features, ``bad``, and ``held_out`` for those that judge rules.

    A rule is taken if at least ``precision`` of the held-out examples that it
    covers are bad. Without examples of both kinds there are no rules.
    """
    thresholds = _thresholds(examples, names)
    values = {n: F.col(n) for n in names}

    def exceeded(name: str, own: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, own)), lambda threshold: F.col(name) > threshold)) if own else F.lit(0)

    examples = stored(examples.withColumn("above", F.array(*(exceeded(*item) for item in thresholds.items()))))
    rules: list[list[Condition]] = []
    while len(rules) < most_rules:
        rest = examples.where(rejecting_rule(rules, values) == 0)
        rule: list[Condition] = []
        while len(rule) < most_conditions and (best := _best_condition(rest.where(~F.col("held_out") & _all_hold(rule, values)), thresholds)):
            rule.append(best)
        if not rule:
            break
        judged = [(F.count_if(F.col("bad") & held), F.count_if(held)) for k in range(1, len(rule) + 1) for held in [_all_hold(rule[:k], values)]]
        found = rest.where("held_out").agg(*(c for pair in judged for c in pair)).first()
        shares = [found[2 * k] / found[2 * k + 1] if found[2 * k + 1] else 0.0 for k in range(len(rule))]
        if max(shares) < precision:
            break
        rules.append(rule[: shares.index(max(shares)) + 1])
    return rules


def _examples(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Features of up to ``most`` labelled documents, chosen by a hash of their ids."""
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(most))
    own = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "bad", text_statistics(F.col("text")).alias("counts"))
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(3)) == 0
    useful = stored(own).where(~too_poor(F.col("counts")))
    return stored(useful.select("bad", held_out.alias("held_out"), *(v.alias(n) for n, v in features(F.col("counts")).items())).coalesce(4))


def judge_documents(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> tuple[DataFrame, list[list[Condition]]]:
    """All columns of ``documents`` in ``row``, with ``counts``, ``base_failed`` and ``kept``; and the rules.

    A document is kept if neither the base rule nor a learned one rejects it.
    Null and empty texts fail the base rule. Repeated rows are judged alike, and a
    document that is labelled twice is two examples. Labels (``doc_id``, ``quality``: 0
    is bad) without a value are ignored.
    """
    rules = learn_rules(_examples(documents, labels, examples), FEATURES)
    judged = documents.select(F.struct("*").alias("row"), text_statistics(F.col("text")).alias("counts"))
    judged = judged.withColumn("base_failed", too_poor(F.col("counts")))
    return judged.withColumn("kept", ~F.col("base_failed") & (rejecting_rule(rules, features(F.col("counts"))) == 0)), rules


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return judge_documents(documents, labels)[0].where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the rules keep it."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    judged, _ = judge_documents(documents_of(spark, folder), labels)
    counts = [F.col(f"counts.{n}") for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("row.doc_id", *counts, "base_failed", "kept")
