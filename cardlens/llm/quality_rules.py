"""Quality rules as weak supervision: rules vote, and their accuracies are estimated from the votes.

Two firm limits reject a text outright: fewer than 50 words, or more than
half of its words inside repeated three-word windows.  On the others each
rule votes good or bad, or abstains where its measure says little.  No label
is needed: expectation-maximisation over the counts of vote patterns finds how
often each rule votes which way on good and on bad texts, and from that every
text gets its probability of being good.  A text that breaks one rule but
passes the reliable ones is kept, unlike under all-must-pass filtering.

All measures are Spark functions over the whole text, computed inside its row
without a shuffle.  Only vote patterns with their counts reach the driver, at
most three to the power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.sources.tables import staged

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class Rule:
    """Votes by an amount per word (or other unit): ``good`` and beyond is good, ``bad`` and beyond bad.

    Between the two limits it abstains.  Whichever limit is lower tells the direction.
    """

    name: str
    amount: str
    of: str
    good: float
    bad: float

    def vote(self) -> Column:
        share = F.col(self.amount) / F.greatest(F.col(self.of), F.lit(1))
        if self.good < self.bad:
            return F.when(share <= self.good, GOOD).when(share >= self.bad, BAD).otherwise(ABSTAIN)
        return F.when(share >= self.good, GOOD).when(share <= self.bad, BAD).otherwise(ABSTAIN)


RULES = (
    Rule("few symbols", "n_symbols", "n_words", 0.05, 0.2),
    Rule("few capitals", "n_capitals", "word_chars", 0.15, 0.4),
    Rule("few exclamation marks", "n_exclamations", "n_words", 0.05, 0.2),
    Rule("few repeated windows", "n_repeat_words", "n_words", 0.1, 0.3),
    Rule("few repeated lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    Rule("words of usual length", "word_chars", "n_words", 8.0, 12.0),
    Rule("short words present", "n_short_words", "n_words", 0.12, 0.06),
    Rule("few lone characters", "n_lone_characters", "n_words", 0.2, 0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, first occurrences included.

    Windows are sorted by their hash with their place, so equal ones are
    neighbours; the places of those cover the words to count.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def places(sorted_windows: Column) -> Column:
        def twice(window: Column, i: Column) -> Column:
            return F.coalesce((window["hash"] == F.get(sorted_windows, i - 1)["hash"])
                              | (window["hash"] == F.get(sorted_windows, i + 1)["hash"]), F.lit(False))
        return F.sort_array(F.transform(F.filter(sorted_windows, twice), lambda window: window["at"]))

    def covered(at: Column) -> Column:
        lengths = F.transform(at, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - start, F.lit(3))))
        return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)

    return F.when(F.size(words) < 3, 0).otherwise(_let(F.sort_array(windows), lambda s: _let(places(s), covered)))


def measures(text: str) -> Column:
    """Counts over a whole text as a struct; a null text counts as an empty one."""
    def of(whole: Column) -> Column:
        def with_words(words: Column) -> Column:
            lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.translate(whole, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
                (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                _let(lines, lambda found: F.struct(
                    F.size(found).cast("long").alias("n"),
                    (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_repeated"))).alias("lines"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
                F.regexp_count(whole, F.lit("\\p{Lu}")).cast("long").alias("n_capitals"),
                (F.length(whole) - F.length(F.translate(whole, "!", ""))).cast("long").alias("n_exclamations"),
                F.size(F.filter(words, lambda word: F.length(word).between(2, 3))).cast("long").alias("n_short_words"),
                F.size(F.filter(words, lambda word: F.length(word) == 1)).cast("long").alias("n_lone_characters"))

        return _let(F.array_remove(F.split(whole, SPACE), ""), with_words)

    return _let(F.coalesce(F.col(text), F.lit("")), of)


def estimate(patterns: dict[tuple[int, ...], int], rules: int, steps: int = 200) -> tuple[float, list[dict]]:
    """Log-odds of a good text, and per rule the log-odds that each vote adds.

    The first guess is each pattern's majority.  A few made-up votes in favour
    of every rule keep a rule that always votes alike from being trusted.
    """
    good = {p: 0.9 if sum(p) > 0 else 0.1 for p in patterns}
    prior, weights = 0.0, [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0)] * rules
    total = sum(patterns.values())
    pseudo = {GOOD: (4.0, 1.0), ABSTAIN: (1.0, 1.0), BAD: (1.0, 4.0)}
    for _ in range(steps if total else 0):
        n_good = sum(n * good[p] for p, n in patterns.items())
        prior = math.log((n_good + 1) / (total - n_good + 1))
        weights = []
        for j in range(rules):
            votes = {v: [a, b] for v, (a, b) in pseudo.items()}
            for p, n in patterns.items():
                votes[p[j]][0] += n * good[p]
                votes[p[j]][1] += n * (1 - good[p])
            sums = [sum(v[k] for v in votes.values()) for k in (0, 1)]
            weights.append({v: math.log(a / sums[0]) - math.log(b / sums[1]) for v, (a, b) in votes.items()})
        before = good
        good = {p: 1 / (1 + math.exp(-max(-500.0, min(500.0, prior + sum(w[v] for w, v in zip(weights, p))))))
                for p in patterns}
        if max(abs(good[p] - before[p]) for p in patterns) < 1e-9:
            break
    return prior, weights


def judge(docs: DataFrame, text: str = "text", carry: list[str] | None = None,
          rules: tuple[Rule, ...] = RULES, least_probability: float = 0.5) -> DataFrame:
    """One row per document: struct ``row`` with its ``carry`` columns (all by default), measures and verdict.

    ``base_failed`` tells the texts beyond a firm limit, ``good_probability``
    what the votes say, and ``kept`` whether the text passes both.  Documents
    are measured once and stored, then read for the estimate and the verdict.
    Null and empty texts have no words and fail.  Input columns may have any
    names, since they stay inside ``row``.
    """
    kept_columns = F.struct(*(carry or ["*"]))
    measured = staged(docs.select(kept_columns.alias("row"), measures(text).alias("m")), "quality_rules")
    flat = measured.select(
        "row", "m.*", F.col("m.lines.n").alias("n_lines"), F.col("m.lines.n_repeated").alias("n_dup_lines")).drop("lines")
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    names = [f"_vote{i}" for i in range(len(rules))]
    voted = flat.select("*", failed.alias("base_failed"), *(r.vote().alias(n) for r, n in zip(rules, names)))
    counts = voted.where(~F.col("base_failed")).groupBy(*names).count().collect()
    prior, weights = estimate({tuple(r[n] for n in names): r["count"] for r in counts}, len(rules))
    odds = F.lit(prior)
    for name, weight in zip(names, weights):
        odds = odds + F.when(F.col(name) == GOOD, weight[GOOD]).when(F.col(name) == BAD, weight[BAD]).otherwise(
            weight[ABSTAIN])
    probability = 1 / (1 + F.exp(-odds))
    return (voted.withColumn("good_probability", probability)
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= least_probability))
            .drop(*names))


def keep_good(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    return judge(docs, text, **options).where("kept").select("row.*")
