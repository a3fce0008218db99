"""Quality verdicts by weak supervision: noisy rules vote, and their error rates are learned.

Everything here is DataFrame expressions; only the counts of the vote patterns (at most
3 ** number of rules rows) are fetched to estimate the rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwalk.llm.texts import SPACES, staged

WINDOW = 5
GOOD, ABSTAIN, BAD = 2, 1, 0
#: How often a rule is expected to vote bad: on good texts, on texts of the defect it looks for, and on
#: texts of other defects.  The estimates start there and keep it as imagined votes.
FALSE_ALARM, CAUGHT, OTHER_DEFECT = 0.001, 0.9, 0.1
IMAGINED_SHARE = 0.2

#: Each rule: name, measure, what it is counted against, bad-vote condition, good-vote condition; it
#: abstains between the two.
RULES = (
    ("length", "n_words", None, lambda v: v < 10, lambda v: v >= 40),
    ("word_length", "word_chars", "n_words", lambda v: (v < 2) | (v > 15), lambda v: v.between(3, 11)),
    ("symbols", "n_symbols", "n_words", lambda v: v > 0.1, lambda v: v <= 0.02),
    ("repeats", "n_repeat_words", "n_words", lambda v: v > 0.2, lambda v: v <= 0.05),
    ("lines", "n_dup_lines", "n_lines", lambda v: v > 0.3, lambda v: v == 0),
    ("capitals", "n_capitals", "word_chars", lambda v: v > 0.3, lambda v: v <= 0.15),
    ("shouting", "n_shouts", "n_words", lambda v: v > 0.1, lambda v: v <= 0.02),
)


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every text; a null text has none of anything.

    n_repeat_words counts words inside 5-word windows that occur at least twice in the text:
    window hashes carry their position in the low bits, so one sort puts equal windows side
    by side.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    without = lambda characters: F.length(text) - F.length(F.regexp_replace(text, characters, ""))
    base = docs.select(
        "doc_id",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))
        .alias("words"),
        lines.alias("lines"), without(r"[#*$%&|<>]+").alias("n_symbols"),
        without(r"\p{Lu}+").alias("n_capitals"), without("!+").alias("n_shouts"))
    hashed = base.select(
        "doc_id", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("word_hashes"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        "n_symbols", "n_capitals", "n_shouts")
    # -2^k with 2^k above the number of words keeps the high bits of a hash.
    high = -F.pow(F.lit(2.0), F.length(F.bin("n_words"))).cast("bigint")
    at = lambda i, k: F.get("word_hashes", i + k)
    windows = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("n_words") - WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*(at(i, k) for k in range(WINDOW))).bitwiseAND(F.col("high")).bitwiseOR(
            i.cast("bigint"))))
    counts = [c for c in hashed.columns if c != "word_hashes"]
    sorted_windows = (hashed.withColumn("high", high)
                      .select(*counts, "high", F.sort_array(windows).alias("windows")))
    key = lambda w: w.bitwiseAND(F.col("high"))
    twin = lambda w, j: F.coalesce(key(F.get("windows", j)) == key(w), F.lit(False))
    repeated = F.sort_array(F.filter(F.transform(
        "windows", lambda w, i: F.when(twin(w, i + 1) | ((i > 0) & twin(w, F.greatest(i - 1, F.lit(0)))),
                                       w.bitwiseAND(-F.col("high") - 1))),
        lambda p: p.isNotNull()))
    placed = sorted_windows.select(*counts, repeated.alias("starts"))
    covered = F.aggregate(
        F.transform("starts", lambda p, i: F.least(
            F.coalesce(F.get("starts", i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)).cast("bigint")),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    return placed.select(
        "doc_id", *(F.col(c).cast("bigint").alias(c) for c in counts if c != "doc_id"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def votes() -> list[Column]:
    """The vote of each rule on a row of measures."""
    measured = lambda column, per: F.col(column) / F.greatest(per, F.lit(1)) if per else F.col(column)
    return [F.when(bad(measured(column, per)), BAD).when(good(measured(column, per)), GOOD).otherwise(ABSTAIN)
            for _, column, per, bad, good in RULES]


def fit_rules(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> list[tuple[float, list]]:
    """Expectation-maximisation over counted vote patterns.

    Bad texts fail in different ways, so there is one kind of text per rule besides the good ones.
    Returns for each kind, the good one first, the logarithms of its share and of the chances that each
    rule votes (bad, good) on it; abstaining tells nothing.
    """
    n_rules, n_texts = len(RULES), sum(n for _, n in patterns)
    expected = [[FALSE_ALARM] * n_rules] + [[CAUGHT if i == j else OTHER_DEFECT for j in range(n_rules)]
                                            for i in range(n_rules)]
    shares, alarms = [0.8] + [0.2 / n_rules] * n_rules, expected
    for _ in range(rounds if patterns else 0):
        belief = []
        for pattern, _ in patterns:
            chances = [share * math.prod(a if v == BAD else 1 - a for v, a in zip(pattern, alarm) if v != ABSTAIN)
                       for share, alarm in zip(shares, alarms)]
            belief.append([c / sum(chances) for c in chances])
        mass = [sum(b[k] * n for b, (_, n) in zip(belief, patterns)) + 1 for k in range(n_rules + 1)]
        shares = [m / sum(mass) for m in mass]
        alarms = []
        for k, usual in enumerate(expected):
            imagined, row = IMAGINED_SHARE * mass[k], []
            for j in range(n_rules):
                told = {v: sum(b[k] * n for b, (p, n) in zip(belief, patterns) if p[j] == v) for v in (BAD, GOOD)}
                row.append((told[BAD] + usual[j] * imagined) / (told[BAD] + told[GOOD] + imagined))
            alarms.append(row)
    return [(math.log(share), [(math.log(a), math.log(1 - a)) for a in alarm])
            for share, alarm in zip(shares, alarms)]


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures of every text with ``quality``, the probability that it is good.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, quality and
    further measures.  Null and empty texts are measured as having no words; repeated rows
    and null ids each give their own row; other columns of ``docs`` are ignored.
    """
    measures = staged(text_measures(docs), "text-measures")
    pattern = F.array(*votes()).alias("pattern")
    counted = [(tuple(r["pattern"]), r["n"]) for r in
               measures.groupBy(pattern).agg(F.count("*").alias("n")).orderBy("pattern").collect()]
    voted = [F.col(f"vote_{i}") for i in range(len(RULES))]
    chances = []
    for share, alarm in fit_rules(counted):
        terms = [F.when(v == BAD, bad).when(v == GOOD, good).otherwise(0.0) for v, (bad, good) in zip(voted, alarm)]
        chances.append(F.exp(sum(terms, F.lit(share))))
    return (measures.select("*", *(v.alias(f"vote_{i}") for i, v in enumerate(votes())))
            .select(*measures.columns, (chances[0] / sum(chances[1:], chances[0])).alias("quality")))
