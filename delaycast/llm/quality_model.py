"""Quality classifier: a sparse rule ensemble compiled into column expressions.

Shallow trees over text statistics are grown on labelled documents; every path
from a root becomes a conjunction of threshold tests.  A logistic regression
with a lasso penalty weighs the rules and drops most.  What is left is an
ordinary column expression, so scoring a corpus is one projection.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.common import whole_text
from delaycast.llm.quality_rules import STOP_WORDS, count_of, let, repeated_lines, words_of

#: One test: statistic, whether it is at most the threshold, threshold.
Test = tuple[str, bool, float]
Rule = tuple[Test, ...]

#: Labelled documents that a model is fitted on at most; more hardly change it.
FIT_ROWS = 20_000


def text_statistics(text: Column) -> Column:
    """Statistics of the whole text as a struct of doubles; all are 0 for an empty text."""

    def measured(words: Column) -> Column:
        chars, n = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))
        lower = F.length(text) - F.length(F.translate(text, "abcdefghijklmnopqrstuvwxyzäöüßéèêàçñóíáú", ""))
        share = {
            "length": F.log1p(F.length(text)),
            "word_length": F.length(text) / n,
            "distinct_words": F.size(F.array_distinct(words)) / n,
            "stop_words": F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))),
            "repeated_lines": repeated_lines(text) / F.size(F.split(text, "\n")),
            "symbols": count_of(text, "#*$%&<>{}[]=_~^\\/@+") / n,
            "bars": count_of(text, "|") / n,
            "calls": count_of(text, "!?") / n,
            "stops": count_of(text, ".,;:") / n,
            "digits": count_of(text, "0123456789") / chars,
            "small_letters": lower / chars,
        }
        return F.struct(*[c.cast("double").alias(k) for k, c in share.items()])

    return let(words_of(text), measured)


def tree_rules(dump: str, names: list[str]) -> set[Rule]:
    """Every path from a root, as tests, of the trees that Spark prints one node a line."""
    rules: set[Rule] = set()
    path: list[Test] = []
    depths: list[int] = []
    for line in dump.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line):
            while path and depths[-1] >= len(m[1]):  # those branches have ended
                path.pop()
                depths.pop()
            path.append((names[int(m[2])], m[3] == "<=", float(m[4])))
            depths.append(len(m[1]))
            rules.add(tuple(sorted(path)))
        elif "Tree" in line:
            path, depths = [], []
    return rules


def holds(rule: Rule, stats: Column) -> Column:
    return reduce(lambda a, b: a & b, [stats[n] <= t if low else stats[n] > t for n, low, t in rule]).cast("double")


def fit_rules(labelled: DataFrame, fit_rows: int = FIT_ROWS, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> tuple[float, list[tuple[float, Rule]]]:
    """Intercept and weighted rules from ``labelled`` (text, label 0 or 1).

    At most ``fit_rows`` rows are used, chosen by the text's hash.  Without rows
    of both labels there are no rules and the intercept holds the labels' share.
    """
    # the hash leaves a random half more than needed, and the limit takes the rest off
    total = labelled.count()
    some = labelled.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < 1_500_000 * fit_rows / max(total, 1))
    rows = some.select(text_statistics(whole_text()).alias("s"), F.col("label").cast("double")).limit(fit_rows).select("s.*", "label").checkpoint()
    good, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    share = (good + 1) / (n + 2)
    if good in (0, n):
        return math.log(share / (1 - share)), []
    names = [c for c in rows.columns if c != "label"]
    points = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, subsamplingRate=0.7, seed=seed).fit(points)
    rules = sorted(tree_rules(forest.toDebugString, names))
    if not rules:
        return math.log(share / (1 - share)), []
    held = rows.select("label", F.array(*[holds(r, {c: F.col(c) for c in names}) for r in rules]).alias("x"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100)
    model = lasso.fit(held.select("label", array_to_vector("x").alias("features")))
    return float(model.intercept), [(float(w), r) for w, r in zip(model.coefficients, rules, strict=True) if w]


def score(docs: DataFrame, intercept: float, rules: list[tuple[float, Rule]]) -> DataFrame:
    """``docs`` with ``score``: the chance, from 0 to 1, that a document has label 1.

    Null texts count as empty; an existing ``score`` column is replaced.
    """
    margin = lambda s: reduce(lambda a, b: a + b, [F.lit(w) * holds(r, s) for w, r in rules], F.lit(intercept))
    return docs.withColumn("score", 1 / (1 + F.exp(-let(text_statistics(whole_text()), margin))))
