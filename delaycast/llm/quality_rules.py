"""Document quality rules: a threshold table compiled into one Spark projection.

Every statistic is a column expression over the whole text, so the rules run
inside Spark's own evaluation without user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.common import whole_text

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that with for was "
    "der die und das von mit ist nicht den ein "
    "le la les de et des un une que pour "
    "el los las del y en por con para se"
).split()

#: Statistic, comparison and threshold at which a document is rejected.
RULES: list[tuple[str, str, float]] = [
    ("n_words", "<", 50),
    ("repeat_share", ">", 0.5),
    ("symbols_per_word", ">", 0.1),
    ("stop_words", "<", 2),
    ("dup_line_share", ">", 0.5),
    ("word_length", "<", 2.0),
    ("word_length", ">", 20.0),
    ("capital_share", ">", 0.5),
]

#: The rules that every corpus applies, whatever else its table says.
BASE_RULES = RULES[:2]

COMPARE: dict[str, Callable[[Column, float], Column]] = {"<": lambda c, x: c < F.lit(x), ">": lambda c, x: c > F.lit(x)}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a set the text has."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(
        F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0),
        lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    )


def repeated_words(words: Column, n: int = 3) -> Column:
    """Words covered by n-word windows that the text has twice or more.

    Windows are sorted by hash, so equal ones are neighbours; the starts found
    are sorted again and each adds the words up to the next start, n at most.
    """
    windows = F.transform(words, lambda w, i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(n)]).alias("h"), i.alias("i")))
    whole = lambda w: F.slice(w, 1, F.greatest(F.size(w) - (n - 1), F.lit(0)))
    twice = lambda s: F.transform(
        F.filter(
            F.transform(s, lambda x, k: F.struct(x["i"].alias("i"), (F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))).alias("r"))),
            lambda x: x["r"],
        ),
        lambda x: x["i"],
    )
    covered = lambda r: F.aggregate(
        F.transform(r, lambda i, k: F.least(F.lit(n), F.coalesce(F.get(r, k + 1) - i, F.lit(n)))), F.lit(0).cast("long"), lambda a, x: a + x
    )
    return let(F.sort_array(whole(windows)), lambda s: let(F.sort_array(twice(s)), covered))


def statistics(text: Column) -> Column:
    """Everything that rules may refer to, as one struct."""

    def measured(words: Column) -> Column:
        n = F.size(words).cast("long")
        return F.struct(
            n.alias("n_words"),
            F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
            count_of(text, SYMBOLS).alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            F.when(n >= 3, repeated_words(words)).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))).alias("stop_words"),
            F.size(F.split(text, "\n")).alias("n_lines"),
            count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÉÈÀÇÑÓÍÁÚ").alias("n_capitals"),
        )

    return let(words_of(text), measured)


def rejects(stats: Column, rules: list[tuple[str, str, float]]) -> Column:
    """True where any rule of the table applies."""
    ratios = {
        "repeat_share": stats["n_repeat_words"] / F.greatest(stats["n_words"], F.lit(1)),
        "symbols_per_word": stats["n_symbols"] / F.greatest(stats["n_words"], F.lit(1)),
        "dup_line_share": stats["n_dup_lines"] / stats["n_lines"],
        "word_length": stats["word_chars"] / F.greatest(stats["n_words"], F.lit(1)),
        "capital_share": stats["n_capitals"] / F.greatest(stats["word_chars"], F.lit(1)),
    }
    return reduce(lambda a, b: a | b, [COMPARE[op](ratios[name] if name in ratios else stats[name], limit) for name, op, limit in rules])


def quality_rules(docs: DataFrame, rules: list[tuple[str, str, float]] | None = None) -> DataFrame:
    """The columns of ``docs`` with a struct ``quality`` of the statistics, ``base_failed`` and ``kept``.

    One row per input row, in one pass without a shuffle.  A null text counts as
    empty and fails the base rules.  A column named ``quality`` is replaced.
    """
    measured = docs.withColumn("quality", statistics(whole_text()))
    q = F.col("quality")
    verdict = let(q, lambda s: s.withField("base_failed", rejects(s, BASE_RULES)).withField("kept", ~rejects(s, BASE_RULES + (RULES if rules is None else rules))))
    return measured.withColumn("quality", verdict)
