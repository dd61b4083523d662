"""Document quality rules, evaluated by Spark's own functions in one projection.

``measures`` derives counts from a text's words and lines.  ``RULES`` is a plain
table of ratios and the range each must stay in; ``passes`` compiles it into a
single boolean column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawstar.llm.columns import set_aside

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with was on as are be this by it from or an at not "
    "der die und den das von mit sich des auf für ist im dem nicht ein eine als zu "
    "de la le et les un du une que est pour qui dans sur par plus au pas avec "
    "el en y los del se las por con para su al no como"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure`` over ``per`` (a count; 1 if None) must lie between the limits."""

    measure: str
    per: str | None
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("n_words", None, least=50),
    Rule("n_repeat_words", "n_words", most=0.5),
    Rule("word_chars", "n_words", least=2.5, most=12.0),
    Rule("n_symbols", "n_words", most=0.1),
    Rule("n_stop_words", "n_words", least=0.06),
    Rule("n_dup_lines", "n_lines", most=0.4),
)
BASE_RULES = RULES[:2]
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words")


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """One column that is true where every rule holds; a ratio over 0 counts as 0."""
    verdict = F.lit(True)
    for rule in rules:
        total = F.lit(1) if rule.per is None else F.greatest(F.col(rule.per), F.lit(1))
        value = F.col(rule.measure)
        if rule.least > float("-inf"):
            verdict = verdict & (value >= rule.least * total)
        if rule.most < float("inf"):
            verdict = verdict & (value <= rule.most * total)
    return verdict


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use (``COUNTS``), over whole texts.

    Words are runs of characters other than ASCII white space; NULL and blank
    texts have none, and all their counts are 0.  ``n_repeat_words`` counts the
    words inside three-word windows that occur at least twice in the text.  Columns
    of ``docs`` named like a count give way to it.
    """
    kept = [c for c in docs.columns if c.lower() not in COUNTS]
    rows, given = set_aside(docs.select(*kept), text=F.coalesce(F.col(text_col), F.lit("")))
    return _counted(rows).select(*given, "_counts.*")


def _counted(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    words, grams, places = F.col("_words"), F.col("_grams"), F.col("_places")
    split = docs.withColumns(
        {
            "_words": F.array_remove(F.split(text, SPACE), ""),
            "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        }
    )
    counted = split.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
            "_grams": F.when(
                F.size(words) > 2,
                F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])),
            ),
        }
    )
    # Most texts repeat no window; only the others have their windows sorted by hash and place.
    repeated = counted.withColumn(
        "_places",
        F.when(
            F.size(F.array_distinct(grams)) < F.size(grams),
            F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i")))),
        ),
    )
    last = F.size(places) - 1
    twice = F.filter(
        places,
        lambda p, j: ((j > 0) & (places[F.greatest(j - 1, F.lit(0))]["g"] == p["g"]))
        | ((j < last) & (places[F.least(j + 1, last)]["g"] == p["g"])),
    )
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda p: F.array(p["i"], p["i"] + 1, p["i"] + 2))))
    counts = F.struct(*COUNTS[:-1], F.when(places.isNull(), 0).otherwise(F.size(covered)).cast("long").alias(COUNTS[-1]))
    # Filters on columns made by explode stay above it.  Below, Spark would put each
    # count's whole expression in place of its name, over and over.
    return repeated.select(*(c for c in docs.columns if c != "text"), F.explode(F.array(counts)).alias("_counts"))


def good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, all columns as they are; NULL and empty texts don't."""
    rows, given = set_aside(docs, text=F.col("text"))
    return measures(rows).where(passes(rules)).select(*given)
