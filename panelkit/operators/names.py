"""Finding names that probably mean the same territory, and where name rules lead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions import col
from panelkit.session import materialize


def words_of(name: Column) -> Column:
    """The distinct runs of letters and digits in a name, in lower case."""
    runs = F.regexp_extract_all(name, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.array_distinct(F.transform(runs, F.lower))


def contained_names(variants: DataFrame, canonicals: DataFrame) -> DataFrame:
    """``variant, canonical, extra_words``: pairs where one name has all words of the other.

    Both tables have one column of distinct names.  A name can only be contained
    in names that hold its rarest word, so each name is looked up by that word
    alone among the words of the other side.  Names are never compared all with
    all, and a word that very many names share is looked up only for names that
    have no rarer one.  ``extra_words`` counts the words that only one of the two
    has.  Names without letters or digits are in no pair.
    """
    sides = [
        names.select(F.col(names.columns[0]).alias("name"), words_of(F.col(names.columns[0])).alias("words"))
        for names in (variants, canonicals)
    ]
    each = [side.select("name", "words", F.explode("words").alias("word")) for side in sides]
    counts = each[0].select("word").union(each[1].select("word")).groupBy("word").agg(F.count("*").alias("names"))

    def inside(small: int, large: int) -> DataFrame:
        rarest = (
            each[small]
            .join(counts, "word")
            .groupBy("name", "words")
            .agg(F.min(F.struct("names", "word")).alias("rarest"))
            .select(F.col("name").alias("small"), F.col("words").alias("few"), F.col("rarest.word").alias("word"))
        )
        return (
            rarest.join(each[large], "word")
            .where(F.size(F.array_except("few", "words")) == 0)
            .select("small", F.col("name").alias("large"), (F.size("words") - F.size("few")).cast("long").alias("extra_words"))
        )

    one = inside(0, 1).select(F.col("small").alias("variant"), F.col("large").alias("canonical"), "extra_words")
    other = inside(1, 0).select(F.col("large").alias("variant"), F.col("small").alias("canonical"), "extra_words")
    return one.union(other.where("extra_words > 0"))  # names with equal words are found from both sides


def follow_rules(rules: DataFrame, variant: str = "variant", canonical: str = "canonical") -> DataFrame:
    """``variant, canonical, final_name, rules``: where each name rule leads in the end.

    ``final_name`` is reached from the canonical name by following rules for as
    long as the name reached is itself a variant, and ``rules`` counts the rules
    on the way.  Both are NULL where that runs in a circle.  Variants are
    expected to be unique.

    Each step joins the rules with themselves and so doubles how far all of them
    have been followed: a chain of a million rules takes twenty steps.
    """
    known = materialize(
        rules.select(col(variant).alias("variant"), col(canonical).alias("canonical")).withColumns(
            {"final_name": F.col("canonical"), "rules": F.lit(1).cast("long")}
        )
    )
    longest, followed = known.count(), 1
    while True:
        onward = known.select(
            F.col("variant").alias("final_name"), F.col("final_name").alias("__next"), F.col("rules").alias("__more")
        )
        joined = known.join(onward, "final_name", "left")
        open_rules = joined.where(F.col("__more").isNotNull())
        if followed > longest or open_rules.isEmpty():
            break
        known = materialize(
            joined.select(
                "variant",
                "canonical",
                F.coalesce("__next", "final_name").alias("final_name"),
                (F.col("rules") + F.coalesce("__more", F.lit(0))).alias("rules"),
            )
        )
        followed *= 2
    ends = F.col("__more").isNull()
    return joined.select(
        "variant", "canonical", F.when(ends, F.col("final_name")).alias("final_name"), F.when(ends, F.col("rules")).alias("rules")
    )
