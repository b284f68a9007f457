"""Known texts that differ from an unknown one in a single character.

Two texts are one replacement apart if they become equal when each loses the
character in that place, and one insertion apart if the longer becomes equal to
the shorter when it loses a character.  So each text is given the hashes of
itself and of what is left without each of its characters, and equal hashes are
joined.  Only the few texts that agree in nearly all characters share a hash,
whatever words are frequent.  Some of them are two changes apart, such as "abc"
and "bcd", and are sorted out by comparing the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(text: Column) -> Column:
    """Hashes of the text as a whole, and without each character."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))).alias("key")


def nearest_known(texts: DataFrame, model: DataFrame) -> DataFrame:
    """``ngram, suggestion, probability``: the likeliest n-grams one character away from each text.

    ``texts`` has distinct ``ngram`` that the model does not hold.  Ties all
    give a row, and texts without a neighbour give none.  Characters are code
    points.  Null probabilities come last and tie.
    """
    asked = texts.select(F.xxhash64("ngram").alias("asked"), "ngram")
    known = model.select(F.xxhash64("ngram").alias("known"), F.col("ngram").alias("suggestion"), "probability")
    # only hashes are multiplied by the length of a text; the texts are joined to the pairs found
    pairs = asked.select("asked", _keys(F.col("ngram"))).join(known.select("known", _keys(F.col("suggestion"))), "key")
    near = pairs.select("asked", "known").distinct().join(asked, "asked").join(known, "known")
    near = near.where(F.levenshtein("ngram", "suggestion", 1) == 1)
    likeliest = Window.partitionBy("ngram").orderBy(F.col("probability").desc_nulls_last())
    return near.withColumn("_place", F.rank().over(likeliest)).where("_place = 1").select("ngram", "suggestion", "probability")
