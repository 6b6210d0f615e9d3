"""Match texts against a watchlist of any size.

Testing every text for every watched string would take as many tests as there are
pairs. Instead each watched string is found through one short piece of it, the one that
fewest other watched strings share; texts and watched strings meet in an equi-join
on these pieces, and only then is the whole string looked for. Piece lengths are
powers of two, so a text is cut into few sets of pieces. Texts are matched once
each, however many messages carry them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_PIECE = 16


def _pieces(text: Column, length: Column) -> Column:
    """All distinct parts of ``text`` with ``length`` characters."""
    starts = F.when(F.length(text) >= length, F.sequence(F.lit(1), F.length(text) - length + 1))
    return F.array_distinct(F.transform(starts, lambda start: F.substring(text, start, length)))


def watchlist_matches(texts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Pairs of distinct ``text`` and ``watched`` string where the text contains the string.

    ``texts`` and ``watchlist`` each have one string column. Null strings match
    nothing, the empty string is in every text.
    """
    texts = texts.toDF("text").where("text is not null").distinct()
    watched = watchlist.toDF("watched").where("watched is not null").distinct()
    size = F.least(F.lit(LONGEST_PIECE), F.expr("cast(pow(2, floor(log2(length(watched)))) as int)"))
    pieces = watched.where("watched != ''").select("watched", F.explode(_pieces(F.col("watched"), size)).alias("piece"))
    shared = pieces.groupBy("piece").agg(F.count("*").alias("strings"))
    rarest = pieces.join(shared, "piece").groupBy("watched").agg(F.min(F.struct("strings", "piece"))["piece"].alias("piece"))
    lengths = F.array(*[F.lit(1 << power) for power in range(LONGEST_PIECE.bit_length())])
    cut = texts.select("text", F.explode(F.flatten(F.transform(lengths, lambda length: F.coalesce(_pieces(F.col("text"), length), F.array())))).alias("piece"))
    found = cut.join(rarest, "piece").where(F.contains("text", "watched")).select("text", "watched")
    return found.union(texts.withColumn("watched", F.lit(""))) if watched.where("watched = ''").take(1) else found
