"""Text features: word tokens, a reproducible vocabulary and bag-of-words counts.

The vocabulary ranks terms by total count, ties broken by the term itself, so it is the
same whatever the partitioning (Spark's own CountVectorizer breaks ties arbitrarily).
Repeated documents are processed once and weighted by their number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Token separators: ASCII white space, the 32 ASCII punctuation characters, and the em
# dash, horizontal ellipsis, right double quotation mark and double low-9 quotation mark.
SEPARATORS = r"[ \t\n\x0B\f\r!-/:-@\[-`{-~—…”„]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens in text order; NULL text gives an empty list."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, -1)
    return F.filter(parts, lambda t: t != "")


def vocabulary(docs: DataFrame, size: int = 10_000, min_df: int = 2, weight: str | None = None) -> DataFrame:
    """(term, term_index, tf, df) of the ``size`` most frequent terms with df >= min_df.

    ``docs`` has a ``tokens`` column; ``weight`` optionally names a column of copies per
    row.  The ranking is tf descending, then term ascending; term_index counts from 0.
    Only the chosen ``size`` rows are numbered, in one small window.
    """
    w = F.col(weight) if weight else F.lit(1)
    # In sorted tokens, a document's first token of each term follows another term.
    marked = F.transform("_sorted", lambda t, i: F.struct(
        t.alias("term"), ((i == 0) | (F.get("_sorted", i - 1) != t)).cast("int").alias("first")))
    counted = (docs.select(F.array_sort("tokens").alias("_sorted"), w.alias("_w"))
               .select(F.inline(marked), "_w").groupBy("term")
               .agg(F.sum("_w").cast("bigint").alias("tf"), F.sum(F.col("_w") * F.col("first")).cast("bigint").alias("df")))
    ranked = (counted.where(F.col("df") >= min_df)
              .orderBy(F.col("tf").desc(), F.col("term")).limit(size))
    index = F.row_number().over(Window.orderBy(F.col("tf").desc(), F.col("term"))) - 1
    return ranked.select("term", index.cast("int").alias("term_index"), "tf", "df")


def term_counts(docs: DataFrame, vocab: DataFrame, key: str = "passage_id") -> DataFrame:
    """(key, term, term_index, count) of every vocabulary term in each document.

    The vocabulary side is broadcast: its size is bounded by the vocabulary size.
    """
    words = docs.select(key, F.explode("tokens").alias("term"))
    return (words.join(F.broadcast(vocab.select("term", "term_index")), "term")
            .groupBy(key, "term", "term_index").agg(F.count(F.lit(1)).alias("count")))
