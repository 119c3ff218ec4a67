"""Quality grades of documents from an ordinal regression on hashed text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import WHITE_AND_MARKS, parts, text_bytes, word_hashes
from tessera.sources.tables import read_table, written

BITS = 20  # weights: 2 ** BITS hashed features
SAMPLE = 20_000  # rated documents that a fit reads at most
FEATURES = 50_000_000  # features of rated documents that a fit reads at most
PASSES = 150


class GradeModel(NamedTuple):
    """Shared feature weights and the ascending thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _features(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct hashed words and punctuation runs of each text, and one of the features
    0 to 8 for the share of words, in eighths, that repeat one of the two before them."""
    for part in parts(column):
        words, bounds = word_hashes(*text_bytes(part), WHITE_AND_MARKS)
        again = np.zeros(len(words) + 1, np.int64)
        again[2:] = words[1:] == words[:-1]
        again[3:] += words[2:] == words[:-2]
        again = np.cumsum(again > 0)
        words = (words >> np.uint64(64 - BITS)).astype(np.int32)
        for begin, end in zip(bounds[:-1], bounds[1:]):
            share = 8 * (again[end] - again[min(begin + 2, end)]) // max(end - begin, 1)
            yield np.unique(np.append(words[begin:end], np.int32(share)))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, levels: int, at_least: int = 3,
               sparsity: float = 1.0) -> GradeModel:
    """Fit P(grade <= k) = sigmoid(threshold[k] - sum of the weights of the text's features).

    Features seen in fewer than ``at_least`` texts keep weight 0.  Steps are scaled per
    weight (AdaGrad) and shrink weights towards 0 by ``sparsity``, so that the many words
    that say nothing do not add up in long texts.
    """
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns = np.concatenate([np.zeros(0, np.int32), *features])
    common = np.bincount(columns, minlength=2**BITS) >= at_least
    rows, columns = rows[common[columns]], columns[common[columns]]
    used, columns = np.unique(columns, return_inverse=True)
    share = np.cumsum(np.bincount(grades, minlength=levels) + 1)[:-1] / (len(grades) + levels)
    cuts = np.log(share / (1 - share))
    weights, seen, cut_seen = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(levels - 1, 1e-8)
    for _ in range(PASSES):
        score = np.bincount(rows, weights[columns], len(features))
        edge = np.concatenate([[-np.inf], cuts, [np.inf]])
        low, high = _sigmoid(edge[grades] - score), _sigmoid(edge[grades + 1] - score)
        inside = np.maximum(high - low, 1e-12)
        slope = np.bincount(columns, (1 - low - high)[rows], len(used))
        cut_slope = (np.bincount(grades, low * (1 - low) / inside, levels)[1:]
                     - np.bincount(grades, high * (1 - high) / inside, levels)[:-1])
        seen += slope**2
        cut_seen += cut_slope**2
        step = 0.5 / np.sqrt(seen)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        cuts = np.maximum.accumulate(cuts - 0.5 * cut_slope / np.sqrt(cut_seen))
    full = np.zeros(2**BITS, np.float32)
    full[used] = weights
    return GradeModel(full, cuts)


def train_grades(docs: DataFrame, ratings: DataFrame, levels: int, sample: int = SAMPLE) -> GradeModel:
    """Fit a model on documents (doc_id, text) with ratings (doc_id, grade in 0..levels-1).

    At most ``sample`` ratings are used, chosen by a hash of the doc_id, and of these as many as have
    FEATURES features together; that is all that reaches the Spark driver.  Rows without an id and
    grades outside the levels are left out.  Of several texts of an id, the smallest one is used.
    """
    place = F.row_number().over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "grade")).alias("place")
    chosen = (ratings.select("doc_id", F.col("grade").cast("int").alias("grade"))
              .where(f"doc_id is not null and grade between 0 and {levels - 1}")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample).select("doc_id", "grade", place))
    # The chosen ratings are few by definition, so the documents stay where they are.
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("place", "grade").agg(F.min("text").alias("text"))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([found.tobytes() for found in _features(texts)], pa.binary())

    rated = written(rated.select("place", "grade", features("text").alias("features")), "rated-features")
    sizes = rated.select("place", F.octet_length("features")).orderBy("place").collect()
    within = int(np.searchsorted(np.cumsum([size // 4 for _, size in sizes]), FEATURES, "right"))
    rows = rated.where(F.col("place") <= (sizes[within - 1][0] if within else 0)).orderBy("place").collect()
    return fit_grades([np.frombuffer(r.features, np.int32) for r in rows],
                      np.array([r.grade for r in rows], np.int64), levels)


def grade_column(text: Column, model: GradeModel, top: int) -> Column:
    """Struct of the expected grade of a text and the chance that its grade is ``top`` or better.

    Null counts as an empty text, which has no features and gets the grade that the thresholds
    alone give.
    """
    shared = SparkSession.active().sparkContext.broadcast(tuple(model))  # plain, so that executors need no class

    @F.arrow_udf("expected_grade double, tail_probability double")
    def grade(texts: pa.Array) -> pa.Array:
        weights, cuts = shared.value
        score = np.array([weights[f].sum(dtype=np.float64) for f in _features(texts)])
        above = 1 - _sigmoid(cuts - score.reshape(-1, 1))
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, top - 1])],
                                          ["expected_grade", "tail_probability"])

    return grade(text)


def grade_documents(docs: DataFrame, model: GradeModel, top: int, at_least: float = 0.5) -> DataFrame:
    """Expected grade of every row, and the chance that its grade is ``top`` or better.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: doc_id, expected_grade, tail_probability, kept (the
    tail probability is ``at_least`` or more).
    """
    graded = docs.select(F.col("doc_id").cast("long"), grade_column(F.col("text"), model, top).alias("grade"))
    return graded.select("doc_id", "grade.*").withColumn("kept", F.col("tail_probability") >= at_least)


def good_rows(docs: DataFrame, model: GradeModel, top: int, at_least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``grade_documents`` keeps, with all their columns."""
    return docs.where(grade_column(F.col("text"), model, top)["tail_probability"] >= at_least)


def label_model(docs: DataFrame, labels: DataFrame) -> GradeModel:
    """Learn grades from raters' labels: one point for good quality, one for not being toxic."""
    return train_grades(docs, labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade")), levels=3)


def graded_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade documents by a model learnt from those that have labels; one is kept when it most
    likely gets both points."""
    return grade_documents(docs, label_model(docs, labels), top=2)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades of all documents, learnt from the labelled ones."""
    return graded_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
