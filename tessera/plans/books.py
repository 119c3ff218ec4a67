"""Authorship classification of book passages.

Input: ``book_passages`` (passage_id, corpus, author, work, content, content_stemmed).
Rows with the same passage_id are copies; every row counts as a document, so copies are
processed once and weighted by their number.  Naive Bayes parameters and scores are
computed as joins and aggregates; trees and model selection use Spark ML estimators on
count vectors built from the reproducible vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.attach import attach_groups
from tessera.operators.metrics import class_metrics, classification_report, weighted_summary
from tessera.operators.sampling import hash_folds, hash_split
from tessera.operators.spread import deal
from tessera.operators.text import term_counts, tokens, vocabulary
from tessera.session import fresh_path
from tessera.sources.csv import read_csv_quoted, write_csv_quoted
from tessera.sources.tables import read_table, written

SMOOTHING = 0.2
VOCAB_SIZE = 10_000
MIN_DF = 2
TREE_DEPTH = 30
SPLIT_SEED = 42
FOLD_SEED = 7
TREE_GRID = {"vocab_size": [100, 1000, 10000], "depth": [10, 20, 30]}
BAYES_GRID = {"vocab_size": [100, 1000, 5000, 10000], "model_type": ["multinomial", "gaussian"]}
# Tree fits hold four bytes for every row and term; a task has at most about this many of them.
TASK_CELLS = 64_000_000
# They go over the rows once per level of the tree; fewer values than this are not worth a task.
WORTH_CELLS = 4_000_000
PASSAGE_SCHEMA = ("passage_id BIGINT, corpus STRING, author STRING, work STRING, content STRING, "
                  "content_stemmed STRING")


def _passages(spark, data_dir):
    return read_table(spark, data_dir, "book_passages")


def distinct_passages(passages: DataFrame, text: str = "content") -> DataFrame:
    """One row per passage_id with its number of copies and its tokens."""
    return (passages.groupBy("passage_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("author").alias("author"),
                 F.first("work").alias("work"), F.first("corpus").alias("corpus"), F.first(text).alias("_text"))
            .select("passage_id", "copies", "author", "work", "corpus", tokens(F.col("_text")).alias("tokens")))


def repeat_copies(df: DataFrame) -> DataFrame:
    """Expand each row to its number of copies (the ``copies`` column)."""
    return df.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_rep", "copies")


def label_index(passages: DataFrame) -> DataFrame:
    """(author, label, n_passages): labels 0, 1, ... by falling frequency, ties by name.

    The window runs over one row per author (the class count), not over passages."""
    counts = passages.groupBy("author").agg(F.count(F.lit(1)).alias("n_passages"))
    label = F.row_number().over(Window.orderBy(F.col("n_passages").desc(), F.col("author"))) - 1
    return counts.select("author", label.cast("double").alias("label"), "n_passages")


def _authors_array(labels: DataFrame):
    """All class labels as one array, a scalar over the (small) label table."""
    return labels.select(F.collect_list(F.struct("author", "label"))).scalar()


def bag_of_words(passages: DataFrame, size: int = VOCAB_SIZE, min_df: int = MIN_DF):
    """(distinct passages, vocabulary, term counts per distinct passage).

    The three are stored once in the shared folder: the Bayes jobs use each of them in
    several branches of their plans.  Stored term counts are a fraction of their size in memory, by
    which Spark would take them for small and send them through its driver; joins shuffle them instead."""
    docs = written(distinct_passages(passages), "passages")
    vocab = written(vocabulary(docs, size, min_df, weight="copies"), "vocabulary")
    return docs, vocab, written(term_counts(docs, vocab), "term_counts").hint("merge")


def _author_terms(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """(author, term, n): how often authors use the terms, for pairs that occur."""
    return (counts.join(docs.select("passage_id", "author", "copies"), "passage_id")
            .groupBy("author", "term").agg(F.sum(F.col("count") * F.col("copies")).alias("n")))


def bayes_parameters(passages: DataFrame, smoothing: float = SMOOTHING, size: int = VOCAB_SIZE,
                     min_df: int = MIN_DF) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes tables: (theta rows per author and term, prior rows)."""
    labels = label_index(passages)
    docs, vocab, counts = bag_of_words(passages, size, min_df)
    n_terms = vocab.select(F.count(F.lit(1))).scalar()
    grid = vocab.select("term", F.explode(_authors_array(labels)).alias("c")).select("c.author", "term")
    filled = grid.join(_author_terms(docs, counts), ["author", "term"], "left").fillna(0, subset=["n"])
    totals = Window.partitionBy("author")
    theta = filled.select("author", "term", F.log(
        (F.col("n") + F.lit(smoothing)) / (F.sum("n").over(totals) + F.lit(smoothing) * n_terms)).alias("log_value"))
    return theta, labels.select("author", _log_prior(labels, smoothing).alias("log_value"))


def _log_prior(labels: DataFrame, smoothing: float):
    """Log share of an author's passages, smoothed over the authors of ``labels``."""
    n_docs, n_authors = (labels.select(f).scalar() for f in (F.sum("n_passages"), F.count(F.lit(1))))
    return F.log((F.col("n_passages") + F.lit(smoothing)) / (n_docs + F.lit(smoothing) * n_authors))


def bayes_parameter_table(passages: DataFrame, smoothing: float = SMOOTHING, size: int = VOCAB_SIZE,
                          min_df: int = MIN_DF) -> DataFrame:
    """(author, term, log_value, value): term probabilities, and priors with NULL term."""
    theta, prior = bayes_parameters(passages, smoothing, size, min_df)
    rows = theta.select("author", "term", "log_value").unionByName(
        prior.select("author", F.lit(None).cast("string").alias("term"), "log_value"))
    return rows.withColumn("value", F.exp("log_value"))


def _likeliest_authors(passages: DataFrame, smoothing: float, size: int, min_df: int, priors: bool,
                       tie: str) -> DataFrame:
    """Per distinct passage: n_terms, and ``best`` with its likeliest author and the score.

    All terms that an author never uses share one probability.  A score is therefore what the author
    would get for as many unused terms, plus a gain for each term the author does use, and only pairs
    of author and term that occur are joined.  An author without any of the passage's terms can
    still win; the best of these depends on the passage's length alone, so it is found once a length.
    ``tie`` orders authors by a column expression; scores that differ by less than a billionth are ties.
    ``smoothing`` must be above 0.
    """
    docs, vocab, counts = bag_of_words(passages, size, min_df)
    used = written(_author_terms(docs, counts), "author-terms")
    labels = written(label_index(passages).join(used.groupBy("author").agg(F.sum("n").alias("tokens")), "author", "left")
                     .fillna(0, ["tokens"]), "authors")
    space = F.lit(smoothing) * vocab.select(F.count(F.lit(1))).scalar()
    authors = labels.select(
        "author", F.expr(tie).alias("tie"), (_log_prior(labels, smoothing) if priors else F.lit(0.0)).alias("start"),
        F.coalesce(F.log(F.lit(smoothing) / (F.col("tokens") + space)), F.lit(0.0)).alias("per_term"))

    def scored(score, author):
        return F.struct(F.round(score, 9).alias("rounded"), author["tie"].alias("tie"), author["author"].alias("author"),
                        score.alias("score"))

    rows = (docs.select("passage_id", "author", "copies")
            .join(counts.groupBy("passage_id").agg(F.sum("count").alias("n_terms")), "passage_id", "left").fillna(0, ["n_terms"]))

    # Of authors with the same start, the one that loses least per term is ahead at any length but 0.
    ahead = authors.groupBy("start").agg(F.max(F.struct("per_term", "tie", "author")).alias("a")).select("start", "a.*")
    first = authors.agg(F.max(F.struct("start", "tie", "author", "per_term")).alias("a")).select("a.*")
    rivals = ahead.unionByName(first).select(F.collect_list(F.struct("start", "per_term", "tie", "author"))).scalar()
    unused = rows.select("n_terms").distinct().withColumn("rivals", rivals).select("n_terms", F.array_max(F.transform(
        "rivals", lambda a: scored(a["start"] + F.col("n_terms") * a["per_term"], a))).alias("unused"))

    gain = F.log((F.col("n") + F.lit(smoothing)) / F.lit(smoothing))
    gains = (attach_groups(counts.select("passage_id", "term", "count"), used.select("term", F.col("author").alias("user"), gain.alias("gain")), ["term"])
             .groupBy("passage_id", "user").agg(F.sum(F.col("count") * F.col("gain")).alias("gain")))
    named = attach_groups(gains, authors.select(F.col("author").alias("user"), F.struct("*").alias("a")), ["user"])
    users = (named.join(rows.select("passage_id", "n_terms"), "passage_id").groupBy("passage_id")
             .agg(F.max(scored(F.col("a.start") + F.col("n_terms") * F.col("a.per_term") + F.col("gain"), F.col("a"))).alias("users")))
    return (rows.join(unused, "n_terms").join(users, "passage_id", "left")
            .select("passage_id", "author", "copies", "n_terms", F.greatest("unused", "users").alias("best")))


def bayes_scores(passages: DataFrame, smoothing: float = SMOOTHING, size: int = VOCAB_SIZE,
                 min_df: int = MIN_DF) -> DataFrame:
    """Winning author per passage row by log prior plus summed log term probabilities; ties go to the lower label."""
    best = _likeliest_authors(passages, smoothing, size, min_df, priors=True, tie="-label")
    return repeat_copies(best.select("passage_id", "author", F.col("best.author").alias("predicted"),
                                     F.col("best.score").alias("raw_max"), "n_terms", "copies"))


def attribute_works(passages: DataFrame, smoothing: float = SMOOTHING, size: int = VOCAB_SIZE,
                    min_df: int = MIN_DF) -> DataFrame:
    """Name the likely author of every work with a naive Bayes model of all other works.

    No model is fitted per work: a work's own passages and terms are taken out of its author's
    totals where its passages are scored, so the passages are read once for all works.  Each
    passage goes to the author with the largest score and each work to the author with most of its
    passages; ties go to the lower label.  Scores that differ by less than a billionth are ties.

    Returns author, work, attributed, n_passages, n_attributed (its passages that go to the
    attributed author) and n_right (those that go to the true one).
    """
    labels = written(label_index(passages).withColumn("label", F.col("label").cast("int")), "labels")
    docs, vocab, counts = bag_of_words(passages, size, min_df)
    n_terms, n_authors = vocab.count(), labels.count()
    own = attach_groups(docs.select("passage_id", "copies", "author", "work"), labels.select("author", "label"), ["author"])
    uses = counts.select("passage_id", "term", "count").join(own, "passage_id")

    # Occurrences of a term by author hold only the authors that use it.
    by_work = written(uses.groupBy("label", "work", "term").agg(F.sum(F.col("count") * F.col("copies")).alias("own_n")), "work-terms")
    by_term = (by_work.groupBy("term", "label").agg(F.sum("own_n").alias("n"))
               .groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("used")))
    all_labels = F.sequence(F.lit(0), F.lit(n_authors - 1))

    def less_own(total, label, taken):
        """What is left of an author's total without the work at hand."""
        return total - F.when(label == F.col("label"), taken).otherwise(0)

    logs = F.transform(all_labels, lambda a: F.col("count") * F.log(
        less_own(F.coalesce(F.try_element_at("used", a), F.lit(0)), a, F.col("own_n")) + F.lit(smoothing)))
    placed = attach_groups(attach_groups(uses, by_work, ["label", "work", "term"]), by_term, ["term"])
    sums = (placed.select("passage_id", "count", array_to_vector(logs).alias("v")).groupBy("passage_id")
            .agg(F.sum("count").alias("length"), Summarizer.sum(F.col("v")).alias("v"))
            .select("passage_id", "length", vector_to_array("v").alias("sums")))

    authors = (labels.join(by_work.groupBy("label").agg(F.sum("own_n").alias("tokens")), "label", "left").fillna(0, ["tokens"])
               .select(F.array_sort(F.collect_list(F.struct("label", "n_passages", "tokens", "author")))).scalar())
    works = (own.groupBy("label", "work").agg(F.sum("copies").alias("own_passages"))
             .join(by_work.groupBy("label", "work").agg(F.sum("own_n").alias("own_tokens")), ["label", "work"], "left")
             .fillna(0, ["own_tokens"]))
    score = F.transform(F.col("authors"), lambda a: F.struct(
        F.round(F.log(less_own(a["n_passages"], a["label"], F.col("own_passages")) + F.lit(smoothing))
                + F.coalesce(F.get("sums", a["label"]), F.lit(0.0))
                - F.coalesce("length", F.lit(0)) * F.log(less_own(a["tokens"], a["label"], F.col("own_tokens")) + F.lit(smoothing * n_terms)),
                9).alias("score"), (-a["label"]).alias("minus_label"), a["author"].alias("author")))
    decided = (attach_groups(own, works, ["label", "work"]).join(sums, "passage_id", "left").withColumn("authors", authors)
               .select("author", "work", "copies", F.array_max(score).alias("best"))
               .groupBy("author", "work", "best.minus_label", F.col("best.author").alias("found")).agg(F.sum("copies").alias("n")))
    most = F.max(F.struct("n", "minus_label", "found"))
    return (decided.groupBy("author", "work")
            .agg(most.alias("most"), F.sum("n").alias("n_passages"),
                 F.sum(F.when(F.col("found") == F.col("author"), F.col("n")).otherwise(0)).alias("n_right"))
            .select("author", "work", F.col("most.found").alias("attributed"), "n_passages", F.col("most.n").alias("n_attributed"), "n_right"))


def likelihood_classify(passages: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Highest summed count * ln p(author, term), no prior; ties go to the higher label."""
    best = _likeliest_authors(passages, smoothing, VOCAB_SIZE, MIN_DF, priors=False, tie="label")
    return repeat_copies(best.select("passage_id", F.col("best.author").alias("predicted"),
                                     F.col("best.score").alias("score"), "copies"))


def gaussian_parameters(passages: DataFrame) -> DataFrame:
    """Per author and term: mean and population variance of counts (absent = 0); plus
    one row per author with NULL term holding ln(docs / N)."""
    labels = label_index(passages)
    docs, vocab, counts = bag_of_words(passages)
    n_docs = passages.select(F.count(F.lit(1))).scalar()
    sums = (counts.join(docs.select("passage_id", "author", "copies"), "passage_id")
            .groupBy("author", "term").agg(F.sum(F.col("count") * F.col("copies")).alias("s1"),
                                           F.sum(F.col("count") * F.col("count") * F.col("copies")).alias("s2")))
    grid = vocab.select("term", F.explode(_authors_array(labels)).alias("c")).select("c.author", "term")
    d = labels.select("author", F.col("n_passages").cast("double").alias("d"))
    filled = grid.join(sums, ["author", "term"], "left").fillna(0, subset=["s1", "s2"]).join(d, "author")
    mean = F.col("s1") / F.col("d")
    stats = filled.select("author", "term", mean.alias("mean"),
                          F.greatest(F.col("s2") / F.col("d") - mean * mean, F.lit(0.0)).alias("variance"))
    priors = labels.select("author", F.lit(None).cast("string").alias("term"),
                           F.log(F.col("n_passages") / n_docs).alias("mean"),
                           F.lit(None).cast("double").alias("variance"))
    return stats.unionByName(priors)


# ---------------------------------------------------------------- Spark ML models

def featurize(docs: DataFrame, vocab_terms: list[str], labels: DataFrame) -> DataFrame:
    """Count vectors over a fixed vocabulary, and the numeric label of each author."""
    cv = CountVectorizerModel.from_vocabulary(vocab_terms, inputCol="tokens", outputCol="features")
    # There are few authors, so rows that were joined by author may all be in a few tasks.
    labelled = deal(docs.join(labels.select("author", "label"), "author"), max(1, TASK_CELLS // len(vocab_terms)),
                    max(1, WORTH_CELLS // len(vocab_terms)))
    return cv.transform(labelled)


def _terms(vocab: DataFrame) -> list[str]:
    """The vocabulary terms in index order (at most the vocabulary size)."""
    return [r.term for r in vocab.orderBy("term_index").select("term").collect()]


def _tree(depth: int, seed: int = 42) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=depth, impurity="gini", seed=seed)


def _bayes(model_type: str) -> NaiveBayes:
    return NaiveBayes(smoothing=SMOOTHING, modelType=model_type)


def _metrics(scored: DataFrame) -> dict:
    row = weighted_summary(class_metrics(scored, "label", "prediction")).first()
    return {"f1": row["weighted_f_measure"], "accuracy": row["accuracy"],
            "weighted_precision": row["weighted_precision"], "weighted_recall": row["weighted_recall"]}


def _weighted_rows(docs: DataFrame) -> DataFrame:
    """Training rows: distinct passages repeated by their copies."""
    return repeat_copies(docs)


def tree_model(passages: DataFrame, depth: int = TREE_DEPTH):
    """A depth-limited Gini tree on count vectors of all passage rows, with its training rows."""
    labels = label_index(passages)
    docs, vocab, _ = bag_of_words(passages)
    terms = _terms(vocab)
    data = featurize(_weighted_rows(docs), terms, labels).cache()
    model = _tree(depth).fit(data)
    return model, data, labels, terms


# Concurrent model fits, as CrossValidator(parallelism=...) does: every fit is still a
# distributed Spark job; several are submitted at once so small fits share the cluster.
PARALLELISM = 4


# Scores models on held-out rows: (training rows, held-out rows, settings) -> measures of each setting.
Scorer = Callable[[DataFrame, DataFrame, Sequence], dict]


def separate_fits(make: Callable) -> Scorer:
    """Fit the estimator ``make(setting)`` for every setting."""
    def score(fit_rows: DataFrame, test_rows: DataFrame, settings: Sequence) -> dict:
        with ThreadPoolExecutor(PARALLELISM) as pool:
            return dict(zip(settings, pool.map(lambda s: _metrics(make(s).fit(fit_rows).transform(test_rows)), settings)))
    return score


def _answers_by_depth(spark: SparkSession, model: DecisionTreeClassificationModel, depths: Sequence[int]) -> DataFrame:
    """(leaf, depth, prediction): what the tree answers at each leaf when it is cut at ``depth``."""
    path = fresh_path(spark, "tree")
    model.write().save(path)
    nodes = {n.id: n for n in spark.read.parquet(f"{path}/data").select("id", "prediction", "leftChild", "rightChild").collect()}
    answers, leaf, open_nodes = [], 0, [(0, [])]
    while open_nodes:
        number, above = open_nodes.pop()
        node = nodes[number]
        path_answers = [*above, node.prediction]
        if node.leftChild < 0:
            answers += [(leaf, depth, path_answers[min(depth, len(above))]) for depth in depths]
            leaf += 1
        else:
            open_nodes += [(node.rightChild, path_answers), (node.leftChild, path_answers)]
    return spark.createDataFrame(answers, "leaf int, depth int, prediction double")


def nested_trees(fit_rows: DataFrame, test_rows: DataFrame, depths: Sequence[int]) -> dict:
    """Score trees of several depths from one fit: a shallow tree is the top of the deepest one."""
    model = _tree(max(depths)).setLeafCol("leaf").fit(fit_rows)
    leaves = model.transform(test_rows).select("label", "leaf").cache()
    answers = _answers_by_depth(fit_rows.sparkSession, model, depths)
    scores = {d: _metrics(leaves.join(F.broadcast(answers.where(F.col("depth") == d)), "leaf")) for d in depths}
    leaves.unpersist()
    return scores


def _evaluate(train: DataFrame, valid: DataFrame, labels: DataFrame, ranking: list[str],
              settings: list[tuple[int, object]], score: Scorer) -> list[dict]:
    """Fit every (vocab_size, setting) on ``train`` and score on ``valid``.

    The vocabulary of size k is the first k terms of one ranking learned from ``train``
    only; the count vectors of each size are built once and shared by its settings.
    """
    by_size: dict[int, list] = {}
    for size, setting in settings:
        by_size.setdefault(size, []).append(setting)
    results = []
    for size, size_settings in by_size.items():
        terms = ranking[:size]
        if not terms:
            results += [{"size": size, "setting": s, "f1": None} for s in size_settings]
            continue
        fit_rows = featurize(_weighted_rows(train), terms, labels).cache()
        test_rows = featurize(_weighted_rows(valid), terms, labels).cache()
        results += [{"size": size, "setting": s, **m} for s, m in score(fit_rows, test_rows, size_settings).items()]
        fit_rows.unpersist()
        test_rows.unpersist()
    return results


def cross_validate(docs: DataFrame, labels: DataFrame, settings: list[tuple[int, object]], score: Scorer,
                   folds: int = 3, seed: int = FOLD_SEED) -> dict:
    """Mean weighted F1 over folds of every (vocab_size, setting); each fold learns its
    vocabulary from its own training rows."""
    with_folds = hash_folds(docs, "passage_id", folds, seed)
    largest = max(size for size, _ in settings)

    def one_fold(f):
        train = with_folds.where(F.col("fold") != f)
        valid = with_folds.where(F.col("fold") == f)
        ranking = _terms(vocabulary(train, largest, MIN_DF, weight="copies"))
        return _evaluate(train, valid, labels, ranking, settings, score)

    scores: dict = {}
    with ThreadPoolExecutor(folds) as pool:
        for fold_results in pool.map(one_fold, range(folds)):
            for r in fold_results:
                if r["f1"] is not None:
                    scores.setdefault((r["size"], r["setting"]), []).append(r["f1"])
    return {key: sum(v) / len(v) for key, v in scores.items()}


def holdout_metrics(train: DataFrame, test: DataFrame, labels: DataFrame, size: int, setting, score: Scorer) -> dict:
    """Fit on ``train`` with a vocabulary learned there and return the weighted metrics on ``test``."""
    ranking = _terms(vocabulary(train, size, MIN_DF, weight="copies"))
    return _evaluate(train, test, labels, ranking, [(size, setting)], score)[0]


def _split_docs(passages: DataFrame):
    docs = written(hash_split(distinct_passages(passages), "passage_id", 0.8, SPLIT_SEED), "split-passages")
    return docs.where(F.col("split") == "train"), docs.where(F.col("split") == "test")


def grid_search(passages: DataFrame, grid: list[tuple[int, str, object]], score: Scorer) -> DataFrame:
    """3-fold weighted F1 of every setting on a seeded 80%, best refit and scored on 20%.

    ``grid`` holds (vocab_size, setting name, setting); ``score`` fits and
    scores models.  Returns one row per setting; the best also carries its holdout metrics.
    """
    spark = passages.sparkSession
    labels = label_index(passages).cache()
    train, test = _split_docs(passages)
    means = cross_validate(train, labels, [(size, setting) for size, _, setting in grid], score)
    ranked = [(size, name, setting, means.get((size, setting))) for size, name, setting in grid]
    scored = [r for r in ranked if r[3] is not None]
    best = max(scored, key=lambda r: r[3]) if scored else None
    held = holdout_metrics(train, test, labels, best[0], best[2], score) if best else {}
    out = []
    for r in ranked:
        m = held if r is best else {}
        out.append((r[0], r[1], r[3], r is best, m.get("f1"), m.get("accuracy"), m.get("weighted_precision"),
                    m.get("weighted_recall")))
    labels.unpersist()
    return spark.createDataFrame(out, "vocab_size int, setting string, mean_cv_f1 double, best boolean, "
                                      "holdout_f1 double, holdout_accuracy double, "
                                      "holdout_weighted_precision double, holdout_weighted_recall double")


def compare_corpora(passages: DataFrame, setting, score: Scorer, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Per corpus: 80/20 split, mean 3-fold F1 on the 80%, holdout metrics on the 20%.

    Corpora are processed concurrently (each fit is a distributed job)."""
    spark = passages.sparkSession
    labels = label_index(passages).cache()
    corpora = [r.corpus for r in passages.select("corpus").distinct().orderBy("corpus").collect()]

    def one(corpus):
        train, test = _split_docs(passages.where(F.col("corpus") == corpus))
        cv = cross_validate(train, labels, [(vocab_size, setting)], score).get((vocab_size, setting))
        m = holdout_metrics(train, test, labels, vocab_size, setting, score)
        return (m.get("f1"), m.get("accuracy"), m.get("weighted_precision"), m.get("weighted_recall"), corpus, cv)

    with ThreadPoolExecutor(PARALLELISM) as pool:
        out = list(pool.map(one, corpora))
    labels.unpersist()
    return spark.createDataFrame(out, "f1 double, accuracy double, weighted_precision double, "
                                      "weighted_recall double, corpus string, mean_cv_f1 double")


# ================================================================= registered jobs

def corpus_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors and distinct works."""
    p = _passages(spark, data_dir)
    return (p.select(F.lit("author").alias("kind"), F.col("author").alias("value"))
            .unionByName(p.select(F.lit("work").alias("kind"), F.col("work").alias("value"))).distinct())


def passage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages per author and per work."""
    p = _passages(spark, data_dir)
    kinds = F.explode(F.array(F.struct(F.lit("author").alias("kind"), F.col("author").alias("value")),
                              F.struct(F.lit("work").alias("kind"), F.col("work").alias("value"))))
    return (p.select(kinds.alias("k")).groupBy("k.kind", "k.value")
            .agg(F.count(F.lit(1)).alias("n_passages")))


def work_mean_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean character length of the stemmed text per work."""
    p = _passages(spark, data_dir)
    return p.groupBy("work").agg(F.avg(F.length("content_stemmed")).alias("avg_length"),
                                 F.count("content_stemmed").alias("n_passages"))


def passage_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of every passage."""
    p = _passages(spark, data_dir)
    return p.select("passage_id", "author", tokens(F.col("content")).alias("tokens"))


def passage_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10,000 most frequent terms found in at least two passages."""
    return vocabulary(distinct_passages(_passages(spark, data_dir)), VOCAB_SIZE, MIN_DF, weight="copies")


def passage_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary terms of each passage row with their counts."""
    docs, _, counts = bag_of_words(_passages(spark, data_dir))
    rows = counts.join(docs.select("passage_id", "copies"), "passage_id")
    return repeat_copies(rows).select("passage_id", "term", "term_index", "count")


def author_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors numbered by falling passage count."""
    return label_index(_passages(spark, data_dir))


def author_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes priors and term probabilities, smoothing 0.2."""
    return bayes_parameter_table(_passages(spark, data_dir))


def author_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes winner of every passage row."""
    return bayes_scores(_passages(spark, data_dir))


def author_bayes_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author and weighted precision, recall and F1 of the naive Bayes winners."""
    scored = bayes_scores(_passages(spark, data_dir))
    report = classification_report(scored, "author", "predicted", name="author")
    return report.select(F.lit("train").alias("split"), "author", "precision", "recall", "f1", "support")


def author_likelihood_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner by summed term log-likelihood without priors."""
    return likelihood_classify(_passages(spark, data_dir))


def author_gaussian_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes means, variances and log priors."""
    return gaussian_parameters(_passages(spark, data_dir))


def authorship_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-30 Gini tree on term counts; per-author and weighted training metrics."""
    model, data, labels, _ = tree_model(_passages(spark, data_dir))
    scored = model.transform(data)
    names = labels.select(F.col("label").alias("prediction"), F.col("author").alias("predicted"))
    report = classification_report(scored.join(names, "prediction", "left"), "author", "predicted", name="author")
    out = report.select(F.lit("train").alias("split"), "author", "precision", "recall", "f1", "support",
                        F.lit(model.depth).alias("depth"), F.lit(model.numNodes).alias("nodes"))
    data.unpersist()
    return out


def authorship_term_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero feature importances of the authorship tree, named by term."""
    model, data, _, terms = tree_model(_passages(spark, data_dir))
    imp = model.featureImportances
    rows = [(terms[int(i)], int(i), float(v)) for i, v in zip(imp.indices, imp.values) if v != 0.0]
    data.unpersist()
    return spark.createDataFrame(rows, "term string, term_index int, importance double")


def tune_author_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size by depth grid, 3-fold F1, holdout metrics of the best."""
    grid = [(v, f"depth={d}", d) for v in TREE_GRID["vocab_size"] for d in TREE_GRID["depth"]]
    return grid_search(_passages(spark, data_dir), grid, nested_trees)


def tune_author_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size by naive Bayes type grid, 3-fold F1, holdout metrics of the best."""
    grid = [(v, t, t) for v in BAYES_GRID["vocab_size"] for t in BAYES_GRID["model_type"]]
    return grid_search(_passages(spark, data_dir), grid, separate_fits(_bayes))


def compare_corpora_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus holdout metrics of a depth-20 tree."""
    return compare_corpora(_passages(spark, data_dir), 20, nested_trees)


def compare_corpora_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus holdout metrics of multinomial naive Bayes with smoothing 0.2."""
    return compare_corpora(_passages(spark, data_dir), "multinomial", separate_fits(_bayes))


def passages_quoted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the passages as apostrophe-quoted CSV parts and read them back."""
    path = fresh_path(spark, "passages_csv")
    write_csv_quoted(_passages(spark, data_dir), path)
    return read_csv_quoted(spark, path, PASSAGE_SCHEMA)


def authorship_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely author of every work, by a model that has seen only the other works."""
    return attribute_works(_passages(spark, data_dir))


# ---------------------------------------------------------------- oracle SQL (DuckDB)

CORPUS_DISTINCT_SQL = """
SELECT DISTINCT 'author' AS kind, author AS value FROM book_passages
UNION SELECT DISTINCT 'work', work FROM book_passages
"""

PASSAGE_COUNTS_SQL = """
SELECT 'author' AS kind, author AS value, count(*) AS n_passages FROM book_passages GROUP BY author
UNION ALL SELECT 'work', work, count(*) FROM book_passages GROUP BY work
"""

WORK_MEAN_LENGTH_SQL = """
SELECT work, avg(length(content_stemmed)) AS avg_length, count(content_stemmed) AS n_passages
FROM book_passages GROUP BY work
"""

_TOKENS_SQL = r"""list_filter(regexp_split_to_array(lower(coalesce(content, '')), '[ \t\n\x0B\f\r!-/:-@\[-`{-~—…”„]+'), lambda t: t <> '')"""

PASSAGE_TOKENS_SQL = f"SELECT passage_id, author, {_TOKENS_SQL} AS tokens FROM book_passages"

_VOCAB_CTE = f"""
docs AS (SELECT row_number() OVER () AS doc, {_TOKENS_SQL} AS tokens FROM book_passages),
tf AS (SELECT term, count(*) AS tf FROM (SELECT unnest(tokens) AS term FROM docs) GROUP BY term),
df AS (SELECT term, count(*) AS df FROM (SELECT unnest(list_distinct(tokens)) AS term FROM docs) GROUP BY term),
vocab AS (
  SELECT tf.term, CAST(row_number() OVER (ORDER BY tf.tf DESC, tf.term) - 1 AS INTEGER) AS term_index, tf.tf, df.df
  FROM tf JOIN df ON df.term = tf.term WHERE df.df >= 2 ORDER BY tf.tf DESC, tf.term LIMIT 10000)
"""

VOCABULARY_SQL = f"WITH {_VOCAB_CTE} SELECT term, term_index, tf, df FROM vocab"

TERM_COUNTS_SQL = f"""
WITH {_VOCAB_CTE},
rows AS (SELECT row_number() OVER () AS r, passage_id, {_TOKENS_SQL} AS tokens FROM book_passages),
words AS (SELECT r, passage_id, unnest(tokens) AS term FROM rows)
SELECT w.passage_id, w.term, v.term_index, count(*) AS count
FROM words w JOIN vocab v ON v.term = w.term GROUP BY w.r, w.passage_id, w.term, v.term_index
"""

LABEL_INDEX_SQL = """
SELECT author, CAST(row_number() OVER (ORDER BY count(*) DESC, author) - 1 AS DOUBLE) AS label, count(*) AS n_passages
FROM book_passages GROUP BY author
"""

BAYES_PARAMETERS_SQL = f"""
WITH {_VOCAB_CTE},
rows AS (SELECT row_number() OVER () AS r, author, {_TOKENS_SQL} AS tokens FROM book_passages),
words AS (SELECT author, unnest(tokens) AS term FROM rows),
counts AS (SELECT w.author, w.term, count(*) AS n FROM words w JOIN vocab v ON v.term = w.term GROUP BY ALL),
authors AS (SELECT author, count(*) AS docs FROM book_passages GROUP BY author),
grid AS (SELECT a.author, v.term, coalesce(c.n, 0) AS n FROM authors a CROSS JOIN vocab v
         LEFT JOIN counts c ON c.author = a.author AND c.term = v.term),
tot AS (SELECT author, sum(n) AS tokens FROM grid GROUP BY author),
theta AS (SELECT g.author, g.term, ln((g.n + 0.2) / (t.tokens + 0.2 * (SELECT count(*) FROM vocab))) AS log_value
          FROM grid g JOIN tot t ON t.author = g.author),
prior AS (SELECT author, NULL::VARCHAR AS term,
                 ln((docs + 0.2) / ((SELECT count(*) FROM book_passages) + 0.2 * (SELECT count(*) FROM authors))) AS log_value
          FROM authors)
SELECT author, term, log_value, exp(log_value) AS value FROM (SELECT * FROM theta UNION ALL SELECT * FROM prior)
"""

PASSAGES_SQL = "SELECT passage_id, corpus, author, work, content, content_stemmed FROM book_passages"
