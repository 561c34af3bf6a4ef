"""Quality as a sparse ensemble of rules over text statistics.

Small trees are grown on labelled documents; every path from a root is a rule,
a conjunction of thresholds.  Lasso logistic regression keeps the few rules
that matter, and these become a Spark column expression, so scoring runs in
the scan and can be read by people.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import held_out, labelled_sample, table

PER_CLASS = 5_000
TREES = 40
DEPTH = 3
PENALTY = 0.002
FOLDS, HELD_OUT = 3, 1
STATISTICS = ("log_words", "word_chars", "capitals", "symbols", "digits", "breaks", "repeats")

# A conjunction of (statistic, above, threshold).
Rule = tuple[tuple[int, bool, float], ...]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with an array ``statistics``, in the order of ``STATISTICS``, of whole texts.

    ``repeats`` is the share of words that equal the word before.  All are 0
    for null and blank texts.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.split(text, r"\s+")
    same = F.size(F.filter(F.zip_with(F.col("_words"), F.slice("_words", F.lit(2), F.size("_words")), lambda a, b: a == b), lambda x: x))
    counted = docs.withColumn("_words", words).withColumns({
        "_chars": F.length(text), "_size": F.size("_words"), "_repeats": same,
        "_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")), "_symbols": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"()-]")),
        "_digits": F.regexp_count(text, F.lit("[0-9]")), "_breaks": F.regexp_count(text, F.lit("\n"))})
    size, chars = F.col("_size").cast("double"), F.greatest("_chars", F.lit(1)).cast("double")
    blank = F.length(F.btrim(text, F.lit(" \t\n\r"))) == 0
    values = [F.log2(size), chars / size, F.col("_capitals") / chars, F.col("_symbols") / chars, F.col("_digits") / chars,
              F.col("_breaks") / size, F.col("_repeats") / size]
    return (counted.withColumn("statistics", F.when(blank, F.array(*[F.lit(0.0)] * len(values))).otherwise(F.array(*values)))
            .drop("_words", "_chars", "_size", "_repeats", "_capitals", "_symbols", "_digits", "_breaks"))


def _paths(x: np.ndarray, y: np.ndarray, rows: np.ndarray, depth: int, path: Rule, random: np.random.Generator) -> list[Rule]:
    """Rules of a tree grown on ``rows``, by the largest fall in squared error."""
    here = [path] if path else []
    if not depth or len(rows) < 20 or y[rows].min() == y[rows].max():
        return here
    best = (1e-9, 0, 0.0)
    for feature in random.permutation(x.shape[1])[:max(2, x.shape[1] * 2 // 3)]:
        values = x[rows, feature]
        cuts = np.unique(np.quantile(values, np.linspace(0.02, 0.98, 33)))
        cuts = (cuts[1:] + cuts[:-1]) / 2
        if not cuts.size:
            continue
        above = values[:, None] > cuts
        n, ones = above.sum(axis=0), (above & (y[rows, None] == 1)).sum(axis=0)
        rest, total = len(rows) - n, (y[rows] == 1).sum()
        gain = np.where((n > 4) & (rest > 4), ones**2 / np.maximum(n, 1) + (total - ones)**2 / np.maximum(rest, 1) - total**2 / len(rows), 0)
        if gain.max() > best[0]:
            best = (gain.max(), int(feature), float(cuts[gain.argmax()]))
    if best[0] <= 1e-9:
        return here
    _, feature, cut = best
    above = x[rows, feature] > cut
    return here + [r for side in (True, False) for r in _paths(x, y, rows[above == side], depth - 1, (*path, (feature, side, cut)), random)]


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.all([(x[:, f] > cut) == above for f, above, cut in rule], axis=0)


@dataclass(frozen=True)
class RuleModel:
    bias: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: Column) -> Column:
        """Probability of label 1 as a column expression."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for feature, above, cut in rule:
                holds = holds & ((statistics[feature] > cut) if above else (statistics[feature] <= cut))
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, seed: int = 7) -> RuleModel:
    """Grow rules and weigh them.  Both labels weigh alike.

    Without examples of both labels the score is the smoothed share of label 1.
    """
    counts = np.bincount(y.astype(int), minlength=2)
    if not counts.all():
        return RuleModel(float(np.log((counts[1] + 1) / (counts[0] + 1))), ())
    random = np.random.default_rng(seed)
    rules = list(dict.fromkeys(r for _ in range(TREES) for r in _paths(x, y, random.choice(len(y), len(y) // 2 + 1), DEPTH, (), random)))
    holds = np.stack([_holds(r, x) for r in rules], axis=1).astype(float) if rules else np.zeros((len(y), 0))
    share = (len(y) / (2 * counts))[y.astype(int)] / len(y)
    data = np.c_[np.ones(len(y)), holds]
    weights = ahead = np.zeros(data.shape[1])
    rate = 4 / np.linalg.eigvalsh((data * share[:, None]).T @ data)[-1]
    for step in range(1, 2001):
        slope = data.T @ (share * (1 / (1 + np.exp(-data @ ahead)) - y))
        moved = ahead - rate * slope
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        ahead, weights = moved + (step - 1) / (step + 2) * (moved - weights), moved
    kept = tuple((r, float(w)) for r, w in zip(rules, weights[1:]) if w)
    return RuleModel(float(weights[0]), kept)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> RuleModel:
    """A model of ``labels.quality`` from at most ``per_class`` documents of each label that are not held out."""
    sample = labelled_sample(docs, labels, "quality", per_class, ~held_out(FOLDS, HELD_OUT))
    rows = sorted((tuple(r["statistics"]), r["y"]) for r in with_statistics(sample).select("statistics", "y").collect())
    return fit(np.array([r[0] for r in rows]).reshape(-1, len(STATISTICS)), np.array([r[1] for r in rows], int))


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``, by its text alone."""
    model = fit_quality(docs, labels, per_class)
    scored = with_statistics(docs.select("doc_id", "text")).withColumn("score", model.score(F.col("statistics")))
    return scored.select("doc_id", held_out(FOLDS, HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject."""
    model = fit_quality(docs, labels, per_class)
    scored = with_statistics(docs.select(F.struct(*docs.columns).alias("_row"), "text"))
    # A filter on a generated column is not pushed down, where it would compute the statistics once a condition.
    good = F.explode(F.array(model.score(F.col("statistics")) >= 0.5)).alias("_good")
    return scored.select("_row", good).where("_good").select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
