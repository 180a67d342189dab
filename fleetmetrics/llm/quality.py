"""Text quality by a sparse ensemble of rules over text statistics.

Small regression trees are grown on statistics of labelled texts. Every path from a root is
a rule, a conjunction of limits on statistics; a logistic model with an L1 penalty keeps
the few rules that matter. The fitted model is a Spark column expression, so scoring needs
no Python: rules can be read, reviewed and kept in SQL.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm.labelled import fitting_rows, held_out

FOLDS, HELD_OUT = 5, 0
CUT = 0.3

#: At most so many documents of each class are used for fitting.
FIT_ROWS = 3000

TREES = 24
DEPTH = 3
LEAST_ROWS = 8
PENALTY = 2e-3

#: A rule: limits as (statistic, whether it lies above, limit).
Rule = tuple[tuple[str, bool, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text, zero where it is null or empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    spaces = F.regexp_count(text, F.lit(r"[ \n\t]+")) + 1
    lines = F.split(text, "\n")
    return {
        "chars": F.length(text).cast("double"),
        "chars_per_word": F.length(text) / spaces,
        "capital_words": F.regexp_count(text, F.lit(r"[A-Z]{2}[^ \n]*")) / spaces,
        "capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}{3,}")) / spaces,
        "symbol_runs": F.regexp_count(text, F.lit(r"[#$%&*!?=_~^]{2,}")) / spaces,
        "bars": F.regexp_count(text, F.lit(r"\|")) / spaces,
        "digit_runs": F.regexp_count(text, F.lit(r"[0-9]+")) / spaces,
        "stops": F.regexp_count(text, F.lit(r"[.!?]")) / spaces,
        "other_marks": F.regexp_count(text, F.lit(r"[<>{}\[\]\\/@;:]")) / spaces,
        "repeated_words": F.regexp_count(text, F.lit(r"(?<![^ \n])([^ \n]++) \1(?![^ \n])")) / spaces,
        "lines": F.size(lines) / spaces,
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
        "bytes_per_char": F.octet_length(text) / chars,
    }


@dataclass
class RuleModel:
    rules: list[Rule]
    weights: list[float]
    bias: float

    def score(self, statistics_of: dict[str, Column]) -> Column:
        """Probability of good quality, as a column over the named statistics."""
        logit = F.lit(self.bias)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            holds = F.lit(True)
            for name, above, limit in rule:
                holds &= statistics_of[name] > limit if above else statistics_of[name] <= limit
            logit += F.when(holds, F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def _grow(values: np.ndarray, target: np.ndarray, names: list[str], random, path: Rule = ()) -> tuple[list[Rule], np.ndarray]:
    """Rules of one regression tree, and its predictions."""
    found, best = None, 1e-9
    if len(path) < DEPTH and len(target) >= 2 * LEAST_ROWS:
        for k in random.choice(len(names), max(2, len(names) // 2), replace=False):
            order = np.argsort(values[:, k], kind="stable")
            x, total = values[order, k], np.cumsum(target[order])
            n = np.arange(1, len(x))
            allowed = (x[1:] > x[:-1]) & (n >= LEAST_ROWS) & (len(x) - n >= LEAST_ROWS)
            gain = np.where(allowed, total[:-1] ** 2 / n + (total[-1] - total[:-1]) ** 2 / (len(x) - n), -np.inf)
            gain -= total[-1] ** 2 / len(x)
            if gain.max() > best:
                at = int(gain.argmax())
                found, best = (k, float((x[at] + x[at + 1]) / 2)), gain.max()
    if not found:
        return [], np.full(len(target), target.mean())
    k, limit = found
    rules, predicted, above = [], np.empty(len(target)), values[:, k] > limit
    for side in (False, True):
        rule = (*path, (names[k], side, limit))
        deeper, predicted[above == side] = _grow(values[above == side], target[above == side], names, random, rule)
        rules += [rule, *deeper]
    return rules, predicted


def _holds(rule: Rule, values: np.ndarray, names: list[str]) -> np.ndarray:
    return np.all([(values[:, names.index(n)] > limit) == above for n, above, limit in rule], axis=0)


def fit_rules(values: np.ndarray, labels: np.ndarray, names: list[str], share: float, seed: int = 5) -> RuleModel:
    """Boosted trees for the rules, then proximal gradient steps for the weights.

    ``share`` is the share of ones among all labels, which the sample need not keep.
    """
    random = np.random.default_rng(seed)
    seen = labels.mean()
    if seen in (0.0, 1.0):
        return RuleModel([], [], float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    logit, rules = np.full(len(labels), np.log(seen / (1 - seen))), {}
    for _ in range(TREES):
        part = random.random(len(labels)) < 0.7
        found, _ = _grow(values[part], (labels - 1 / (1 + np.exp(-logit)))[part], names, random)
        matrix = np.stack([_holds(r, values, names) for r in found], axis=1).astype(float) if found else np.zeros((len(labels), 0))
        residual = labels - 1 / (1 + np.exp(-logit))
        # Each row moves by the mean residual of the deepest rule that holds for it.
        deepest = np.full(len(labels), -1)
        for k in np.argsort([len(r) for r in found], kind="stable"):
            deepest[matrix[:, k] > 0] = k
        for k in set(deepest) - {-1}:
            logit[deepest == k] += 2 * residual[deepest == k].mean()
        rules |= {r: None for r in found}
    rules = list(rules)
    matrix = np.stack([_holds(r, values, names) for r in rules], axis=1).astype(float) if rules else np.zeros((len(labels), 0))
    mean = matrix.mean(axis=0)
    centred = matrix - mean
    weights = np.zeros(len(rules))
    bias, ahead, ahead_bias, pace = float(np.log(seen / (1 - seen))), weights, float(np.log(seen / (1 - seen))), 1.0
    rate = 1 / (0.25 * (np.linalg.norm(centred, 2) ** 2 / len(labels) + 1)) if rules else 1.0
    for _ in range(600):
        error = 1 / (1 + np.exp(-(centred @ ahead + ahead_bias))) - labels
        moved = ahead - rate * (centred.T @ error) / len(labels)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * PENALTY, 0)
        moved_bias = ahead_bias - rate * error.mean()
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = moved + (pace - 1) / next_pace * (moved - weights)
        ahead_bias = moved_bias + (pace - 1) / next_pace * (moved_bias - bias)
        weights, bias, pace = moved, moved_bias, next_pace
    kept = np.flatnonzero(np.abs(weights) > 1e-6)
    bias = bias - float(mean @ weights) + np.log(share / (1 - share)) - np.log(seen / (1 - seen))
    return RuleModel([rules[k] for k in kept], [float(weights[k]) for k in kept], float(bias))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> RuleModel:
    """Fit on the statistics of at most ``most`` documents of each class."""
    sample, share = fitting_rows(docs.select("doc_id", "text"), labels, "quality", FOLDS, HELD_OUT, most)
    columns = statistics(F.col("text"))
    rows = sample.select("doc_id", F.col("_label").cast("double").alias("_label"), *(c.alias(n) for n, c in columns.items())).toPandas()
    rows = rows.sort_values(["doc_id", "chars"])
    if not len(rows):
        return RuleModel([], [], 0.0)
    return fit_rules(rows[list(columns)].to_numpy(float), rows["_label"].to_numpy(), list(columns), share)


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``doc_id, score`` per row. A null text scores as the empty one; other columns are ignored."""
    used = {name for rule in model.rules for name, _, _ in rule}
    columns = {n: c for n, c in statistics(F.col("text")).items() if n in used}
    measured = docs.select("doc_id", F.struct(F.lit(0).alias("_"), *(c.alias(n) for n, c in columns.items())).alias("s"))
    return measured.select("doc_id", model.score({n: F.col(f"s.{n}") for n in columns}).alias("score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every stored document, and whether fitting could have seen it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"),
    )
