"""Document quality by a sparse ensemble of rules over text statistics.

A random forest is grown on statistics of labelled documents. Every path from a root to
a node is a conjunction of thresholds: a rule. An L1-penalised logistic regression weighs
the rules and drops most of them. The rest become one Spark column expression, so scoring
is a plain projection over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.mixing import word_count
from marquee.llm.storage import written

#: A condition: statistic, whether it must be above the threshold (else at most), threshold.
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are 0 for NULL and empty texts."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = word_count(text)
    share = lambda others: F.length(F.regexp_replace(text, others, "")) / chars
    distinct = F.size(F.array_distinct(F.split(F.lower(text), r"\s++")))
    return {
        "words": words.cast("double"),
        "word_length": F.length(text) / F.greatest(words, F.lit(1)),
        "distinct_words": F.when(words > 0, distinct / words).otherwise(0.0),
        "capitals": share(r"\P{Lu}++"),
        "digits": share(r"[^0-9]++"),
        "stops": share(r"[^.,;:?]++"),
        "symbols": share(r"[\p{L}\p{M}\p{N}\s.,;:?'\"()-]++"),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability of label 1 over columns named like the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (F.col(n) > t if above else F.col(n) <= t for n, above, t in rule))


def _paths(node, names: list[str], so_far: Rule = ()) -> set[Rule]:
    """Rules of a tree node of Spark ML and of all nodes below it."""
    found = {so_far} if so_far else set()
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, threshold = names[split.featureIndex()], float(split.threshold())
        found |= _paths(node.leftChild(), names, (*so_far, (name, False, threshold)))
        found |= _paths(node.rightChild(), names, (*so_far, (name, True, threshold)))
    return found


def fit_rules(examples: DataFrame, names: list[str], trees: int = 12, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit rules on rows of ``label`` (0 or 1) and the named statistics.

    ``examples`` should be a bounded sample. With one label only, the model is a constant
    near that label; with no rows, it is one half.
    """
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel({0: -4.0, 1: 4.0}.get(next(iter(counts), None), 0.0), ())
    data = examples.select(F.col("label").cast("double").alias("label"), *names,
                           array_to_vector(F.array(*names)).alias("statistics"))
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=trees, maxDepth=depth,
                                    featureSubsetStrategy="onethird", seed=seed).fit(data)
    rules = sorted(set().union(*(_paths(tree._java_obj.rootNode(), names) for tree in forest.trees)))
    fired = F.array(*(holds(rule).cast("double") for rule in rules))
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=50,
                               standardization=False).fit(data.select("label", array_to_vector(fired).alias("rules")))
    weights = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w]
    return RuleModel(float(lasso.intercept), tuple(weights))


def quality_scores(docs: DataFrame, labels: DataFrame, may_learn: Column, max_examples: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score every whole text; 1 is good.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1; other rows are ignored). Learns from
    at most ``max_examples`` labelled documents for which ``may_learn``, an expression over
    the id, holds, taken in the order of a hash of the id. Only statistics of the text enter the score. Returns the
    id and ``score``, a row per row of ``docs``.
    """
    statistics = text_statistics(F.col(text_col))
    rows = written(docs.select(F.col(id_col), *(c.cast("double").alias(n) for n, c in statistics.items())),
                   "text-statistics")
    known = (labels.where(may_learn & F.col(label_col).isin(0, 1))
             .select(id_col, F.col(label_col).alias("label")).dropDuplicates([id_col])
             .orderBy(F.xxhash64(id_col), id_col).limit(max_examples))
    examples = written(rows.join(known, id_col).coalesce(4), "labelled-statistics")
    model = fit_rules(examples, list(statistics))
    return rows.select(id_col, model.score().alias("score"))
