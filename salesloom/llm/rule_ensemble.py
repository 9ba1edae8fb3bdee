"""A quality classifier made of a few weighted rules.

Small trees are grown on text statistics of labelled documents. Every path
from a root to a node is a rule, a conjunction of limits on statistics. A lasso
logistic regression keeps the rules that help, and those become one Spark
column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

STATISTICS = [
    "log_chars", "log_words", "word_bytes", "upper", "digits", "symbols", "shouts", "punctuation",
    "beyond_ascii", "distinct_words", "repeated_lines", "line_words",
]
UPPER = list(range(65, 91))
DIGITS = list(range(48, 58))
SYMBOLS = list(b"#*$%&|<>{}[]=_~^\\/")
PUNCTUATION = list(b".,;:")


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values of STATISTICS; all 0 for a text without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    inked = sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    share = lambda codes: float(counts[codes].sum()) / inked
    return (
        float(np.log1p(len(data))), float(np.log1p(len(words))), inked / len(words), share(UPPER),
        share(DIGITS), share(SYMBOLS), share([33, 63]), share(PUNCTUATION), share(slice(128, 256)),
        len(set(words)) / len(words), 1 - len(set(lines)) / len(lines), len(words) / len(lines))


@F.arrow_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def _statistics(texts: pa.Array) -> pa.Array:
    rows = np.array([text_statistics(t.as_py()) for t in texts], np.float64).reshape(len(texts), len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], STATISTICS)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the STATISTICS of every whole text."""
    return docs.select(F.col(id_col).alias("doc_id"), _statistics(F.col(text_col)).alias("s")).select("doc_id", "s.*")


@dataclass(frozen=True)
class Rule:
    """Holds when every statistic is at most, or else above, its limit."""

    limits: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(and_, [F.col(s) <= v if below else F.col(s) > v for s, below, v in self.limits])


def tree_rules(description: str) -> list[Rule]:
    """The rule of every node below the roots in an ensemble's printed trees."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, bool, float]]] = []
    for line in description.splitlines():
        if split := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(split[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, (STATISTICS[int(split[2])], split[3] == "<=", float(split[4]))))
            rules[Rule(tuple(limit for _, limit in path))] = None
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(rules)


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability of label 1, over the columns STATISTICS."""
        total = reduce(lambda a, b: a + b, [F.when(rule.column(), w).otherwise(0.0) for rule, w in self.weights],
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_rules(
    labelled: DataFrame, fit_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 7,
) -> RuleEnsemble:
    """Learn from columns STATISTICS, doc_id and label (0 or 1).

    About ``fit_rows`` rows are used at most, chosen by a hash of their id.
    With one label only, the score is that label's share smoothed towards a
    half; without any labelled row it is a half.
    """
    labelled = labelled.where("label is not null")
    count = labelled.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, fit_rows / max(1, count)))
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(
        labelled.where(chosen).withColumn("label", F.col("label").cast("double"))).cache()
    used, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, used):
        rows.unpersist()
        return RuleEnsemble(float(np.log((positive + 1) / (used - positive + 1))), ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(rows)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        rows.unpersist()
        return RuleEnsemble(float(np.log(positive / (used - positive))), ())
    held = rows.select("label", array_to_vector(F.array(*[r.column().cast("double") for r in rules])).alias("features")).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    rows.unpersist()
    held.unpersist()
    return RuleEnsemble(float(lasso.intercept), tuple(
        (rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w))
