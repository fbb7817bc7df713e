"""Text quality scored by a sparse ensemble of rules, compiled into column expressions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import Scratch
from quarry.sources.tables import load

Rule = tuple[tuple[str, str, float], ...]  # conditions (statistic, "<=" or ">", threshold)


def statistics(text: Column) -> dict[str, Column]:
    """What the rules may test: shares of characters and words of the whole text; null is empty."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")

    def share(character: str) -> Column:
        return (F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))) / length

    return {
        "length": F.log1p(F.length(text).cast("double")),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / length,
        "digits": F.regexp_count(text, F.lit("[0-9]")) / length,
        "symbols": F.regexp_count(text, F.lit("[#$%&*<>=_~^]")) / length,
        "exclamations": share("!"),
        "bars": share("|"),
        "lines": share("\n"),
        "word_length": length / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
    }


def _paths(node, names: list[str], conditions: Rule = ()) -> list[Rule]:
    """Every path from the root of a fitted tree to a deeper node, as a conjunction."""
    found = [conditions] if conditions else []
    if node.subtreeDepth():
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        found += _paths(node.leftChild(), names, (*conditions, (name, "<=", threshold)))
        found += _paths(node.rightChild(), names, (*conditions, (name, ">", threshold)))
    return found


def holds(rule: Rule) -> Column:
    """A rule as a condition on the columns of :func:`statistics`."""
    return reduce(and_, [F.col(name) <= at if sign == "<=" else F.col(name) > at for name, sign, at in rule])


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> tuple[dict[Rule, float], float]:
    """Weights of the rules that tell ``label`` 1 from 0, and the intercept of their log odds.

    ``labelled`` holds the columns of :func:`statistics` and ``label``. Small trees supply the rules; a
    logistic regression with an L1 penalty keeps few of them. With one class only, or no rows,
    there are no rules and the intercept stands for what is known.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return {}, 0.0 if not counts else 4.0 if 1 in counts else -4.0
    names = [c for c in labelled.columns if c != "label"]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(vectors)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), names)))
    if not rules:
        return {}, 0.0
    tested = labelled.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40, standardization=False).fit(tested)
    weights = {rule: w for rule, w in zip(rules, fitted.coefficients.toArray().tolist()) if w}
    return weights, float(fitted.intercept)


def score(weights: dict[Rule, float], intercept: float) -> Column:
    """The rules as one expression between 0 and 1 over the columns of :func:`statistics`."""
    odds = sum((F.when(holds(rule), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in weights.items()), F.lit(intercept))
    return 1 / (1 + F.exp(-odds))


def document_quality(spark: SparkSession, data_dir: str, sample: int = 20_000, least: float = 0.3) -> DataFrame:
    """A quality score for every document, learnt from about ``sample`` labelled ones.

    A fifth of the documents is held out. A score of ``least`` or more predicts good quality.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    labels = load(spark, data_dir, "labels").where(F.col("quality").isNotNull() & ~held_out).select(
        "doc_id", F.col("quality").cast("double").alias("label"))
    share = min(1.0, sample / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)
    measured = docs.where(chosen).select("doc_id", *[c.alias(n) for n, c in statistics(F.col("text")).items()])
    known = Scratch(spark).save(measured.join(labels.where(chosen), "doc_id").drop("doc_id"))
    weights, intercept = fit_rules(known)
    scored = docs.select("doc_id", *[c.alias(n) for n, c in statistics(F.col("text")).items()]).select(
        "doc_id", held_out.alias("held_out"), score(weights, intercept).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
