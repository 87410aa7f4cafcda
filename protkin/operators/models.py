"""Models trained on labelled proteins: association rules, a classifier and confidence calibration.

The rules and the classifier are tables with a row per domain and label, trained with aggregations
and applied with joins, so they scale with the domain vocabulary and need not fit on one machine.
"""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    expr,
    when,
)

from protkin.functions.labels import EC_CLASSES, ec_numbers
from protkin.operators.evaluation import leave_one_out_annotations
from protkin.operators.neighbors import Neighbors
from protkin.operators.skew import lookup_join
from protkin.scratch import save

# Pseudocount that shrinks each domain's class distribution towards the overall prior.
_SMOOTHING = 0.5
# Weights are fixed-point integers (millionths), so sums do not depend on the order of addition.
_WEIGHT_SCALE = 1_000_000


def domain_ec_rules(
    proteins: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Mine domain-to-EC-number association rules and count the proteins each would annotate."""
    label_counts = (
        proteins.select(
            "ec_number", explode(array_distinct("domains")).alias("domain_id")
        )
        .groupBy("domain_id", "ec_number")
        .count()
    )
    # After aggregation, even a frequent domain has just one row per label, so a window is safe.
    domain_window = "OVER (PARTITION BY domain_id)"
    return (
        label_counts.selectExpr(
            "*",
            f"sum(if(ec_number IS NULL, 0, count)) {domain_window} AS labelled",
            f"sum(if(ec_number IS NULL, count, 0)) {domain_window} AS would_annotate",
        )
        .withColumn("ec_number", explode(ec_numbers("ec_number")))
        .groupBy("domain_id", "ec_number", "labelled", "would_annotate")
        .agg(F.sum("count").alias("support"))
        .selectExpr(
            "domain_id",
            "ec_number",
            "support",
            "support / labelled AS confidence",
            "would_annotate",
        )
        .filter((col("support") >= min_support) & (col("confidence") >= min_confidence))
    )


def calibrate_confidence(neighbors: Neighbors) -> DataFrame:
    """Fit the probability that a propagated label is correct, non-decreasing in similarity.

    Examples are first aggregated by similarity. Similarities are ratios of set sizes, so the
    isotonic regression input stays small regardless of the number of proteins.
    """
    points = save(
        leave_one_out_annotations(neighbors)
        .groupBy("similarity")
        .agg(
            count("*").alias("examples"),
            expr("count_if(annotation = ec_number) AS correct"),
        )
        .withColumn("share", col("correct") / col("examples"))
    )
    if not points.rows:
        return points.frame.withColumnRenamed("share", "confidence")
    regression = IsotonicRegression(
        featuresCol="similarity",
        labelCol="share",
        weightCol="examples",
        predictionCol="confidence",
    )
    return regression.fit(points.frame).transform(points.frame).drop("share")


@dataclass(frozen=True)
class ClassModel:
    """A naive Bayes classifier for the top-level enzyme class.

    Attributes:
        priors: one row with ``examples``, an array of training counts in class order.
        weights: per ``domain_id``, an array of per-class log likelihood ratios (``evidence``).
    """

    priors: DataFrame
    weights: DataFrame


def train_class_model(examples: DataFrame) -> ClassModel:
    """Train the classifier on rows with a set of ``domains`` and a ``true_class``."""
    class_counts = array(*(expr(f"count_if(true_class = {c})") for c in EC_CLASSES))
    priors = examples.agg(class_counts.alias("examples"))
    array_sum = "aggregate({}, 0L, (total, count) -> total + count)".format
    evidence = f"""zip_with(holders, examples, (of_domain, of_class) -> bigint({_WEIGHT_SCALE} * ln(
        (try_divide(of_domain * all_examples, of_class) + {_SMOOTHING}D)
        / (all_holders + {_SMOOTHING}D))))"""
    weights = (
        examples.select("true_class", explode("domains").alias("domain_id"))
        .groupBy("domain_id")
        .agg(class_counts.alias("holders"), count("*").alias("all_holders"))
        .withColumn("examples", priors.scalar())
        .withColumn("all_examples", expr(array_sum("examples")).cast("double"))
        .selectExpr("domain_id", f"{evidence} AS evidence")
    )
    return ClassModel(priors, weights)


def predict_classes(model: ClassModel, proteins: DataFrame) -> DataFrame:
    """Return ``proteins`` with a ``predicted_class`` in place of their non-empty ``domains`` set.

    Only classes seen in training are predicted. Proteins with no known domain fall back to the
    majority class.
    """
    passthrough_columns = proteins.drop("domains").columns
    occurrences = proteins.select(
        *passthrough_columns, explode("domains").alias("domain_id")
    )
    evidence_sums = (
        expr(f"coalesce(sum(evidence[{i}]), 0)") for i in range(len(EC_CLASSES))
    )
    # An unseen class has a count of 0, and ln(0) is null, which sorts below every score.
    scores = ", ".join(
        f"struct(ln(examples[{i}]) + evidence[{i}] / {_WEIGHT_SCALE} score, {c} class)"
        for i, c in enumerate(EC_CLASSES)
    )
    return (
        lookup_join(occurrences, model.weights, "domain_id", how="left")
        .groupBy(*passthrough_columns)
        .agg(array(*evidence_sums).alias("evidence"))
        .withColumn("examples", model.priors.scalar())
        .withColumn("best", expr(f"greatest({scores})"))
        .selectExpr(
            *passthrough_columns,
            "if(best.score IS NULL, NULL, best.class) AS predicted_class",
        )
    )


def class_accuracy_aggregates() -> dict[str, Column]:
    """Return aggregates for the labelled prediction count and overall and per-class accuracy."""
    is_correct = (col("predicted_class") == col("true_class")).cast("int")
    class_accuracies = {
        f"accuracy_in_class_{c}": avg(when(col("true_class") == c, is_correct))
        for c in EC_CLASSES
    }
    return {
        "tested": count("true_class"),
        "accuracy": avg(is_correct),
        **class_accuracies,
    }
