"""Jobs to train, evaluate and publish the main enzyme class model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, isnotnull, substring

from protkin.functions.labels import ec_class
from protkin.jobs.reports import Report, publish_report
from protkin.operators import models
from protkin.operators.models import ClassModel
from protkin.operators.proteins import entries_to_proteins
from protkin.scratch import materialize
from protkin.sources.store import Commit, Snapshot, TableStore

PRIORS = "class_priors"
WEIGHTS = "class_weights"
PREDICTIONS = "class_predictions"

# Labelled proteins whose accession ends with one of these suffixes are held out for testing.
HOLDOUT_SUFFIXES = ("0", "1")


def load_model(snapshot: Snapshot) -> ClassModel:
    """Load the model published by :func:`train_and_predict`."""
    return ClassModel(snapshot.read(PRIORS), snapshot.read(WEIGHTS))


def train_and_predict(entries: DataFrame, store: TableStore) -> Report:
    """Train a model and publish it with its predictions for holdout and unlabelled proteins.

    Reports overall and per-class accuracy on the holdout set.
    """
    is_holdout = substring("protein_id", -1, 1).isin(*HOLDOUT_SUFFIXES)
    is_train = isnotnull("true_class") & ~is_holdout
    proteins = _domain_sets_with_classes(entries)
    model = models.train_class_model(proteins.filter(is_train))
    with store.commit() as commit:
        commit.replace_all({PRIORS: model.priors, WEIGHTS: model.weights})
        return _publish_predictions(
            load_model(commit), proteins.filter(~is_train), commit
        )


def predict(model: ClassModel, entries: DataFrame, store: TableStore) -> Report:
    """Publish a saved model's predictions for all proteins with domains and report its accuracy."""
    with store.commit() as commit:
        return _publish_predictions(model, _domain_sets_with_classes(entries), commit)


def _domain_sets_with_classes(entries: DataFrame) -> DataFrame:
    proteins = entries_to_proteins(entries).select(
        "protein_id",
        ec_class("ec_number").alias("true_class"),
        array_distinct("domains").alias("domains"),
    )
    return materialize(proteins).filter("size(domains) > 0")


def _publish_predictions(
    model: ClassModel, proteins: DataFrame, commit: Commit
) -> Report:
    predictions = models.predict_classes(model, proteins)
    metrics = commit.replace(
        PREDICTIONS, predictions, **models.class_accuracy_aggregates()
    )
    return publish_report(
        commit, "predict_classes", predictions=metrics.pop("rows"), **metrics
    )
