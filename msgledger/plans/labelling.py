"""Jobs that run before and after a labelling session."""

from pyspark.sql import DataFrame

from msgledger.operators.clustering import (
    Model,
    assign_clusters,
    select_cluster_representatives,
)
from msgledger.operators.labels import (
    LabelledModel,
    carry_labels_forward,
    label_clusters,
)
from msgledger.operators.prepare import filter_transactions
from msgledger.session import materialize
from msgledger.sources.csv_files import read_representatives, write_csv
from msgledger.sources.models import save_labels


def export_representatives(messages: DataFrame, model: Model, path: str) -> DataFrame:
    """Write one example transaction per cluster as CSV, and return the examples."""
    assigned = assign_clusters(filter_transactions(messages), model)
    write_csv(select_cluster_representatives(assigned), path)
    return read_representatives(messages.sparkSession, path)


def apply_answers(
    answers: DataFrame, model: Model, representatives_path: str, labels_path: str
) -> DataFrame:
    """Overwrite a model's labels with ``answers`` and return the labelled representatives."""
    representatives = read_representatives(answers.sparkSession, representatives_path)
    labelled = label_clusters(representatives, answers)
    save_labels(LabelledModel(model, labelled), labels_path)
    return labelled


def propose_labels(
    messages: DataFrame, current: LabelledModel, successor: Model, labels_path: str
) -> DataFrame:
    """Save labels for ``successor`` based on the current categories, and return the votes."""
    votes = materialize(
        carry_labels_forward(filter_transactions(messages), current, successor)
    )
    save_labels(LabelledModel(successor, votes), labels_path)
    return votes
