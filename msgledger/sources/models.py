"""Save and load models and their label files."""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from msgledger.operators.clustering import Model
from msgledger.operators.features import FeatureOptions, FeatureSpace, SenderIndex
from msgledger.operators.labels import LabelledModel, label_last_wins
from msgledger.session import create_local_dataframe
from msgledger.sources.csv_files import publish_csv, read_csv_in_order
from msgledger.sources.locations import Location
from msgledger.sources.versions import VersionedFolder

_PARAMETERS_FILE = "parameters.json"
_SENDERS_FOLDER = "senders"
_SENDERS_SCHEMA = "sender string, sender_index bigint"
_LABELS_SCHEMA = "cluster int, label string"


def save_model(model: Model, path: str) -> None:
    """Write all artifacts needed for scoring to a new folder; fails if ``path`` exists."""
    space = model.space
    folder = Location(space.senders.table.sparkSession, path)
    folder.require_absent()
    space.senders.table.write.parquet((folder / _SENDERS_FOLDER).path)
    parameters = {
        "options": asdict(space.options),
        "n_senders": space.senders.size,
        "terms": space.terms,
        "idf": space.idf.tolist(),
        "scales": space.scales.tolist(),
        "centres": model.centres.tolist(),
    }
    # Written last, so that a partially saved model cannot be loaded.
    (folder / _PARAMETERS_FILE).create_text(json.dumps(parameters))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``. The sender table is read lazily."""
    folder = Location(spark, path)
    if not (folder / _PARAMETERS_FILE).exists():
        raise FileNotFoundError(f"{path} holds no saved model")
    parameters = json.loads((folder / _PARAMETERS_FILE).read_text())
    senders = spark.read.schema(_SENDERS_SCHEMA).parquet(
        (folder / _SENDERS_FOLDER).path
    )
    space = FeatureSpace(
        FeatureOptions(**parameters["options"]),
        SenderIndex(senders, parameters["n_senders"]),
        parameters["terms"],
        np.array(parameters["idf"]),
        np.array(parameters["scales"]),
    )
    return Model(space, np.array(parameters["centres"]))


def load_model_from_table(saved_models: DataFrame, name: str) -> Model:
    """Load a model by name from a table of saved models."""
    model_df = saved_models.filter(col("model_name") == name)
    model_row = model_df.withColumn("senders", size("senders")).first()
    if model_row is None:
        raise LookupError(f"there is no saved model named {name!r}")
    senders = model_df.select(posexplode("senders")).select(
        col("col").alias("sender"), col("pos").cast("long").alias("sender_index")
    )
    space = FeatureSpace(
        FeatureOptions(tokens=model_row.token_mode),
        SenderIndex(senders, model_row.senders),
        [entry.term for entry in model_row.terms],
        np.array([entry.idf for entry in model_row.terms]),
        np.array(model_row.scales),
    )
    return Model(space, np.array(model_row.centres))


def save_labels(labelled: LabelledModel, path: str) -> None:
    """Publish ``cluster,label`` as a new single-file CSV version with the model's fingerprint."""
    labels = labelled.labels.select("cluster", "label")
    sorted_labels = labels.repartition(1).sortWithinPartitions("cluster")
    publish_csv(sorted_labels, path, overwrite=True, model=labelled.model.fingerprint)


def load_labels(spark: SparkSession, path: str, model: Model) -> LabelledModel:
    """Load saved or manually maintained labels, keeping the last line for each cluster.

    Labels saved for a different model are rejected. At most one label per cluster is collected
    eagerly, so that editing the file cannot affect a running stream.
    """
    current_version = VersionedFolder(spark, path).current
    if current_version and current_version.notes.get("model") != model.fingerprint:
        raise ValueError(f"the labels in {path} name the clusters of another model")
    lines = read_label_lines(spark, path).filter(model.has_cluster())
    labels = label_last_wins(lines).collect()
    return LabelledModel(model, create_local_dataframe(spark, labels, _LABELS_SCHEMA))


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a label file as ``cluster, label, line_no``."""
    return read_csv_in_order(spark, path, _LABELS_SCHEMA, "line_no")


def load_labelled_model(
    spark: SparkSession, model_path: str, labels_path: str
) -> LabelledModel:
    """Load a saved model with its labels, ready for scoring."""
    return load_labels(spark, labels_path, load_model(spark, model_path))


def publish_release(labelled: LabelledModel, path: str) -> int:
    """Atomically publish a model and its labels, and return the release number."""
    with VersionedFolder(labelled.labels.sparkSession, path).publish() as release:
        save_model(labelled.model, (release.folder / "model").path)
        save_labels(labelled, (release.folder / "labels").path)
    return release.number


def load_release(spark: SparkSession, path: str) -> tuple[int, LabelledModel]:
    """Return the current release's number and labelled model."""
    release = VersionedFolder(spark, path).current
    if release is None:
        raise FileNotFoundError(f"{path} holds no release")
    model_path = (release.folder / "model").path
    labels_path = (release.folder / "labels").path
    return release.number, load_labelled_model(spark, model_path, labels_path)
