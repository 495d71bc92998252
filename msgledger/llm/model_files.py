"""Saves and loads fitted models so they can be reused across corpora.

Each model is stored in its own folder as one NumPy archive containing its arrays and its remaining
fields as JSON. Nothing is pickled, so loading a model cannot execute arbitrary code.
"""

import io
import json
from collections.abc import Mapping
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from msgledger.llm.char_models import CharModel, HashTable
from msgledger.llm.language import LanguageIdentifier
from msgledger.llm.personal_data import SpanClassifier
from msgledger.llm.toxicity import ToxicityModel
from msgledger.sources.locations import Location

_MODEL_FILENAME = "model.npz"


def save_model(
    spark: SparkSession,
    model: ToxicityModel | LanguageIdentifier | SpanClassifier,
    folder: str,
) -> None:
    """Write ``model`` atomically. Fails if ``folder`` already contains a model."""
    arrays = {}

    def register_array(array: np.ndarray) -> str:
        name = f"array{len(arrays)}"
        arrays[name] = array
        return name

    model_path = Location(spark, folder) / _MODEL_FILENAME
    model_path.require_absent()
    fields_json = json.dumps(asdict(model), default=register_array)
    buffer = io.BytesIO()
    np.savez(buffer, kind=type(model).__name__, fields=fields_json, **arrays)
    model_path.create(buffer.getvalue())


def load_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    fields, _ = _load(spark, folder, ToxicityModel)
    return ToxicityModel(fields["insults"], fields["classes"], tuple(fields["curve"]))


def load_span_classifier(spark: SparkSession, folder: str) -> SpanClassifier:
    fields, _ = _load(spark, folder, SpanClassifier)
    return SpanClassifier(**fields)


def load_language_identifier(spark: SparkSession, folder: str) -> LanguageIdentifier:
    fields, arrays = _load(spark, folder, LanguageIdentifier)

    def load_hash_table(array_names: Mapping[str, str]) -> HashTable:
        return HashTable(arrays[array_names["hashes"]], arrays[array_names["values"]])

    models = {
        language: CharModel(
            load_hash_table(model["shares"]), load_hash_table(model["backoffs"])
        )
        for language, model in fields.pop("models").items()
    }
    return LanguageIdentifier(models, **fields)


def _load(
    spark: SparkSession, folder: str, model_class: type
) -> tuple[dict, Mapping[str, np.ndarray]]:
    model_path = Location(spark, folder) / _MODEL_FILENAME
    if not model_path.exists():
        raise FileNotFoundError(f"no model is saved in {folder}")
    archive = np.load(io.BytesIO(model_path.read()))
    if archive["kind"].item() != model_class.__name__:
        raise ValueError(
            f"{folder} holds a {archive['kind']}, not a {model_class.__name__}"
        )
    return json.loads(archive["fields"].item()), archive
