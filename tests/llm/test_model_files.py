import numpy as np
import pytest

from msgledger.llm.char_models import CharModel
from msgledger.llm.language import LanguageIdentifier
from msgledger.llm.model_files import (
    load_language_identifier,
    load_span_classifier,
    load_toxicity_model,
    save_model,
)
from msgledger.llm.personal_data import SpanClassifier
from msgledger.llm.toxicity import ToxicityModel


@pytest.mark.parametrize(
    "model, load",
    [
        (
            ToxicityModel({"zörg*": 1 / 3}, curve=(-4.0, 0.1, 0.2, 0.3, 1e-17)),
            load_toxicity_model,
        ),
        (SpanClassifier([0.8], [0.1, -0.2], [1 / 3], []), load_span_classifier),
        (LanguageIdentifier({}), load_language_identifier),
    ],
)
def test_model_save_load_round_trip(spark, tmp_path, model, load):
    save_model(spark, model, f"{tmp_path}/model")
    assert load(spark, f"{tmp_path}/model") == model


def test_character_model_round_trip_preserves_probabilities(spark, tmp_path):
    ngrams = np.array([97, 98, 97 << 16 | 98, 2**64 - 1], np.uint64)
    models = {
        name: CharModel.of(ngrams, np.full(4, p))
        for name, p in (("a", 0.1), ("b/é", 0.3))
    }
    save_model(spark, LanguageIdentifier(models, {"a": 2.5}, 0.4, 2.0), str(tmp_path))
    loaded = load_language_identifier(spark, str(tmp_path))
    assert (loaded.usual_bits, loaded.max_excess, loaded.sharpness) == (
        {"a": 2.5},
        0.4,
        2.0,
    )
    for name, model in models.items():
        assert np.array_equal(
            loaded.models[name].probabilities(ngrams), model.probabilities(ngrams)
        )


def test_rejects_missing_model_wrong_type_and_overwrite(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_toxicity_model(spark, str(tmp_path))
    save_model(spark, ToxicityModel(), str(tmp_path))
    with pytest.raises(ValueError, match="holds a ToxicityModel"):
        load_span_classifier(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        save_model(spark, ToxicityModel({}), str(tmp_path))
    assert load_toxicity_model(spark, str(tmp_path)) == ToxicityModel()
