"""Tests for saving and loading models, labels and releases."""

import numpy as np
import pytest

from msgledger.operators.clustering import assign_with_distance
from msgledger.operators.labels import LabelledModel, label_lookup
from msgledger.queries.training import model_save_load
from msgledger.session import create_local_dataframe
from msgledger.sources import models
from tests.comparing import collect_sorted_rows


def test_loaded_model_matches_saved_model(spark, odd, tmp_path):
    saved = odd.model("candidate")
    path = str(tmp_path / "model")
    models.save_model(saved, path)
    loaded = models.load_model(spark, path)
    assert loaded.fingerprint == saved.fingerprint
    assert np.array_equal(loaded.centres, saved.centres)
    scores = [
        collect_sorted_rows(assign_with_distance(odd.messages(), model))
        for model in (saved, loaded)
    ]
    assert scores[0] == scores[1]
    with pytest.raises(FileExistsError):
        models.save_model(saved, path)


def test_fitted_model_predictions_are_unchanged_after_reload(spark, odd, odd_dir):
    rows = model_save_load(spark, odd_dir).collect()
    assert len(rows) == odd.messages().count()
    assert all(
        row.same and 0 <= row.cluster_before == row.cluster_after < 10 for row in rows
    )


def test_loading_missing_model_raises(spark, odd, tmp_path):
    with pytest.raises(FileNotFoundError):
        models.load_model(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        models.load_release(spark, str(tmp_path))
    with pytest.raises(LookupError):
        odd.model("retired")


def test_manually_edited_label_file_uses_last_line_per_cluster(spark, odd, tmp_path):
    (tmp_path / "labels.csv").write_text(
        'cluster,label\n0,old\n1,named\n0,"a, b"\n1,\n2,""\n'
    )
    labelled = models.load_labels(spark, str(tmp_path / "labels.csv"), odd.live.model)
    categories = collect_sorted_rows(
        label_lookup(labelled.model.clusters(spark), labelled)
    )
    assert categories[:4] == [(0, "a, b"), (1, None), (2, ""), (3, "Unknown")]


def test_saved_labels_overwrite_previous_labels_and_require_matching_model(
    spark, odd, tmp_path
):
    path = str(tmp_path / "labels")
    models.save_labels(odd.live, path)
    new_labels = create_local_dataframe(
        spark, [(3, " rent ")], "cluster int, label string"
    )
    models.save_labels(LabelledModel(odd.live.model, new_labels), path)
    assert collect_sorted_rows(
        models.load_labels(spark, path, odd.live.model).labels
    ) == [(3, " rent ")]
    with pytest.raises(ValueError, match="another model"):
        models.load_labels(spark, path, odd.model("candidate"))


def test_failed_label_write_leaves_current_release_unchanged(spark, odd, tmp_path):
    path = str(tmp_path / "releases")
    assert models.publish_release(odd.live, path) == 1
    with pytest.raises(Exception, match="cluster"):
        models.publish_release(
            LabelledModel(odd.model("candidate"), spark.range(1)), path
        )
    version, current = models.load_release(spark, path)
    assert (version, current.model.fingerprint) == (1, odd.live.model.fingerprint)
