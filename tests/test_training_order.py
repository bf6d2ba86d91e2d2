"""Test the order in which the training stage fits its models."""

from unittest.mock import Mock

import pytest

from lintel.plans.training import Trainer, train_models


def test_grid_search_completes_before_other_models_are_fitted(
    spark, tmp_path, monkeypatch
):
    trainer = Mock(spark=spark, grid_search=Mock(side_effect=InterruptedError))
    monkeypatch.setattr(Trainer, "prepare", lambda *_: trainer)
    with pytest.raises(InterruptedError):
        train_models(Mock(), str(tmp_path))
    assert not (trainer.hist_boosting.called or trainer.random_forest.called)
