"""The rating model must beat the per-movie mean on held-out records."""

import math

import pytest

from feedlines.operators import model
from feedlines.plans import queries as q
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_beats_movie_means(spark, scratch, scale):
    folder = data_dir(scale)
    predictions = q.rating_prediction_model(spark, folder, scratch)
    records = q.ratings_of(spark, folder)
    baseline = model.movie_mean_baseline(records)
    held = model.on_scale(records).filter(model.held_out()).count()
    assert predictions.count() == held
    assert predictions.filter("seq % 10 != 0").count() == 0
    assert all(math.isfinite(r.prediction) for r in predictions.select("prediction").collect())
    assert model.rmse(predictions) <= 0.97 * model.rmse(baseline)
    saved = model.BiasModel.load(spark, f"{scratch}/model")
    assert saved.user_bias.count() > 0 and saved.movie_bias.count() > 0
