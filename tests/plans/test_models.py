"""Tests for ML models: holdout accuracy, data leakage and degenerate training data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from annals.errors import ConvergenceError
from annals.plans.films.model import read_credits
from annals.plans.games.model import read_box_scores
from annals.plans.models import sql
from annals.plans.models.actor_class import (
    predict_actor_class,
    build_rating_features,
    run_rating_model,
)
from annals.plans.models.home_win import (
    build_form_features,
    predict_home_win,
    run_home_win_model,
)
from annals.plans.models.retirement import (
    predict_player_retirement,
    build_retirement_features,
    run_retirement_model,
)
from annals.plans.models.store import CHANCE, NUMBER, StoredModel
from annals.plans.models.styles import (
    RATES,
    STYLES,
    assign_styles,
    cluster_player_seasons,
    fit_style_clusters,
    compute_season_rates,
)
from annals.sources.inputs import read_input
from annals.sources.tables import Table
from tests.support import assert_matches_sql, assert_rows_equal, create_dataframe

# Maps each query to (prediction columns, validity predicate, reference SQL for the other columns).
MODEL_CASES = {
    predict_actor_class: (
        ("predicted_rating", "predicted_class"),
        "predicted_rating BETWEEN 1 AND 10 AND (predicted_rating > 6) = (predicted_class <> 'bad')",
        sql.HELD_OUT_ACTOR_YEARS,
    ),
    predict_home_win: (
        ("probability",),
        "probability BETWEEN 0 AND 1",
        sql.HELD_OUT_GAMES,
    ),
    predict_player_retirement: (
        ("probability",),
        "probability BETWEEN 0 AND 1",
        sql.HELD_OUT_PLAYER_SEASONS,
    ),
    cluster_player_seasons: (("style",), "style BETWEEN 0 AND 3", sql.SEASON_RATES),
}


def metrics(spark, model_dir):
    return dict(StoredModel(spark, model_dir).metrics.read().collect())


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("query", MODEL_CASES)
def test_every_example_has_valid_prediction(spark, request, query, data):
    data_dir, (prediction_cols, is_valid, expected_sql) = (
        request.getfixturevalue(data),
        MODEL_CASES[query],
    )
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop(*prediction_cols), data_dir, expected_sql)
    assert_rows_equal(result_df.selectExpr(is_valid).distinct(), [(True,)])


def test_rating_model_beats_baseline_on_held_out_years(spark, medium_dir, folder):
    scored_pdf = run_rating_model(read_credits(spark, medium_dir), folder).toPandas()
    rmse = np.sqrt(((scored_pdf.predicted_rating - scored_pdf.avg_rating) ** 2).mean())
    assert metrics(spark, folder)["prediction_rmse"] == pytest.approx(rmse)
    assert rmse <= 0.9 * metrics(spark, folder)["baseline_rmse"]


def test_home_win_model_beats_baseline_on_held_out_seasons(spark, medium_dir, folder):
    scored_pdf = run_home_win_model(
        read_input(spark, medium_dir, "games"), folder
    ).toPandas()
    mse = ((scored_pdf.probability - scored_pdf.home_team_wins) ** 2).mean()
    assert metrics(spark, folder)["prediction_mse"] == pytest.approx(mse)
    assert mse <= 0.95 * metrics(spark, folder)["baseline_mse"]


def test_retirement_model_meets_auc_threshold_on_held_out_seasons(
    spark, medium_dir, folder
):
    scored_pdf = run_retirement_model(
        read_input(spark, medium_dir, "players"), folder
    ).toPandas()
    mean_rank = scored_pdf.probability.rank()[scored_pdf.retired].mean()
    auc = (mean_rank - (scored_pdf.retired.sum() + 1) / 2) / (~scored_pdf.retired).sum()
    assert metrics(spark, folder)["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert auc >= 0.65


def test_rating_features_do_not_leak_future_data(spark, small_dir):
    credits_df = read_credits(spark, small_dir)
    altered_df = credits_df.withColumn(
        "rating", expr("if(year < 2000, rating, 11 - rating)")
    )
    feature_dfs = [
        build_rating_features(df).where("year <= 2000")
        for df in (credits_df, altered_df)
    ]
    assert_rows_equal(feature_dfs[0].drop("avg_rating"), feature_dfs[1])


def test_form_features_do_not_leak_future_data(spark, awkward_dir):
    games_df = read_input(spark, awkward_dir, "games")
    flip_label_expr = (
        "if(game_date_est < '2020-03-30', home_team_wins, 1 - home_team_wins)"
    )
    altered_df = games_df.withColumn("home_team_wins", expr(flip_label_expr))
    as_of_df = games_df.where("game_date_est <= '2020-03-30'")
    feature_dfs = [
        build_form_features(df).join(as_of_df, "game_id", "left_semi")
        for df in (games_df, altered_df)
    ]
    assert_rows_equal(feature_dfs[0].drop("home_team_wins"), feature_dfs[1])


def test_retirement_features_do_not_leak_future_data(spark, awkward_dir):
    players_df = read_input(spark, awkward_dir, "players")
    features_df = build_retirement_features(
        players_df.where("current_season <= 2017")
    ).drop("retired")
    assert_rows_equal(
        features_df, build_retirement_features(players_df).where("season <= 2017")
    )


@pytest.mark.parametrize("family", [CHANCE, NUMBER])
@pytest.mark.parametrize(
    "rows", [[(1, 0, 1)], [(1, 2, 0), (3, 6, 0)], [(0, 0, 0), (0, 0, 1)]]
)
def test_predicts_mean_when_training_data_has_no_signal(spark, folder, family, rows):
    train_df = create_dataframe(spark, "a int, b int, y int", rows)
    model = StoredModel(spark, folder)
    model.train(train_df, ["a", "b"], "y", family)
    for row in StoredModel(spark, folder).score(train_df).collect():
        assert row.prediction == pytest.approx(row.baseline, abs=1e-3)


def test_style_clusters_are_compact_and_generalize_to_new_seasons(
    spark, medium_dir, folder
):
    rates_df = compute_season_rates(*read_box_scores(spark, medium_dir))
    table = Table(spark, folder, STYLES)
    fit_style_clusters(rates_df.where("season < 2022"), table)
    clustered_pdf = assign_styles(rates_df, table).toPandas()

    features = clustered_pdf[list(RATES)].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = clustered_pdf["style"].to_numpy()
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_unconverged_style_clusters_are_not_stored(spark, small_dir, folder):
    table = Table(spark, folder, STYLES)
    with pytest.raises(ConvergenceError):
        fit_style_clusters(
            compute_season_rates(*read_box_scores(spark, small_dir)), table, max_steps=1
        )
    assert not table.loads()
