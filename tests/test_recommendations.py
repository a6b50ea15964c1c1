"""Tests for top-k product recommendations against a brute-force baseline."""

import numpy as np
import pytest

from tests.comparing import assert_rows
from tillhouse.models import recommendations


def create_vectors_df(spark, vectors):
    rows = list(enumerate(vectors.tolist(), 1))
    return spark.createDataFrame(rows, "id int, features array<float>")


@pytest.mark.parametrize("decay, most_visits", [(0, 40 * 10), (2, 40 * 3)])
def test_pruned_top_k_matches_brute_force(spark, monkeypatch, decay, most_visits):
    def score_spy(visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_score(visits_df, *args)

    visit_counts = []
    original_score = recommendations._best_per_tile
    monkeypatch.setattr(recommendations, "_best_per_tile", score_spy)
    monkeypatch.setattr(recommendations, "_TILE", 100)
    rng = np.random.default_rng(1)
    users = rng.normal(size=(40, 4)).astype("f4")
    ranks = rng.permutation(1_000) + 1
    items = (rng.normal(size=(1_000, 4)) / ranks[:, None] ** decay).astype("f4")
    purchased = rng.random((40, 1_000)) < 0.05
    # Edge cases: all scores tie for one user, and another has purchased every popular item.
    users[0], purchased[1] = 0, (ranks < 300) | (np.arange(1_000) < 100)
    purchases_df = spark.createDataFrame(
        (np.argwhere(purchased) + 1).tolist(), "user int, item int"
    )

    factor_dfs = create_vectors_df(spark, users), create_vectors_df(spark, items)
    result_df = recommendations.top_k_unseen_items(*factor_dfs, purchases_df, 5).select(
        "user", "position", "item"
    )
    scores = np.where(purchased, -np.inf, (users.astype(float) @ items.T).round(9))
    top_k = np.argsort(-scores, kind="stable")[:, :5]
    assert_rows(
        result_df,
        [(user + 1, pos + 1, item + 1) for (user, pos), item in np.ndenumerate(top_k)],
    )
    assert sum(visit_counts) <= most_visits


def test_block_count_grows_sublinearly():
    counts = [1, 1_200_000, 15_000_000, 800_000_000]
    assert list(map(recommendations._block_count, counts)) == [1, 3, 12, 100]
