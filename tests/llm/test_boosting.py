import numpy as np

from ludolake.llm.boosting import Booster, Split, fit_isotonic_curve, predict


def test_learned_interaction_generalizes_to_held_out_rows():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 0] > 0.5) & (features[:, 1] < 0.4)).astype(float)
    trees = Booster(np.array([True, False, True, False])).fit(
        features[:3000], labels[:3000]
    )
    assert ((predict(trees, features[3000:]) > 0.5) == labels[3000:]).mean() > 0.99


def test_monotonic_constraint_holds_with_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    trees = Booster(np.array([True, False, True])).fit(
        features, (np.sin(9 * features[:, 0]) > features[:, 1] - 0.5).astype(float)
    )
    assert (
        predict(trees, features + rng.random((3000, 3)) * [1, 0, 1])
        >= predict(trees, features)
    ).all()


def test_empty_training_set_predicts_probability_one_half():
    trees = Booster(np.array([True])).fit(np.empty((0, 1)), np.empty(0))
    assert predict(trees, np.ones((1, 1))).tolist() == [0.5]


def test_calibration_pools_ties_and_adjacent_violators():
    scores, rates = fit_isotonic_curve(
        np.array([0.1, 0.2, 0.4, 0.6, 0.8, 0.8]), np.array([0, 1, 0, 0, 0, 1])
    )
    np.testing.assert_allclose(scores, [0, 0.1, 0.4, 0.8, 1])
    np.testing.assert_allclose(rates, [0, 0, 1 / 3, 0.5, 1])


def test_calibration_matches_isotonic_max_min_formula():
    rng = np.random.default_rng(2)
    scores = np.sort(rng.random(40))
    labels = (rng.random(40) < scores).astype(float)
    fitted = np.array(
        [
            max(
                min(labels[start : end + 1].mean() for end in range(i, 40))
                for start in range(i + 1)
            )
            for i in range(40)
        ]
    )
    expected = [(scores[fitted == rate].mean(), rate) for rate in np.unique(fitted)]
    np.testing.assert_allclose(
        np.transpose(fit_isotonic_curve(scores, labels))[1:-1], expected
    )


def test_stump_splits_match_exhaustive_threshold_search():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 12, (400, 3)).astype(float)
    labels = (features.sum(axis=1) + rng.normal(0, 3, 400) > 17).astype(float)
    trees = Booster(np.zeros(3, bool), rounds=12, depth=1).fit(features, labels)
    stumps = [
        (index, tree) for index, tree in enumerate(trees) if isinstance(tree, Split)
    ]
    assert len(stumps) > 5
    for index, stump in stumps:
        probs, column, candidates = (
            predict(trees[:index], features),
            features[:, stump.feature],
            [],
        )
        for threshold in np.arange(0.5, 11):
            masks = [column <= threshold, column > threshold]
            sums = [
                ((labels - probs)[mask].sum(), (probs * (1 - probs))[mask].sum() + 1)
                for mask in masks
            ]
            leaves = [0.3 * gradient / hessian for gradient, hessian in sums]
            candidates.append(
                (
                    sum(gradient**2 / hessian for gradient, hessian in sums),
                    threshold,
                    *leaves,
                )
            )
        np.testing.assert_allclose(stump[1:], max(candidates)[1:])
