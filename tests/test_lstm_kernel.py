"""The NumPy LSTM kernel: sizes, gradients and learning on its own."""

from __future__ import annotations

import numpy as np

from barbook.operators import lstm


def test_parameter_count_matches_the_architecture():
    assert lstm.Shape().size() == 10400 + 20200 + 1275 + 26


def test_gradients_match_finite_differences():
    shape = lstm.Shape(units1=3, units2=4, dense=2)
    params = lstm.init_params(shape, seed=1)
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(5, 7)), rng.normal(size=5)
    _, grads = lstm.loss_and_grads(params, x, y)
    flat, gflat = lstm.flatten(params), lstm.flatten(grads)
    eps = 1e-6
    for k in rng.choice(len(flat), size=40, replace=False):
        up, down = flat.copy(), flat.copy()
        up[k] += eps
        down[k] -= eps
        lu, _ = lstm.loss_and_grads(lstm.unflatten(up, shape), x, y)
        ld, _ = lstm.loss_and_grads(lstm.unflatten(down, shape), x, y)
        assert abs((lu - ld) / (2 * eps) - gflat[k]) < 1e-6 * max(1.0, abs(gflat[k]))


def test_training_lowers_the_loss_and_is_repeatable():
    t = np.arange(400)
    s = (np.sin(2 * np.pi * t / 20) + 1) / 2
    x = np.stack([s[i - 7 : i] for i in range(7, 400)])
    y = s[7:400]
    p0 = lstm.init_params(seed=3)
    before = np.mean((lstm.predict(p0, x) - y) ** 2)
    p1, _ = lstm.train_local(p0, x, y, epochs=3, batch_size=8, seed=4)
    p2, _ = lstm.train_local(p0, x, y, epochs=3, batch_size=8, seed=4)
    after = np.mean((lstm.predict(p1, x) - y) ** 2)
    assert after < before / 5
    assert np.array_equal(lstm.flatten(p1), lstm.flatten(p2))
