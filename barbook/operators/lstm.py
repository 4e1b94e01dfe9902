"""A two-layer LSTM regressor as a small NumPy kernel that runs inside Spark tasks.

Architecture: LSTM(50, returning sequences),
LSTM(50), Dense(25), Dense(1); mean squared error; Adam with learning rate
0.001. Initialisation follows the usual Keras defaults: Glorot-uniform input
and dense kernels, orthogonal recurrent kernels, zero biases except a forget
gate bias of 1; gates are sigmoid, cell and output activations tanh; gate
order in the packed weights is input, forget, cell, output.

Parameters travel as one flat float64 vector (``flatten`` / ``unflatten``),
which is what Spark broadcasts to tasks and averages between rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Shape:
    """Layer sizes; the defaults are the forecast model's."""

    inputs: int = 1
    units1: int = 50
    units2: int = 50
    dense: int = 25

    def param_shapes(self) -> list[tuple[int, ...]]:
        u1, u2, d = self.units1, self.units2, self.dense
        return [
            (self.inputs, 4 * u1), (u1, 4 * u1), (4 * u1,),
            (u1, 4 * u2), (u2, 4 * u2), (4 * u2,),
            (u2, d), (d,),
            (d, 1), (1,),
        ]

    def size(self) -> int:
        return int(sum(np.prod(s) for s in self.param_shapes()))


def _glorot(rng, shape):
    limit = np.sqrt(6.0 / (shape[0] + shape[1]))
    return rng.uniform(-limit, limit, size=shape)


def _orthogonal(rng, shape):
    a = rng.normal(size=(max(shape), min(shape)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q.T if shape[0] < shape[1] else q


def init_params(shape: Shape = Shape(), seed: int = 0) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    params = []
    for i, s in enumerate(shape.param_shapes()):
        if len(s) == 1:
            b = np.zeros(s)
            if i in (2, 5):  # LSTM biases: forget gate starts at 1
                u = s[0] // 4
                b[u : 2 * u] = 1.0
            params.append(b)
        elif i in (1, 4):
            params.append(_orthogonal(rng, s))
        else:
            params.append(_glorot(rng, s))
    return params


def flatten(params: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def unflatten(vector: np.ndarray, shape: Shape = Shape()) -> list[np.ndarray]:
    out, at = [], 0
    for s in shape.param_shapes():
        n = int(np.prod(s))
        out.append(np.asarray(vector[at : at + n], dtype=np.float64).reshape(s))
        at += n
    return out


def _sigmoid(z):
    return 0.5 * (np.tanh(0.5 * z) + 1.0)


def _lstm_forward(x, w, u, b):
    """x: (batch, steps, inputs). Returns all hidden states and a cache."""
    n, steps, _ = x.shape
    units = u.shape[0]
    h = np.zeros((n, units))
    c = np.zeros((n, units))
    hs, cache = [], []
    for t in range(steps):
        z = x[:, t, :] @ w + h @ u + b
        i = _sigmoid(z[:, :units])
        f = _sigmoid(z[:, units : 2 * units])
        g = np.tanh(z[:, 2 * units : 3 * units])
        o = _sigmoid(z[:, 3 * units :])
        c_prev, h_prev = c, h
        c = f * c + i * g
        tc = np.tanh(c)
        h = o * tc
        cache.append((x[:, t, :], h_prev, c_prev, i, f, g, o, tc))
        hs.append(h)
    return np.stack(hs, axis=1), cache


def _lstm_backward(dh_all, cache, w, u):
    """Gradients of one LSTM layer given the gradient of every hidden state."""
    units = u.shape[0]
    dw, du, db = np.zeros_like(w), np.zeros_like(u), np.zeros(4 * units)
    dx = np.zeros((dh_all.shape[0], dh_all.shape[1], w.shape[0]))
    dh_next = np.zeros((dh_all.shape[0], units))
    dc_next = np.zeros_like(dh_next)
    for t in range(len(cache) - 1, -1, -1):
        x_t, h_prev, c_prev, i, f, g, o, tc = cache[t]
        dh = dh_all[:, t, :] + dh_next
        do = dh * tc
        dc = dh * o * (1.0 - tc * tc) + dc_next
        dz = np.concatenate(
            [dc * g * i * (1.0 - i), dc * c_prev * f * (1.0 - f), dc * i * (1.0 - g * g), do * o * (1.0 - o)],
            axis=1,
        )
        dw += x_t.T @ dz
        du += h_prev.T @ dz
        db += dz.sum(axis=0)
        dx[:, t, :] = dz @ w.T
        dh_next = dz @ u.T
        dc_next = dc * f
    return dx, dw, du, db


def predict(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Model output for windows ``x`` of shape (batch, steps) or (batch, steps, 1)."""
    x = _as_sequences(x)
    w1, u1, b1, w2, u2, b2, wd, bd, wo, bo = params
    h1, _ = _lstm_forward(x, w1, u1, b1)
    h2, _ = _lstm_forward(h1, w2, u2, b2)
    return ((h2[:, -1, :] @ wd + bd) @ wo + bo)[:, 0]


def loss_and_grads(params: list[np.ndarray], x: np.ndarray, y: np.ndarray):
    """Mean squared error of a batch and its gradient for every parameter."""
    x = _as_sequences(x)
    w1, u1, b1, w2, u2, b2, wd, bd, wo, bo = params
    h1, cache1 = _lstm_forward(x, w1, u1, b1)
    h2, cache2 = _lstm_forward(h1, w2, u2, b2)
    last = h2[:, -1, :]
    d1 = last @ wd + bd
    out = (d1 @ wo + bo)[:, 0]
    err = out - y
    loss = float(np.mean(err * err))
    dout = (2.0 / len(y)) * err[:, None]
    dwo, dbo = d1.T @ dout, dout.sum(axis=0)
    dd1 = dout @ wo.T
    dwd, dbd = last.T @ dd1, dd1.sum(axis=0)
    dh2 = np.zeros_like(h2)
    dh2[:, -1, :] = dd1 @ wd.T
    dh1, dw2, du2, db2 = _lstm_backward(dh2, cache2, w2, u2)
    _, dw1, du1, db1 = _lstm_backward(dh1, cache1, w1, u1)
    return loss, [dw1, du1, db1, dw2, du2, db2, dwd, dbd, dwo, dbo]


def _as_sequences(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=np.float64)
    return x[:, :, None] if x.ndim == 2 else x


@dataclass
class Adam:
    """Adam with the usual defaults (learning rate 0.001, epsilon 1e-7)."""

    lr: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7

    def __post_init__(self):
        self.m = None
        self.v = None
        self.t = 0

    def load(self, m, v, t: int) -> None:
        """Continue from moment estimates and a step count (zeros start fresh)."""
        self.m, self.v, self.t = [a.copy() for a in m], [a.copy() for a in v], t

    def step(self, params, grads):
        if self.m is None:
            self.m = [np.zeros_like(p) for p in params]
            self.v = [np.zeros_like(p) for p in params]
        self.t += 1
        a = self.lr * np.sqrt(1 - self.beta2**self.t) / (1 - self.beta1**self.t)
        for p, g, m, v in zip(params, grads, self.m, self.v):
            m *= self.beta1
            m += (1 - self.beta1) * g
            v *= self.beta2
            v += (1 - self.beta2) * g * g
            p -= a * m / (np.sqrt(v) + self.eps)


def train_local(
    params: list[np.ndarray],
    x: np.ndarray,
    y: np.ndarray,
    epochs: int = 1,
    batch_size: int = 1,
    seed: int = 0,
    optimizer: Adam | None = None,
) -> tuple[list[np.ndarray], float]:
    """Mini-batch Adam over one task's windows; returns the updated parameters
    and the mean batch loss of the last epoch."""
    params = [p.copy() for p in params]
    opt = optimizer or Adam()
    rng = np.random.default_rng(seed)
    x = _as_sequences(x)
    mean_loss = float("nan")
    for _ in range(epochs):
        order = rng.permutation(len(y))
        losses = []
        for start in range(0, len(y), batch_size):
            idx = order[start : start + batch_size]
            loss, grads = loss_and_grads(params, x[idx], y[idx])
            opt.step(params, grads)
            losses.append(loss)
        mean_loss = float(np.mean(losses)) if losses else float("nan")
    return params, mean_loss
