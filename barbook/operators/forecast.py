"""Distributed training and batch inference of the LSTM forecast model.

Training is data-parallel with model averaging (federated averaging,
McMahan et al., 2017): the training windows are split into shards of a fixed
size, whatever the cluster, and checkpointed once; in every round the current weights (about 32,000 numbers)
are broadcast, each shard runs one local epoch of mini-batch Adam in
``mapInPandas``, and the new weights are averaged, weighted by shard size.
A task trains several shards one after another and adds up their weights, so
that only one vector a task is shuffled, however many shards there are; a Spark
aggregation keyed by parameter index then adds up the tasks' vectors. Only the
averaged weight vector, whose size is fixed by the architecture, reaches the driver.

Inference broadcasts the weights and runs the forward pass per Arrow batch,
so prediction scales with the number of windows like any other map stage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barbook.operators import lstm
from barbook.session import checkpoint_dir


@dataclass
class TrainConfig:
    """Training settings: 3 epochs; batch size 1 works, and small mini-batches
    train the same model in far fewer steps."""

    epochs: int = 3
    batch_size: int = 4
    seed: int = 0
    shards: int | None = None
    # Each shard trains sequentially between averaging rounds: smaller shards
    # make too few updates per round for the average to learn, and a worker holds
    # one shard in memory.
    windows_per_shard: int = 2048
    # Tasks that share the shards of a round; by default as many as run at once.
    tasks: int | None = None
    shape: lstm.Shape = lstm.Shape()


@dataclass
class TrainedModel:
    params: list[np.ndarray]
    shape: lstm.Shape
    n_windows: int
    history: list[dict]


def _sharded(windows: DataFrame, n: int, cfg: TrainConfig) -> DataFrame:
    """``(x, y, shard)`` in one partition for each shard. A window's shard and its place there
    follow from hashes of its row, so they are the same on every cluster."""
    shards = cfg.shards or max(1, math.ceil(n / cfg.windows_per_shard))
    placed = windows.repartition(shards, *windows.columns).sortWithinPartitions(F.xxhash64(*windows.columns))
    return placed.select("x", "y", F.spark_partition_id().alias("shard"))


def _whole_shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The shards in a task's partition, one at a time; each stands together there."""
    parts: list[pd.DataFrame] = []

    def joined() -> tuple[int, np.ndarray, np.ndarray]:
        rows = pd.concat(parts)
        return int(rows["shard"].iat[0]), np.stack(rows["x"].to_numpy()), rows["y"].to_numpy(dtype=np.float64)

    for batch in batches:
        for shard, rows in batch.groupby("shard", sort=False):
            if parts and parts[0]["shard"].iat[0] != shard:
                yield joined()
                parts = []
            parts.append(rows)
    if parts:
        yield joined()


def _round_fn(state, shape: lstm.Shape, cfg: TrainConfig, round_no: int):
    """One local epoch per shard from the broadcast weights and optimizer
    moments; emits the task's sum of everything, weighted by the shards' window counts."""
    size = shape.size()

    def train_shards(batches):
        flat, total = state.value, None
        for shard, x, y in _whole_shards(batches):
            params = lstm.unflatten(flat[:size], shape)
            opt = lstm.Adam()
            opt.load(lstm.unflatten(flat[size : 2 * size], shape), lstm.unflatten(flat[2 * size : 3 * size], shape), int(flat[-1]))
            params, loss = lstm.train_local(
                params,
                x,
                y,
                epochs=1,
                batch_size=cfg.batch_size,
                seed=cfg.seed * 1_000_003 + round_no * 7919 + shard,
                optimizer=opt,
            )
            own = np.concatenate([[loss, 1.0], lstm.flatten(params), lstm.flatten(opt.m), lstm.flatten(opt.v), [float(opt.t)]]) * len(y)
            total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"idx": np.arange(-2, len(total) - 2, dtype=np.int32), "v": total})

    return train_shards


def train_distributed(windows: DataFrame, cfg: TrainConfig = TrainConfig()) -> TrainedModel:
    """Train on windows ``(x array<double>, y double)`` and return the weights.
    Further columns, such as a row's key, only spread equal windows over the shards.

    Each round averages the weights and the optimizer's moment estimates
    (weighted by shard size), so Adam continues across rounds instead of
    restarting its moments every epoch."""
    spark = windows.sparkSession
    checkpoint_dir(spark)
    # The windows are computed once; every round reads the same stored shards.
    windows = windows.checkpoint(eager=True)
    n = windows.count()
    if n == 0:
        raise ValueError("no training windows")
    data = _sharded(windows, n, cfg).checkpoint(eager=True)
    data = data.coalesce(cfg.tasks or spark.sparkContext.defaultParallelism)
    size = cfg.shape.size()
    params = lstm.init_params(cfg.shape, cfg.seed)
    moments = np.zeros(2 * size)
    steps = 0.0
    history = []
    for r in range(cfg.epochs):
        state = spark.sparkContext.broadcast(np.concatenate([lstm.flatten(params), moments, [steps]]))
        try:
            sums = (
                data.mapInPandas(_round_fn(state, cfg.shape, cfg, r), "idx int, v double")
                .groupBy("idx")
                .agg(F.sum("v").alias("v"))
                .collect()
            )
        finally:
            state.unpersist()
        total = np.zeros(3 * size + 3)
        for row in sums:
            total[row["idx"] + 2] = row["v"]
        loss_sum, count = total[0], total[1]
        body = total[2:] / count
        params = lstm.unflatten(body[:size], cfg.shape)
        moments = body[size : 3 * size]
        steps = round(body[-1])
        history.append({"round": r + 1, "windows": int(count), "train_loss": float(loss_sum / count)})
    return TrainedModel(params, cfg.shape, n, history)


def predict_windows(windows: DataFrame, model: TrainedModel, out_col: str = "p") -> DataFrame:
    """``windows`` with the model output for each ``x`` in ``out_col``."""
    spark = windows.sparkSession
    weights = spark.sparkContext.broadcast(lstm.flatten(model.params))
    shape = model.shape
    schema = T.StructType(windows.schema.fields + [T.StructField(out_col, T.DoubleType())])

    def run(batches):
        params = lstm.unflatten(weights.value, shape)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy())
            yield pdf.assign(**{out_col: lstm.predict(params, x)})

    return windows.mapInPandas(run, schema)


def weights_frame(model: TrainedModel, spark) -> DataFrame:
    """The trained weights as a table ``(idx, value)``, for saving."""
    flat = lstm.flatten(model.params)
    return spark.createDataFrame(
        pd.DataFrame({"idx": np.arange(len(flat), dtype=np.int64), "value": flat})
    )


def model_from_weights(frame: DataFrame, shape: lstm.Shape = lstm.Shape()) -> TrainedModel:
    """Load weights saved with ``weights_frame``; the vector has a fixed size."""
    rows = frame.orderBy("idx").collect()
    flat = np.array([r["value"] for r in rows], dtype=np.float64)
    if len(flat) != shape.size():
        raise ValueError(f"expected {shape.size()} weights, found {len(flat)}")
    return TrainedModel(lstm.unflatten(flat, shape), shape, 0, [])
