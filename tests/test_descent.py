"""Test that an optimized training epoch matches reference Adam updates while avoiding their overhead."""

import numpy as np
import pytest

from sensorloom.models.neural import OPTIMIZERS, Network, TrainingConfig
from tests.support import assert_close


@pytest.mark.parametrize(
    ("loss", "classes"), [("mse", []), ("mae", []), ("mse", [0.0, 1.0, 2.0])]
)
def test_dense_training_with_reused_buffers_matches_reference(
    monkeypatch, loss, classes
):
    rng = np.random.default_rng(1)
    layers = [(4, 6, "relu"), (6, 5, "relu"), (5, len(classes) or 1, "linear")]
    network = Network(
        layers,
        rng.normal(size=sum((fan_in + 1) * fan_out for fan_in, fan_out, _ in layers)),
        classes,
    )
    examples = np.column_stack([rng.normal(size=(310, 4)), rng.integers(3, size=310)])
    weights = network.weights.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step, batch in enumerate(
        np.array_split(np.random.default_rng([7, 0]).permutation(examples), 10), 1
    ):
        gradient, _ = network.gradient(
            network.matrices(weights), batch[:, :-1], batch[:, -1], loss
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            0.01
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-7)
        )

    monkeypatch.delattr(Network, "forward")
    result = network.descend(
        TrainingConfig(loss, "adam", 1, 32, 0.01, 7), 0, iter([examples])
    )
    assert result[0] == 310
    assert_close(result[3:] / 310, weights, 1e-10)


def test_adam_momentum_never_becomes_subnormal_with_zero_gradients():
    adam = OPTIMIZERS["adam"]()
    adam.direction(np.ones(1))
    for _ in range(8000):
        adam.direction(np.zeros(1))
        assert not 0 < adam.momentum[0] < np.finfo(float).tiny
