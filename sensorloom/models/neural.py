"""Small neural networks trained with local SGD and parameter averaging.

In each epoch, every partition runs the optimizer on its own rows, starting from the shared weights. Spark then
averages the results, weighted by row count. Each row is seen once per epoch, and tasks exchange only weights.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.vectors import argmax
from sensorloom.models.base import PREDICTION, Model, get_distinct_labels
from sensorloom.operators.matrices import map_vectors, sum_over_partitions
from sensorloom.operators.partitioning import spread
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES, LABEL
from sensorloom.preparation.prepared import Examples
from sensorloom.validation import require_one_of

# An activation returns its output and a backward function that maps the output gradient to the input gradient.
Backward = Callable[[np.ndarray], np.ndarray]
Layer = tuple[int, int, str]
# Maps a batch's features and labels to its mean gradient and the network outputs.
Gradient = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_MOMENTUM_FLUSH_THRESHOLD = 1e-200
_MOMENTUM_FLUSH_INTERVAL = 512


def _linear(sums: np.ndarray) -> tuple[np.ndarray, Backward]:
    return sums, lambda grad: grad


def _relu(sums: np.ndarray) -> tuple[np.ndarray, Backward]:
    return np.maximum(sums, 0.0), lambda grad: grad * (sums > 0)


def _tanh(sums: np.ndarray) -> tuple[np.ndarray, Backward]:
    output = np.tanh(sums)
    return output, lambda grad: grad * (1 - output**2)


def _sigmoid(sums: np.ndarray) -> tuple[np.ndarray, Backward]:
    output = (np.tanh(sums / 2) + 1) / 2
    return output, lambda grad: grad * output * (1 - output)


def _lstm_cell(sums: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Apply an LSTM cell for a single time step. The cell state starts at zero, so no forget gate is needed."""
    gates = [
        gate(part)
        for gate, part in zip((_sigmoid, _tanh, _sigmoid), np.split(sums, 3, axis=1))
    ]
    (
        (in_gate, in_backward),
        (candidate, candidate_backward),
        (out_gate, out_backward),
    ) = gates
    cell, cell_backward = _tanh(in_gate * candidate)

    def backward(grad: np.ndarray) -> np.ndarray:
        dcell = cell_backward(grad * out_gate)
        return np.hstack(
            [
                in_backward(dcell * candidate),
                candidate_backward(dcell * in_gate),
                out_backward(grad * cell),
            ]
        )

    return out_gate * cell, backward


DENSE_ACTIVATIONS = {
    "linear": _linear,
    "relu": _relu,
    "tanh": _tanh,
    "sigmoid": _sigmoid,
}
ACTIVATIONS = {**DENSE_ACTIVATIONS, "lstm": _lstm_cell}


# Each loss function maps errors to per-row losses and gradients. MSE uses the gradient of half the squared error,
# which has the same minimum and keeps the gradient on the same scale as the other losses.
LOSSES = {
    "mse": lambda error: (error**2, error),
    "mae": lambda error: (np.abs(error), np.sign(error)),
    "huber": lambda error: (
        np.where(np.abs(error) < 1, error**2 / 2, np.abs(error) - 0.5),
        error.clip(-1, 1),
    ),
}


class _Adam:
    usual_rate = 0.005

    def __init__(self):
        self.momentum = 0.0
        self.energy = 0.0
        self.steps = 0

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        """Return the Adam update. Both moments are stored as decayed sums, so normalizing them needs only scalars."""
        self.momentum *= 0.9
        self.momentum += gradient
        self.energy *= 0.999
        self.energy += (step := np.square(gradient))
        self.steps += 1
        if self.steps % _MOMENTUM_FLUSH_INTERVAL == 0:
            # An inactive unit's momentum would decay into subnormal floats, which are very slow on CPUs.
            self.momentum[np.abs(self.momentum) < _MOMENTUM_FLUSH_THRESHOLD] = 0.0
        scale = math.sqrt(0.001 / (1 - 0.999**self.steps))
        np.sqrt(self.energy, out=step)
        step += 1e-7 / scale
        np.divide(self.momentum, step, out=step)
        step *= 0.1 / (1 - 0.9**self.steps) / scale
        return step


class _RmsProp:
    usual_rate = 0.002

    def __init__(self):
        self.energy = 0.0

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        self.energy = 0.9 * self.energy + 0.1 * gradient**2
        return gradient / (np.sqrt(self.energy) + 1e-7)


class _Sgd:
    usual_rate = 0.05

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        """Clip the gradient norm to 1 so that a sensor spike cannot destabilize the weights."""
        return gradient / max(np.linalg.norm(gradient), 1.0)


OPTIMIZERS = {"adam": _Adam, "rmsprop": _RmsProp, "sgd": _Sgd}


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Classifiers always use cross-entropy; each optimizer has a default learning rate."""

    loss: str
    optimizer: str
    epochs: int
    batch_size: int
    learning_rate: float | None
    seed: int

    def __post_init__(self):
        require_one_of(self.loss, LOSSES, "loss")
        require_one_of(self.optimizer, OPTIMIZERS, "optimizer")

    def rate(self, epoch: int) -> float:
        """Return the epoch's learning rate, decayed linearly so that the per-partition weights converge."""
        return (self.learning_rate or OPTIMIZERS[self.optimizer].usual_rate) * (
            1 - epoch / self.epochs
        )


def _softmax(sums: np.ndarray) -> np.ndarray:
    exps = np.exp(sums - sums.max(axis=1, keepdims=True))
    return exps / exps.sum(axis=1, keepdims=True)


@persistent
@dataclass(frozen=True)
class Network(Model):
    """A neural network. If ``classes`` is set, it is a classifier and also outputs a ``confidence`` column.

    Each layer is (input size, pre-activation size, activation). If the first layer has fewer inputs than there are
    features, it is applied as a 1D convolution over them.
    """

    layers: Sequence[Layer]
    weights: np.ndarray
    classes: Sequence[float] = ()

    def matrices(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split ``flat`` into one matrix view per layer, with the biases in the last row."""
        ends = np.cumsum([(fan_in + 1) * fan_out for fan_in, fan_out, _ in self.layers])
        return [
            part.reshape(-1, fan_out)
            for part, (_, fan_out, _) in zip(np.split(flat, ends), self.layers)
        ]

    def forward(
        self,
        matrices: Sequence[np.ndarray],
        features: np.ndarray,
        matmul: Callable = np.matmul,
    ) -> tuple[np.ndarray, list]:
        """Run the forward pass and return the outputs and the per-layer state needed for backpropagation."""
        values, tape = features, []
        if self.layers[0][0] < features.shape[1]:
            values = np.lib.stride_tricks.sliding_window_view(
                features, self.layers[0][0], axis=1
            )
        for matrix, (fan_in, _, activation) in zip(matrices, self.layers):
            layer_input = values.reshape(-1, fan_in)
            values, backward = ACTIVATIONS[activation](
                matmul(layer_input, matrix[:-1]) + matrix[-1]
            )
            tape.append((layer_input, values.shape, backward))
        return values, tape

    def gradient(
        self,
        matrices: Sequence[np.ndarray],
        features: np.ndarray,
        labels: np.ndarray,
        loss: str = "mse",
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean gradient and the network outputs for a batch."""
        output, tape = self.forward(matrices, features)
        *_, grad = self._judge(output, labels, loss)
        grad, param_grads = grad / len(features), []
        for matrix, (layer_input, shape, backward) in zip(matrices[::-1], tape[::-1]):
            grad = backward(grad.reshape(shape))
            param_grads += [grad.sum(axis=0), (layer_input.T @ grad).ravel()]
            grad = grad @ matrix[:-1].T
        return np.concatenate(param_grads[::-1]), output

    def _judge(
        self, output: np.ndarray, labels: np.ndarray, loss: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the errors, losses and loss gradients for a batch of outputs."""
        if self.classes:
            one_hot = labels[:, None] == self.classes
            error = _softmax(output) - one_hot
            return error, -np.log(np.maximum(1 + error[one_hot], 1e-15)), error
        error = output - labels[:, None]
        return error, *LOSSES[loss](error)

    def _gradient_for(
        self, matrices: Sequence[np.ndarray], loss: str, n_features: int, n_rows: int
    ) -> Gradient:
        """Build a ``gradient`` function for a fixed batch size. Each result is valid only until the next call.

        Call overhead outweighs the arithmetic for small batches, so dense ReLU networks use preallocated buffers,
        with one column per example and a final row of ones for the biases.
        """
        activations = [activation for *_, activation in self.layers]
        if self.layers[0][0] < n_features or activations != ["relu"] * (
            len(activations) - 1
        ) + ["linear"]:
            return partial(self.gradient, matrices, loss=loss)
        gradient = np.empty(len(self.weights))
        layer_inputs = [np.ones((len(matrix), n_rows)) for matrix in matrices]
        param_grads = self.matrices(gradient)
        units = [values[:-1] for values in layer_inputs]
        zeros = [np.zeros_like(values) for values in units]
        output_weights = matrices[-1].T
        forward_steps = list(
            zip([matrix.T for matrix in matrices], layer_inputs, units[1:], zeros[1:])
        )
        backward_steps = list(
            zip([matrix[:-1] for matrix in matrices], layer_inputs, units, param_grads)
        )[:0:-1]

        def compute_gradient(
            features: np.ndarray, labels: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            units[0][...] = features.T
            for matrix, values, hidden, zero in forward_steps:
                np.maximum(matrix.dot(values, hidden), zero, out=hidden)
            output = output_weights.dot(layer_inputs[-1]).T
            delta = self._judge(output, labels, loss)[-1].T / n_rows
            for matrix, values, hidden, param_grad in backward_steps:
                values.dot(delta.T, param_grad)
                delta = matrix.dot(delta)
                delta *= hidden > 0.0
            layer_inputs[0].dot(delta.T, param_grads[0])
            return gradient, output

        return compute_gradient

    def descend(
        self, config: TrainingConfig, epoch: int, batches: Iterator[np.ndarray]
    ) -> np.ndarray:
        """Train for one epoch on a single partition, whose rows hold the features followed by the label.

        Returns a flat array: row count, total loss, total absolute error, then the new weights times the row count.
        """
        weights = self.weights.copy()
        rng = np.random.default_rng([config.seed, epoch])
        matrices = self.matrices(weights)
        optimizer = OPTIMIZERS[config.optimizer]()
        learning_rate = config.rate(epoch)
        get_gradient_fn = cache(partial(self._gradient_for, matrices, config.loss))
        row_count, metric_sums = 0, np.zeros(2)
        for examples in batches:
            shuffled = rng.permutation(examples)
            n_features = examples.shape[1] - 1
            outputs = []
            for batch in np.array_split(
                shuffled, math.ceil(len(examples) / config.batch_size)
            ):
                gradient, output = get_gradient_fn(n_features, len(batch))(
                    batch[:, :-1], batch[:, -1]
                )
                weights -= learning_rate * optimizer.direction(gradient)
                outputs.append(output)
            error, losses, _ = self._judge(
                np.concatenate(outputs), shuffled[:, -1], config.loss
            )
            metric_sums += losses.sum(), np.abs(error).sum()
            row_count += len(examples)
        return np.concatenate([[row_count], metric_sums, weights * row_count])

    def _answer(self, features: np.ndarray) -> np.ndarray:
        # BLAS results can depend on a row's position in the batch; einsum gives identical rows identical outputs.
        output, _ = self.forward(
            self.matrices(self.weights), features, partial(np.einsum, "ij,jk->ik")
        )
        return _softmax(output) if self.classes else output

    def predict(self, df: DataFrame) -> DataFrame:
        output = F.col("_output")
        prediction_cols = {PREDICTION: output[0]}
        if self.classes:
            predicted_class = F.lit(list(self.classes))[argmax(output)]
            prediction_cols = {
                PREDICTION: predicted_class,
                "confidence": F.array_max(output),
            }
        scored_df = spread(df).withColumn(
            "_output", map_vectors(FEATURES, self._answer, "array<double>")
        )
        return scored_df.withColumns(prediction_cols).drop("_output")


def _init_network(
    layers: Sequence[Layer], seed: int, classes: Sequence[float] = ()
) -> Network:
    """Initialize a network with Glorot uniform weights and zero biases."""
    rng, params = np.random.default_rng(seed), []
    for fan_in, fan_out, _ in layers:
        params += [
            rng.uniform(-1, 1, fan_in * fan_out) * math.sqrt(6 / (fan_in + fan_out)),
            np.zeros(fan_out),
        ]
    return Network(layers, np.concatenate(params), classes)


def _train(
    layers: Sequence[Layer],
    examples: Examples,
    config: TrainingConfig,
    classes: Sequence[float] = (),
) -> Network:
    network = _init_network(layers, config.seed, classes)
    with examples.cached(
        F.concat(FEATURES, F.array(LABEL)).alias("example"), packed=True
    ) as batches:
        for epoch in range(config.epochs):
            sums = sum_over_partitions(
                batches, "example", partial(network.descend, config, epoch)
            )
            means = sums[1:] / sums[0]
            network = replace(network, weights=means[2:])
            if examples.report:
                metrics = {"epoch_rows": sums[0], "train_loss": means[0]}
                examples.report(
                    metrics if classes else {**metrics, "train_mae": means[1]},
                    epoch + 1,
                )
    return network


def _dense_layers(
    n_inputs: int, hidden_sizes: Sequence[int], activation: str, outputs: int
) -> list[Layer]:
    require_one_of(activation, DENSE_ACTIVATIONS, "activation")
    sizes = [n_inputs, *hidden_sizes]
    return [
        *[
            (fan_in, fan_out, activation)
            for fan_in, fan_out in zip(sizes, hidden_sizes)
        ],
        (sizes[-1], outputs, "linear"),
    ]


def dense_network(
    examples: Examples,
    layers: Sequence[int] = (64, 32),
    activation: str = "relu",
    epochs: int = 10,
    batch_size: int = 32,
    loss: str = "mse",
    optimizer: str = "adam",
    learning_rate: float | None = None,
    seed: int = 42,
) -> Network:
    """Train a network with dense hidden ``layers`` and one output per training class, or one for regression."""
    classes = get_distinct_labels(examples.rows) if examples.n_classes else []
    stack = _dense_layers(examples.width, layers, activation, outputs=len(classes) or 1)
    return _train(
        stack,
        examples,
        TrainingConfig(loss, optimizer, epochs, batch_size, learning_rate, seed),
        classes,
    )


def lstm_network(
    examples: Examples,
    units: int = 50,
    epochs: int = 10,
    batch_size: int = 32,
    loss: str = "mse",
    optimizer: str = "adam",
    learning_rate: float | None = None,
    seed: int = 42,
) -> Network:
    """Train an LSTM that treats each row as a single-step sequence. Use lag features to provide history."""
    stack = [(examples.width, 3 * units, "lstm"), (units, 1, "linear")]
    return _train(
        stack,
        examples,
        TrainingConfig(loss, optimizer, epochs, batch_size, learning_rate, seed),
    )


def convolutional_network(
    examples: Examples,
    filters: int = 32,
    kernel_size: int = 3,
    epochs: int = 10,
    batch_size: int = 32,
    loss: str = "mse",
    optimizer: str = "adam",
    learning_rate: float | None = None,
    seed: int = 42,
) -> Network:
    """Train a network with a 1D convolution over adjacent features, followed by a 64-unit dense layer."""
    kernel = min(kernel_size, examples.width)
    n_conv_outputs = (examples.width - kernel + 1) * filters
    stack = [
        (kernel, filters, "relu"),
        *_dense_layers(n_conv_outputs, [64], "relu", outputs=1),
    ]
    return _train(
        stack,
        examples,
        TrainingConfig(loss, optimizer, epochs, batch_size, learning_rate, seed),
    )
