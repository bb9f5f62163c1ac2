"""A small gated-attention network that classifies bags of feature vectors.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Each instance
`x` is encoded as `h = tanh(x E)`, gets the weight `softmax(w . (tanh(h V) * sigmoid(h U)))` within its
bag, and the weighted mean of the encodings goes through a logistic output. Only bags have labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_HIDDEN_DIM = 32
_ATTENTION_DIM = 16
_TRAINING_STEPS = 800
_BAGS_PER_STEP = 96
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.001


class _ForwardPass(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Fitted weights and the feature means used to centre inputs."""

    centre: np.ndarray
    weights: Weights

    def predict(self, bag: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the positive-class probability and attention weights for a bag with one row per instance."""
        result = forward(self.weights, bag - self.centre, np.array([len(bag)]))
        return float(result.scores[0]), result.attention


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> _ForwardPass:
    """Run a forward pass over concatenated non-empty bags of the given sizes."""
    offsets = np.cumsum(bag_sizes) - bag_sizes
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["salience"]
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets).repeat(bag_sizes))
    attention = exp_logits / np.add.reduceat(exp_logits, offsets).repeat(bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    return _ForwardPass(
        encoded,
        content,
        gate,
        attention,
        pooled,
        _sigmoid(pooled @ weights["output"] + weights["bias"]),
    )


def gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean bag-level log loss with respect to the weights."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, instances, bag_sizes
    )
    errors = (scores - labels) / len(labels)
    weighted_errors = errors.repeat(bag_sizes) * attention
    grad_logits = weighted_errors * (
        (encoded - pooled.repeat(bag_sizes, axis=0)) @ weights["output"]
    )
    grad_product = np.outer(grad_logits, weights["salience"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_encoded = (
        np.outer(weighted_errors, weights["output"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return {
        "encoder": instances.T @ grad_preactivation,
        "encoder_bias": grad_preactivation.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "salience": (content * gate).T @ grad_logits,
        "output": pooled.T @ errors,
        "bias": errors.sum(keepdims=True),
    }


def fit_attention(
    bags: Sequence[np.ndarray], labels: np.ndarray, features: int, seed: int = 0
) -> AttentionModel:
    """Fit the network with Adam. With no training bags, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    weights = {
        "encoder": rng.normal(0, features**-0.5, (features, _HIDDEN_DIM)),
        "encoder_bias": np.zeros(_HIDDEN_DIM),
        "content": rng.normal(0, _HIDDEN_DIM**-0.5, (_HIDDEN_DIM, _ATTENTION_DIM)),
        "gate": rng.normal(0, _HIDDEN_DIM**-0.5, (_HIDDEN_DIM, _ATTENTION_DIM)),
        "salience": rng.normal(0, _ATTENTION_DIM**-0.5, _ATTENTION_DIM),
        "output": np.zeros(_HIDDEN_DIM),
        "bias": np.zeros(1),
    }
    if not bags:
        return AttentionModel(np.zeros(features), weights)

    feature_means = np.mean([bag.mean(axis=0) for bag in bags], axis=0)
    bag_sizes = np.array([len(bag) for bag in bags])
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
        instances = np.concatenate([bags[i] for i in batch_indices]) - feature_means
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in gradients(
            weights, instances, bag_sizes[batch_indices], labels[batch_indices]
        ).items():
            regularized_grad = grad + _WEIGHT_DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * regularized_grad
            second_moment[name] = (
                0.999 * second_moment[name] + 0.001 * regularized_grad**2
            )
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return AttentionModel(feature_means, weights)
