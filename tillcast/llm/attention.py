"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling): a document is a bag of passages.

A passage's features are encoded as ``h``. Its weight in the bag is the softmax of ``w . (tanh(V h) * sigmoid(U h))``,
and a logistic layer scores the weighted sum of the encodings. All layers are learned from document labels alone.
"""

import numpy as np

from tillcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1
# The decay of Adam's two moments.
MOMENTUM, SMOOTHING = 0.9, 0.999

Weights = dict[str, np.ndarray]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def init_weights(features: int, random: np.random.Generator) -> Weights:
    """Random layers below an output layer of zeros, which scores every bag 0.5."""

    def layer(*shape: int) -> np.ndarray:
        return random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return {
        "encoder": layer(features, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE, np.float32),
        "content": layer(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": layer(ENCODING_SIZE, ATTENTION_SIZE),
        "attention": layer(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """One pass of the network over bags of the given positive ``sizes``. Each row of ``features`` is a passage."""

    def __init__(self, weights: Weights, features: np.ndarray, sizes: np.ndarray):
        self.weights = weights
        self.features = features
        self.bag = lengths_to_segment_ids(sizes)
        firsts = lengths_to_offsets(sizes)[:-1]
        self.encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self.content, self.gate = np.tanh(self.encoded @ weights["content"]), _sigmoid(
            self.encoded @ weights["gate"]
        )
        salience = (self.content * self.gate) @ weights["attention"]
        salience = np.exp(salience - np.maximum.reduceat(salience, firsts)[self.bag])
        self.attention = salience / np.add.reduceat(salience, firsts)[self.bag]
        self.pooled = np.add.reduceat(self.attention[:, None] * self.encoded, firsts)
        self.scores = _sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """The gradient of the mean cross-entropy of the bags."""
        weights = self.weights
        at_output = (self.scores - labels) / len(labels)
        at_pooled = np.outer(at_output, weights["output"])[self.bag]
        at_salience = self.attention * np.einsum(
            "ij,ij->i", at_pooled, self.encoded - self.pooled[self.bag]
        )
        at_gated = np.outer(at_salience, weights["attention"])
        at_content = at_gated * self.gate * (1 - self.content**2)
        at_gate = at_gated * self.content * self.gate * (1 - self.gate)
        through_attention = (
            at_content @ weights["content"].T + at_gate @ weights["gate"].T
        )
        at_encoder = (self.attention[:, None] * at_pooled + through_attention) * (
            1 - self.encoded**2
        )
        return {
            "encoder": self.features.T @ at_encoder,
            "encoder_bias": at_encoder.sum(axis=0),
            "content": self.encoded.T @ at_content,
            "gate": self.encoded.T @ at_gate,
            "attention": at_salience @ (self.content * self.gate),
            "output": at_output @ self.pooled,
            "output_bias": at_output.sum(keepdims=True),
        }


def train(
    features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Fit the network by Adam with weight decay on random batches of bags. Without bags it stays as it began."""
    random = np.random.default_rng(seed)
    weights = init_weights(features.shape[1], random)
    if not len(sizes):
        return weights
    centre = features.mean(axis=0)
    firsts = lengths_to_offsets(sizes)
    labels = labels.astype(np.float32)
    mean, square = (
        {name: np.zeros_like(layer) for name, layer in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        bags = random.integers(len(sizes), size=BAGS_PER_STEP)
        reading = ForwardPass(
            weights,
            features[concat_ranges(firsts[bags], sizes[bags])] - centre,
            sizes[bags],
        )
        rate = LEARNING_RATE * (1 - (step - 1) / steps)
        for name, gradient in reading.gradients(labels[bags]).items():
            mean[name] += (1 - MOMENTUM) * (gradient - mean[name])
            square[name] += (1 - SMOOTHING) * (gradient**2 - square[name])
            direction = (
                mean[name]
                / (1 - MOMENTUM**step)
                / (np.sqrt(square[name] / (1 - SMOOTHING**step)) + 1e-8)
            )
            weights[name] -= rate * (direction + WEIGHT_DECAY * weights[name])
    weights["encoder_bias"] -= centre @ weights["encoder"]
    return weights
