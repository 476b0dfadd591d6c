"""Test the network's forward pass, gradients and accuracy on unseen texts."""

from __future__ import annotations

import numpy as np
import pytest

from offermart.llm import quality_classifier
from offermart.llm.byte_network import CHUNK_BYTES, CHUNK_OVERLAP, ByteNetwork
from offermart.llm.quality_classifier import fit_quality_network, score_quality
from tests.llm.corpora import ODD_TEXTS, collect_by_id, documents, labels, prose

TEXTS = [
    b"",
    b"ab",
    *(np.random.default_rng(n).bytes(n) for n in (256, 257, 496, 3000)),
]


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    shapes = [(257, 3), (4, 5, 3), (4,), (2, 4), (1,)]
    return ByteNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))


def reference_probability(network, text):
    padded = [*text, *[256] * (CHUNK_BYTES - len(text))]
    last_start = len(padded) - CHUNK_BYTES
    pooled = []
    for start in [*range(0, last_start, CHUNK_BYTES - CHUNK_OVERLAP), last_start]:
        windows = (
            padded[offset : offset + 5]
            for offset in range(start, start + CHUNK_BYTES - 4)
        )
        conv_outputs = [
            (network.filters * network.embedding[window]).sum(axis=(1, 2))
            for window in windows
        ]
        pooled.append(np.maximum(np.max(conv_outputs, axis=0) + network.filter_bias, 0))
    logit = network.head[0] @ np.mean(pooled, axis=0) + network.head[1] @ np.max(
        pooled, axis=0
    )
    return 1 / (1 + np.exp(-logit - network.head_bias[0]))


def test_forward_pass_matches_reference_implementation(network):
    expected = [reference_probability(network, text) for text in TEXTS]
    assert network.probabilities(TEXTS) == pytest.approx(expected)


def test_gradient_matches_finite_differences(network):
    targets = np.array([0, 1, 1, 0, 1, 0])

    def compute_loss(model):
        return -np.log(np.abs(1 - targets - model.probabilities(TEXTS))).mean()

    rng = np.random.default_rng(2)
    for name, grad in network.gradient(TEXTS, targets)._asdict().items():
        step = rng.normal(0, 1e-7, grad.shape)
        model_plus, model_minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert (
            compute_loss(model_plus) - compute_loss(model_minus)
        ) / 2 == pytest.approx((grad * step).sum(), rel=1e-4)


def test_classifier_detects_corrupted_text_at_any_position(spark):
    # Synthetic text, deliberately corrupted for this test.
    def make_corrupted_text(seed, num_words):
        return prose(seed, num_words).replace(" ", "$$$ ")

    texts = {
        n: (prose if n % 4 else make_corrupted_text)(n, 20 + n % 90) for n in range(300)
    }
    texts |= {
        300: prose(1, 2000) + make_corrupted_text(1, 200_000),
        301: prose(2, 200_000),
    }
    docs = documents(spark, texts | dict(enumerate(ODD_TEXTS, 302)))
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(200)], "quality")
    scores = collect_by_id(
        score_quality(docs, fit_quality_network(docs, labels_df, steps=80)), "score"
    )
    assert all((scores[n][0] >= 0.5) == (n % 4 > 0) for n in texts)
    assert all(0 <= score <= 1 for (score,) in scores.values())
    assert scores[302] == scores[303]


@pytest.mark.parametrize(
    ("bound", "taken"), [({"max_examples": 7}, 7), ({"max_bytes": 450}, 4)]
)
def test_training_sample_respects_limits_without_truncating_texts(
    spark, monkeypatch, bound, taken
):
    monkeypatch.setattr(quality_classifier, "train", lambda texts, _: texts)
    docs = documents(spark, {n: f"{n:0100}" for n in range(30)})
    sampled_texts = fit_quality_network(
        docs, labels(spark, [(n, 1) for n in range(30)], "quality"), **bound
    )
    assert list(map(len, sampled_texts)) == [100] * taken
