"""Test block-max search against dense cosine similarity, and toxicity scores on unseen texts."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from offermart.llm import toxicity
from offermart.llm.block_max import BlockMaxIndex
from offermart.llm.terms import STEM_CHARS, Vocabulary, count_terms
from offermart.llm.toxicity import fit_toxicity, fit_isotonic_curve, score_toxicity
from tests.llm.corpora import ODD_TEXTS, collect_by_id, documents, labels, prose

# Synthetic insults for these tests.
INSULTS = ["grok", "snarfle", "blorpish", "vexnit"]


def terms_of(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return Counter(
        words + [f"{w[:n]}*" for w in words for n in STEM_CHARS if len(w) >= n]
    )


def reference_emphasis(toxic_doc_freq, clean_doc_freq, num_toxic, num_clean):
    observed = np.array(
        [
            [toxic_doc_freq, clean_doc_freq],
            [num_toxic - toxic_doc_freq, num_clean - clean_doc_freq],
        ]
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    g_statistic = 2 * sum(
        n * math.log(n / mean) for n, mean in zip(observed.flat, expected.flat) if n
    )
    return (
        g_statistic
        if g_statistic >= 20
        and toxic_doc_freq / num_toxic > 2 * clean_doc_freq / num_clean
        else 1
    )


def l2_normalize(vectors):
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def make_sparse_unit_vectors(rng, num_vectors, num_terms):
    term_probs = 0.3 / (1 + np.arange(num_terms)) ** 0.7
    vectors = rng.integers(1, 4, (num_vectors, num_terms)) * (
        rng.random((num_vectors, num_terms)) < term_probs
    )
    return l2_normalize(vectors * -np.log(term_probs))


def test_index_finds_exact_neighbours_and_skips_blocks():
    rng = np.random.default_rng(1)
    doc_vectors = make_sparse_unit_vectors(rng, 3000, 80)
    queries = make_sparse_unit_vectors(rng, 200, 80)
    doc_indices, term_ids = doc_vectors.nonzero()
    index = BlockMaxIndex(
        doc_indices, term_ids, doc_vectors[doc_indices, term_ids], 80, block_size=16
    )
    for query in queries:
        cosines = (doc_vectors @ query).round(12)
        expected = [
            n for n in np.argsort(-cosines, kind="stable")[:7] if cosines[n] > 0
        ]
        actual, similarities = index.nearest(query.nonzero()[0], query[query > 0], 7)
        assert actual.tolist() == expected
        assert similarities == pytest.approx(cosines[expected])
    assert index.blocks_read < 0.25 * len(queries) * len(doc_vectors) / 16


@pytest.mark.parametrize("block_size", [5, 300])
def test_batch_search_finds_exact_neighbours(block_size):
    rng = np.random.default_rng(2)
    doc_vectors = make_sparse_unit_vectors(rng, 700, 900)
    queries = make_sparse_unit_vectors(rng, 1100, 900)
    queries[[0, -1]] = 0
    index = BlockMaxIndex(
        *doc_vectors.nonzero(), doc_vectors[doc_vectors > 0], 900, block_size
    )
    results = index.search(*queries.nonzero(), queries[queries > 0], len(queries), 7)
    for cosines, (actual, similarities) in zip(
        (queries @ doc_vectors.T).round(12), results, strict=True
    ):
        expected = [
            n for n in np.argsort(-cosines, kind="stable")[:7] if cosines[n] > 0
        ]
        assert actual.tolist() == expected
        assert similarities == pytest.approx(cosines[expected])


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_search_decodes_only_postings_for_query_terms():
    doc_vectors = np.ones((1000, 1000))
    doc_vectors[[7, 400], 3] = 2, 3
    index = BlockMaxIndex(
        *doc_vectors.nonzero(), doc_vectors.ravel(), 1000, block_size=1000
    )
    query = np.array([3]), np.ones(1), 2
    assert index.nearest(*query)[0].tolist() == [400, 7]
    assert measure_peak_memory(lambda: index.nearest(*query)) < doc_vectors.size


def make_vocabulary(terms):
    weights = np.ones(len(terms))
    is_boosted = np.zeros(len(terms), bool)
    return Vocabulary(pa.array(terms, pa.string()), weights, is_boosted, 1)


def test_term_lookup_avoids_full_vocabulary_scan():
    vocabulary = make_vocabulary([f"w{n}" for n in range(200_000)])
    texts = pa.array(["w7 W12, x"])
    assert vocabulary.frequencies(texts)[1].tolist() == [7, 12]
    assert measure_peak_memory(lambda: vocabulary.frequencies(texts)) < len(
        vocabulary.terms
    )


@pytest.mark.parametrize("colliding", [False, True])
@pytest.mark.parametrize("chosen", [slice(None), slice(None, None, 3), slice(0)])
def test_in_vocabulary_term_counts_are_exact(monkeypatch, chosen, colliding):
    if colliding:
        monkeypatch.setattr(
            "offermart.llm.terms._HASH_FACTORS", np.zeros(256, np.uint64)
        )
    texts = [
        "“Étoile”étoiles one_two (ONE) a* wonderful",
        "",
        "?!",
        "wonders wonderfully étoilé",
    ]
    known_terms = sorted(terms_of(texts[0]))[chosen]
    doc_indices, term_ids, counts, _ = count_terms(
        pa.array(texts), make_vocabulary(known_terms).lexicon
    )
    actual = {
        (doc_index, known_terms[term_id]): count
        for doc_index, term_id, count in zip(doc_indices, term_ids, counts)
    }
    all_counts = {
        (n, t): c for n, text in enumerate(texts) for t, c in terms_of(text).items()
    }
    assert actual == {
        key: count for key, count in all_counts.items() if key[1] in known_terms
    }


def test_terms_are_lowercase_words_and_stems():
    texts = ["  One, TWO-two; “Étoile”étoiles 42 ", "", "?!", "one"]
    doc_indices, term_ids, counts, terms = count_terms(pa.array(texts))
    actual = {
        (doc_index, terms[term_id].as_py()): count
        for doc_index, term_id, count in zip(doc_indices, term_ids, counts)
    }
    assert actual == {
        (n, t): c for n, text in enumerate(texts) for t, c in terms_of(text).items()
    }


def test_calibration_curve_is_monotonic_and_fits_labels():
    rng = np.random.default_rng(1)
    raw_scores = rng.random(20_000)
    curve = fit_isotonic_curve(raw_scores, rng.random(20_000) < raw_scores**2)
    assert (np.diff(curve[1]) >= 0).all()
    assert np.interp([0.2, 0.5, 0.9], *curve) == pytest.approx(
        [0.04, 0.25, 0.81], abs=0.04
    )


def test_scores_and_evidence_come_from_nearest_neighbours(spark):
    def make_insults(n):
        return (
            " ".join(INSULTS[(n + k * k) % 4] for k in range(1 + n % 7))
            if n % 5 == 0
            else ""
        )

    texts = {n: f"{prose(n, 40)} {make_insults(n)}" for n in range(300)}
    texts |= {
        300: f"{prose('long', 100_000)} GROK!",
        301: "you snarfling",
        **dict(enumerate(ODD_TEXTS, 302)),
    }
    label_rows = [(n, int(n % 5 == 0)) for n in range(200)]
    docs = documents(spark, texts)
    invalid_label_rows = [(None, 1), (201, None), (202, 0), (202, 1), (999, 1)]
    model = fit_toxicity(
        docs, labels(spark, label_rows + invalid_label_rows, "toxic"), neighbours=5
    )
    actual = collect_by_id(score_toxicity(docs, model), "score", "evidence")
    assert {n for n, (score, _) in actual.items() if score >= 0.3} == {
        *range(0, 301, 5),
        301,
    }
    assert all(0 < score < 1 for score, _ in actual.values())

    term_counts = {n: terms_of(text) for n, text in texts.items()}
    doc_freq = Counter(term for tf in term_counts.values() for term in tf)
    clean_doc_freq, toxic_doc_freq = (
        Counter(
            t for n, label in label_rows if label == class_label for t in term_counts[n]
        )
        for class_label in (0, 1)
    )
    assert model.vocabulary.terms.to_pylist() == sorted(clean_doc_freq | toxic_doc_freq)
    idf = {
        t: 1 + math.log((1 + len(texts)) / (1 + doc_freq[t]))
        for t in clean_doc_freq | toxic_doc_freq
    }
    weights = [
        [tf[t] and (1 + math.log(tf[t])) * idf[t] for t in idf]
        for tf in term_counts.values()
    ]
    boosts = np.array(
        [reference_emphasis(toxic_doc_freq[t], clean_doc_freq[t], 40, 160) for t in idf]
    )
    weights = weights * boosts
    vectors = l2_normalize(
        3 * l2_normalize(weights * (boosts > 1)) + l2_normalize(weights * (boosts == 1))
    )
    for n, (_, evidence) in actual.items():
        cosines = (vectors[:200] @ vectors[n]).round(12)
        nearest = [m for m in np.argsort(-cosines, kind="stable")[:5] if cosines[m] > 0]
        assert evidence == [
            (*label_rows[m], pytest.approx(cosines[m])) for m in nearest
        ]


def test_duplicate_retrieves_training_example_without_boosted_terms(spark):
    texts = {
        n: f"{prose(n, 40)} {INSULTS[0] if n and n % 5 == 0 else ''}"
        for n in range(100)
    }
    docs = documents(spark, texts | {100: texts[0], 101: texts[1]})
    model = fit_toxicity(
        docs, labels(spark, [(n, int(n % 5 == 0)) for n in texts], "toxic")
    )
    actual = collect_by_id(score_toxicity(docs, model), "score", "evidence")
    assert actual[100][1][:1] == [(0, 1, pytest.approx(1))]
    assert actual[101][1][:1] == [(1, 0, pytest.approx(1))]
    assert actual[101][0] < 0.3 <= actual[100][0]
    assert all(actual[n][1][0][0] == n for n in texts)


def test_toxic_query_reads_only_blocks_containing_its_insult(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_BLOCK_EXAMPLES", 32)
    words = prose("common", 400).split()
    rng = np.random.default_rng(3)
    insults = [*INSULTS, "", "", "", ""]
    prefix = "the " * 9
    texts = {
        n: " ".join([prefix, *rng.choice(words, 60), insults[n % 8]])
        for n in range(256)
    }
    label_rows = [(n, int(n % 8 < len(INSULTS))) for n in texts]
    model = fit_toxicity(documents(spark, texts), labels(spark, label_rows, "toxic"))
    predictions = model.judge(
        pa.array([texts[n] for n in range(len(INSULTS))])
    ).to_pylist()
    for n, prediction in enumerate(predictions):
        assert [example["doc_id"] % 8 for example in prediction["evidence"]] == [n] * 15
    assert model.index.blocks_read == len(INSULTS)


def test_index_is_loaded_lazily_once_per_process(spark, monkeypatch):
    loaded_parts = []
    original_extend = BlockMaxIndex.extend

    def spy_extend(index, part):
        loaded_parts.append(part)
        original_extend(index, part)

    monkeypatch.setattr(toxicity, "_BLOCK_EXAMPLES", 32)
    monkeypatch.setattr(BlockMaxIndex, "extend", spy_extend)
    texts = {n: prose(n, 40) for n in range(96)}
    docs = documents(spark, texts)
    model = fit_toxicity(docs, labels(spark, [(n, n % 2) for n in texts], "toxic"))
    actual = collect_by_id(score_toxicity(docs, model), "evidence")
    assert [actual[n][0][0][0] for n in texts] == list(texts)
    assert not loaded_parts

    for _ in range(2):
        predictions = model.judge(pa.array(texts.values())).to_pylist()
        assert [
            prediction["evidence"][0]["doc_id"] for prediction in predictions
        ] == list(texts)
    assert len(loaded_parts) == 3


def test_training_sample_is_capped_and_single_class_yields_smoothed_prior(spark):
    docs = documents(spark, {n: prose(n, 5) for n in range(30)})
    model = fit_toxicity(
        docs, labels(spark, [(n, 0) for n in range(30)], "toxic"), max_examples=9
    )
    assert len(model.doc_ids) == 9
    assert set(collect_by_id(score_toxicity(docs, model), "score").values()) == {
        (0.05,)
    }
