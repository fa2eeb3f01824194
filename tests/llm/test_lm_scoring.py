import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from shelfsync.llm.attention import AttentionModel, ModelConfig
from shelfsync.llm.byte_bpe import read_vocabulary
from shelfsync.llm.lm_scoring import (
    TrainingConfig,
    _rebatch_shard,
    _fit_model,
    score_documents,
)
from shelfsync.llm.queries import language_model_scores
from shelfsync.llm.subwords import SubwordTokeniser
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    load_sample_and_edge_case_rows,
    load_sample_rows,
    get_texts_by_id,
)
from tests.support import sample_dir

MODEL_SHAPE = ModelConfig(width=4, hidden=6, stride=3, symbols=8, classes=1)
END_SYMBOL = 7
IDS = np.random.default_rng(0).integers(0, END_SYMBOL, 17)
OFFSETS = np.array([0, 11, 11, 14, 17])


def make_random_model(counts, config):
    model = AttentionModel(np.array(counts, float), config)
    model.parameters = np.random.default_rng(1).normal(0, 0.5, len(model.parameters))
    return model


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def test_batched_scores_match_token_by_token_reference():
    model = make_random_model(range(8, 0, -1), MODEL_SHAPE)
    weights = model._named(model.parameters)
    expected = []
    for tokens in np.split(IDS, OFFSETS[1:-1]):
        expected.append(0)
        for pos, target in enumerate([*tokens, END_SYMBOL]):
            context = weights["embedding"][
                [END_SYMBOL, *tokens][max(pos // 3 * 3 - 3, 0) : pos + 1]
            ]
            bias = weights["distance"][: len(context)][::-1]
            logits = (
                context @ weights["key"] @ (context[-1] @ weights["query"]) / 2 + bias
            )
            state = context[-1] + softmax(logits) @ context @ weights["value"]
            state = (
                state + np.maximum(state @ weights["expand"], 0) @ weights["contract"]
            )
            expected[-1] += log10(
                softmax(weights["symbol"] @ state + weights["symbol_bias"])[target]
            )
    assert model.log10_probabilities(IDS, OFFSETS) == pytest.approx(expected, rel=1e-5)


def test_scores_are_independent_of_chunk_size(monkeypatch):
    model = make_random_model(
        [9, 7, 5, 4, 3, 2, 1, 6], ModelConfig(4, 6, 3, symbols=7, classes=3)
    )
    expected = model.log10_probabilities(IDS, OFFSETS)
    monkeypatch.setattr("shelfsync.llm.attention._WINDOWS_AT_ONCE", 3)
    monkeypatch.setattr("shelfsync.llm.attention._CELLS_AT_ONCE", 5)
    assert model.log10_probabilities(IDS, OFFSETS) == pytest.approx(expected, rel=1e-6)


def test_scoring_long_text_of_rare_subwords_uses_bounded_memory():
    model = AttentionModel(np.append(np.zeros(5_000), 1))
    rare_ids = np.arange(20_000) % 4_000
    tracemalloc.start()
    (score,) = model.log10_probabilities(rare_ids, np.array([0, len(rare_ids)]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.isfinite(score) and peak < 16 * 2**20


def test_sequence_probabilities_sum_to_one():
    model = AttentionModel(
        np.array([3.0, 2, 0, 1, 200]), ModelConfig(4, 6, 2, symbols=4, classes=2)
    )
    model.parameters += np.random.default_rng(2).normal(0, 0.2, len(model.parameters))
    texts = [text for length in range(6) for text in np.ndindex(*[4] * length)]
    ids = np.array([token for text in texts for token in text])
    log_probs = model.log10_probabilities(ids, np.cumsum([0, *map(len, texts)]))
    assert (10**log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    model = make_random_model(
        [9, 7, 5, 4, 3, 2, 1, 6], ModelConfig(4, 6, 3, symbols=7, classes=3)
    )
    initial_params, (inputs, targets, _) = model.parameters, model.windows(IDS, OFFSETS)

    def loss(parameters):
        model.parameters = parameters
        return (
            -model.log10_probabilities(IDS, OFFSETS).sum() * np.log(10) / (len(IDS) + 4)
        )

    steps = 1e-3 * np.eye(len(initial_params))
    numerical_grad = [
        (loss(initial_params + step) - loss(initial_params - step)) / 2e-3
        for step in steps
    ]
    assert model.gradient(initial_params, inputs, targets) == pytest.approx(
        numerical_grad, abs=1e-3
    )


def test_in_place_training_matches_reference_adam(monkeypatch):
    monkeypatch.setattr("shelfsync.llm.attention._CELLS_AT_ONCE", 50)
    model = make_random_model(
        [9, 7, 5, 4, 3, 2, 1, 6], ModelConfig(4, 6, 3, symbols=7, classes=3)
    )
    initial_params, (inputs, targets, _) = model.parameters.copy(), model.windows(
        IDS, OFFSETS
    )
    expected = initial_params
    exp_avg = 0
    exp_avg_sq = 0
    for step, idx in enumerate(np.random.default_rng(5).permutation(len(inputs)), 1):
        grad = model.gradient(expected, inputs[[idx]], targets[[idx]])
        exp_avg = 0.9 * exp_avg + 0.1 * grad
        exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * (grad**2 + 1e-12)
        expected = expected - 0.02 * exp_avg / (1 - 0.9**step) / np.sqrt(
            exp_avg_sq / (1 - 0.99**step)
        )
    assert model.trained(IDS, OFFSETS, 0.02, 5, batch_windows=1) == pytest.approx(
        expected
    )
    assert np.array_equal(model.parameters, initial_params)


def test_base_scores_match_reference_counts_on_edge_cases(spark):
    rows = load_sample_and_edge_case_rows()
    tokens = {
        doc_id: [*text.encode().lower().split(), None]
        for doc_id, text in get_texts_by_id(rows).items()
    }
    counts = Counter(
        token
        for doc_id, _ in rows
        if doc_id is not None and doc_id % 7
        for token in tokens[doc_id]
    )
    total = counts.total()
    result = score_documents(
        make_documents_df(spark, rows),
        "doc_id % 7 = 0",
        TrainingConfig(epochs=1),
        common_words=20,
    ).collect()
    assert sorted(row.doc_id for row in result) == list(tokens)
    for row in result:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == total
        expected_score = sum(
            log10((n + 1) / (total + len(counts) + 1)) for n in token_counts
        )
        assert row.base_score == pytest.approx(expected_score, rel=1e-10)
        assert row.held_out == (row.doc_id % 7 == 0) and -np.inf < row.score < 0


def test_scores_are_independent_of_common_words_limit(spark):
    docs = make_documents_df(
        spark, ["Ünï cödé it's 😀 a a b", "a\u00a0 b " + "long" * 600, None]
    )

    def compute_scores(common_words):
        scores_df = score_documents(
            docs, training=TrainingConfig(epochs=1), common_words=common_words
        )
        return [value for row in sorted(scores_df.collect()) for value in row]

    assert compute_scores(3) == pytest.approx(compute_scores(0))


def test_attention_model_beats_unigram_baseline_on_held_out_texts(spark):
    scores = collect_by_id(language_model_scores(spark, sample_dir()))
    tokeniser = SubwordTokeniser(read_vocabulary())

    def encode_split(held_out):
        texts = [
            r["text"]
            for r in load_sample_rows()
            if scores[r["doc_id"]]["held_out"] == held_out
        ]
        normalised = [
            b"".join(b" " + w for w in text.encode().lower().split()) for text in texts
        ]
        return tokeniser.encode(pa.array(normalised).cast("string"))[0]

    counts = np.bincount(encode_split(False), minlength=tokeniser.end) + 0.01
    unigram_score = np.log10(counts / counts.sum())[encode_split(True)].sum()
    assert 0.93 * unigram_score < sum(
        row["score"] for row in scores.values() if row["held_out"]
    )


def test_training_uses_every_document_in_large_corpus(spark):
    class UnigramModel:
        """Stub that returns per-shard subword frequencies, which average to the corpus frequencies."""

        parameters = np.zeros(50_257, np.float32)

        def trained(self, ids, offsets, rate, seed):
            frequencies = np.bincount(ids, minlength=50_257) / (
                len(ids) + len(offsets) - 1
            )
            return frequencies.astype(np.float32)

    ranks = read_vocabulary()
    texts = [f" {i}" * (4_000 + 10 * i) for i in range(200)]
    n_words = sum(len(text.split()) for text in texts)
    training = TrainingConfig(shard_words=20_000, epochs=2)
    fitted_params = _fit_model(
        UnigramModel(), make_documents_df(spark, texts), n_words, ranks, training
    )
    ids, _ = SubwordTokeniser(ranks).encode(pa.array(texts))
    expected = np.bincount(ids, minlength=50_257) / (len(ids) + len(texts))
    np.testing.assert_allclose(fitted_params, expected, rtol=1e-6)


def test_additional_epochs_do_not_retokenise(spark):
    load_count = spark.sparkContext.accumulator(0)

    class VocabularySpy(bytes):
        """Vocabulary that counts the tokenisers built from it, including those on executors."""

        def splitlines(self):
            load_count.add(1)
            return bytes.splitlines(self)

    def count_tokeniser_loads(epochs):
        before = load_count.value
        model = AttentionModel(np.ones(50_257), MODEL_SHAPE)
        docs = make_documents_df(spark, ["a b a b", "b c"])
        ranks = VocabularySpy(read_vocabulary())
        _fit_model(model, docs, 6, ranks, TrainingConfig(epochs=epochs))
        return load_count.value - before

    assert 0 < count_tokeniser_loads(1) == count_tokeniser_loads(3)


def test_rebatch_shard_is_independent_of_input_batch_size(monkeypatch):
    monkeypatch.setattr("shelfsync.llm.lm_scoring.PORTION_BYTES", 50)
    texts = ["x" * (i * 7 % 13) for i in range(200)] + [""] * 200 + ["y" * 500, "z"]

    def rebatch(batch_size):
        batches = iter(pa.table({"text": texts}).to_batches(batch_size))
        return [chunk["text"].to_pylist() for chunk in _rebatch_shard(batches)]

    assert rebatch(1) == rebatch(7) == rebatch(1000) and sum(rebatch(7), []) == texts
    assert all(len(" ".join(chunk[1:])) < 50 for chunk in rebatch(7))


def test_rerun_skips_completed_epochs(spark, store_dir, monkeypatch):
    def compute_scores():
        docs = make_documents_df(spark, ["a b a b", "b c"])
        training = TrainingConfig(epochs=2)
        return collect_by_id(
            score_documents(docs, training=training, store_dir=store_dir)
        )

    first_run = compute_scores()
    monkeypatch.setattr("shelfsync.llm.lm_scoring._improve", lambda *_: 1 / 0)
    assert compute_scores() == first_run


def test_all_tokens_are_unknown_without_training_rows(spark):
    (row,) = score_documents(
        make_documents_df(spark, ["a b"]), "true", TrainingConfig(epochs=1)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(-3 * log10(50_257))


def test_empty_input_returns_no_rows(spark):
    assert (
        score_documents(
            make_documents_df(spark, []), training=TrainingConfig(epochs=1)
        ).collect()
        == []
    )
