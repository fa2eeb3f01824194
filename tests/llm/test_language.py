from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest

from shelfsync.llm.language import (
    ContextTree,
    filter_known_languages,
    detect_language,
    fit_language_models,
)
from shelfsync.llm.queries import document_languages
from tests.llm.support import collect_by_id, make_documents_df, prose, load_sample_rows
from tests.support import sample_dir

MODEL_ORDER = 3
TRAINING_TEXTS = {"aa": prose(1, 300, "abcde"), "bb": prose(2, 300, "cdéfg")}


def reference_code_length(training_text, text):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    counts_by_context = defaultdict(Counter)
    padded = (" " * MODEL_ORDER + training_text).encode()
    for pos in range(MODEL_ORDER, len(padded)):
        for order in range(MODEL_ORDER + 1):
            counts_by_context[padded[pos - order : pos]][padded[pos]] += 1
    bits = 0
    padded = (" " * MODEL_ORDER + text).encode()
    for pos in range(MODEL_ORDER, len(padded)):
        excluded = set()
        for order in range(MODEL_ORDER, -1, -1):
            byte_counts = counts_by_context[padded[pos - order : pos]]
            candidates = {
                byte: n for byte, n in byte_counts.items() if byte not in excluded
            }
            if candidates:
                bits -= log2(
                    candidates.get(padded[pos], len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if padded[pos] in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += log2(256 - len(excluded))
    return bits


def collect_predictions(spark, rows, trees):
    predictions_df = make_documents_df(spark, rows).withColumn(
        "verdict", detect_language("text", trees)
    )
    return collect_by_id(predictions_df.select("doc_id", "verdict.*"))


@pytest.fixture(scope="module")
def trees(spark):
    rows = [
        (doc_id, text, lang)
        for doc_id, (lang, text) in enumerate(TRAINING_TEXTS.items())
    ]
    invalid_rows = [
        (7, "zzz", None),
        (8, None, "cc"),
        (9, "123", "cc"),
        (None, "zzz", "cc"),
    ]
    return fit_language_models(
        make_documents_df(spark, rows + invalid_rows), MODEL_ORDER
    )


def test_probabilities_sum_to_one_for_each_context():
    sampled_ngrams = np.random.default_rng(0).choice(4, (300, 3)) @ [65536, 256, 1]
    ngrams, counts = np.unique(sampled_ngrams, return_counts=True)
    tree = ContextTree(ngrams, counts, 2)
    for context in (0x0000, 0x0103, 0x0902, 0x0209):
        assert np.exp2(
            -tree.code_lengths(context * 256 + np.arange(256))
        ).sum() == pytest.approx(1)


def test_code_lengths_match_reference(spark, trees):
    texts = [
        "c",
        "dc cd",
        prose(3, 30, "abcde"),
        prose(4, 30, "cdéfg"),
        prose(5, 20, "axé"),
    ]
    for doc_id, row in collect_predictions(spark, texts, trees).items():
        bits = {
            lang: reference_code_length(training_text, texts[doc_id])
            for lang, training_text in TRAINING_TEXTS.items()
        }
        best_lang = min(bits, key=bits.get)
        assert row["lang_pred"] == best_lang
        assert row["bits_per_byte"] == pytest.approx(
            bits[best_lang] / len(texts[doc_id].encode())
        )
        assert row["score"] == pytest.approx(
            1 / sum(2 ** (bits[best_lang] - n) for n in bits.values())
        )


def test_long_text_is_scored_without_truncation(spark, trees):
    text = f"{prose(6, 5_000, 'abcde')} {prose(7, 20_000, 'cdéfg').upper() * 20}"
    assert (
        collect_predictions(spark, [text, "abc", (0, text)], trees)[0]["lang_pred"]
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, trees):
    assert sorted(trees) == ["aa", "bb"]
    predictions = collect_predictions(spark, [None, "", "12 + 3 😀"], trees)
    assert [(row["lang_pred"], row["score"]) for row in predictions.values()] == [
        ("und", 0)
    ] * 3


def test_breaks_ties_alphabetically_by_language(spark, trees):
    row = collect_predictions(spark, ["abc"], {"y": trees["aa"], "x": trees["aa"]})[0]
    assert (row["lang_pred"], row["score"]) == ("x", 0.5)


def test_unknown_scripts_are_rejected(spark, trees):
    docs_df = make_documents_df(
        spark, [prose(8, 20, "abcde"), prose(9, 20, "жщюя"), None]
    )
    assert list(collect_by_id(filter_known_languages(docs_df, trees))) == [0]


def test_handles_empty_input_and_no_models(spark, trees):
    assert (
        fit_language_models(make_documents_df(spark, []))
        == {}
        == collect_predictions(spark, [], trees)
    )
    assert collect_predictions(spark, ["abc"], {})[0]["lang_pred"] == "und"


def test_classifies_held_out_documents_accurately(spark):
    predictions = collect_by_id(document_languages(spark, sample_dir("sf0.01")))
    held_out_rows = [
        row
        for row in load_sample_rows(size="sf0.01")
        if predictions[row["doc_id"]]["held_out"]
    ]
    num_correct = sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out_rows
    )
    assert len(held_out_rows) > 300 and num_correct / len(held_out_rows) > 0.98
