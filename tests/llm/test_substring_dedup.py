import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsync.llm.batches import concat_ranges, get_utf8_buffers
from shelfsync.llm.prefix_free import PrefixFreeParser
from shelfsync.llm.queries import deduplicated_passages
from shelfsync.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
    load_sample_rows,
    get_texts_by_id,
)
from tests.support import sample_dir

TEXTS = st.lists(st.text("ab\x00", max_size=60).map(str.encode), min_size=1, max_size=5)


def brute_force_dedup(texts, min_bytes):
    seen, results = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        substrings = [
            data[pos : pos + min_bytes] for pos in range(len(data) - min_bytes + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for pos, substring in enumerate(substrings):
            if substring in seen:
                duplicate_mask[pos : pos + min_bytes] = b"\1" * min_bytes
        seen.update(substrings)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": [{"start": run[0], "end": run[-1] + 1} for run in runs],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        }
    return results


@settings(deadline=None)
@given(TEXTS, st.integers(8, 21))
def test_parser_order_matches_naive_sort_for_full_depth_suffixes(texts, depth):
    parser, (data, offsets) = PrefixFreeParser(depth), get_utf8_buffers(pa.array(texts))
    text_ids, starts, leads = parser.triggers(data, offsets)
    ends = np.minimum(starts + depth - 1, offsets[text_ids + 1])
    phrases = [data[begin:end].tobytes() for begin, end in zip(starts - leads, ends)]
    counts = np.array([max(len(phrase) - depth + 1, 0) for phrase in phrases], int)
    expected = sorted(
        t[pos : pos + depth] for t in texts for pos in range(len(t) - depth + 1)
    )
    assert counts.sum() == len(expected)
    if expected:
        phrase_ids = np.repeat(np.arange(len(phrases)), counts)
        suffix_offsets = concat_ranges(0, counts)
        order, is_class_start = parser.suffix_classes(
            *get_utf8_buffers(pa.array(phrases)), leads, phrase_ids, suffix_offsets
        )
        assert [
            phrases[phrase_ids[i]][suffix_offsets[i] :][:depth] for i in order
        ] == expected
        assert is_class_start.tolist() == [
            a != b for a, b in zip([None, *expected], expected)
        ]


def test_removal_requires_fifty_byte_match_within_one_earlier_document(spark):
    text = prose(0, 40)
    rows = [
        text[:100],
        text[100:200],
        f"<{text[10:59]}>",
        f"[{text[10:60]}]",
        text[70:130],
    ]
    actual = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, [*rows, prose(5, 20) * 3]))
    )
    assert {
        doc_id: row["kept"] for doc_id, row in actual.items() if row["removed"]
    } == {3: b"[]"}


@pytest.mark.parametrize(
    ("size", "hot_phrases"), [(50, 10**9), (50, 2), (9, 50), (101, 50)]
)
def test_dedup_matches_brute_force_on_edge_cases_and_repetitive_texts(
    spark, size, hot_phrases
):
    rng = random.Random(size)
    fragments = [prose(seed, rng.randint(1, 30), "aéb") for seed in range(12)] + [
        "\x00" * 70,
        "ab" * 40,
    ]
    rows = [(7 * i - 50, "".join(rng.choices(fragments, k=5))) for i in range(150)]
    long_text = prose(1, 40_000)
    rows += [
        *make_edge_case_rows(),
        (20_000, long_text[5:-5]),
        (20_001, "z" * 12_000),
        (20_002, "z" * 15_000),
    ]
    result = remove_repeated_passages(make_documents_df(spark, rows), size, hot_phrases)
    assert collect_by_id(result) == brute_force_dedup(get_texts_by_id(rows), size)
    assert result.count() == len(rows) - 1


def test_job_counts_and_hashes_match_brute_force(spark):
    expected = brute_force_dedup(
        {row["doc_id"]: row["text"] for row in load_sample_rows()}, 50
    )
    actual = collect_by_id(deduplicated_passages(spark, sample_dir()))
    assert actual.keys() == expected.keys()
    for doc_id, row in expected.items():
        assert actual[doc_id]["n_removed"] == row["n_bytes"] - len(row["kept"])
        assert actual[doc_id]["n_spans"] == len(row["removed"])
        assert actual[doc_id]["kept_sha256"] == sha256(row["kept"]).hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
