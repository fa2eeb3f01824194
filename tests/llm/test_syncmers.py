from base64 import b64encode
from itertools import product
from statistics import median_low

import pytest
from xxhash import xxh64_intdigest

from shelfsync.llm.syncmers import (
    align_anchors,
    anchors,
    compare_with_next,
    compare_with_version,
    fingerprint_documents,
    anchor_similarity,
    spliced_anchors,
)
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
    get_texts_by_id,
)


def collect_smer_hashes(spark, texts, s):
    hashes_expr = f"transform(sequence(1, length(data) + 1), at -> hash(substring(data, at, {s})))"
    binary_df = make_documents_df(spark, list(texts.items())).selectExpr(
        "doc_id", "binary(text) AS data"
    )
    return dict(binary_df.repartition(2).selectExpr("doc_id", hashes_expr).collect())


@pytest.mark.parametrize(("k", "s"), [(24, 7), (5, 3), (16, 4)])
def test_anchors_are_closed_syncmers(spark, k, s):
    rows = [
        *make_edge_case_rows(long_words=5_000),
        (1, "a" * 40),
        (2, prose(2, 50)),
        (3, "x" * (k - 1)),
    ]
    texts = get_texts_by_id(rows)
    actual = collect_by_id(fingerprint_documents(make_documents_df(spark, rows), k, s))
    assert actual.keys() == texts.keys()
    for doc_id, smer_hashes in collect_smer_hashes(spark, texts, s).items():
        data = texts[doc_id].encode()
        windows = {
            pos: smer_hashes[pos : pos + k - s + 1] for pos in range(len(data) - k + 1)
        }
        kmers = {
            pos: data[pos : pos + k]
            for pos, h in windows.items()
            if min(h) in (h[0], h[-1])
        }
        kmers = kmers or {0: data}
        kmer_hashes = {
            pos: xxh64_intdigest(kmer, 42) % 2**32 for pos, kmer in kmers.items()
        }
        assert [anchor % 2**32 for anchor in actual[doc_id]["anchors"]] == list(
            kmer_hashes
        )
        packed = b"".join(value.to_bytes(4) for value in kmer_hashes.values())
        assert actual[doc_id]["fingerprint"] == b64encode(packed).decode()


def test_similarity_approximates_fraction_of_shared_text(spark):
    text_a, text_b, text_c = (prose(seed, 600) for seed in range(3))
    pairs = [
        (text_a, text_a),
        (text_a + text_b, text_c + text_a),
        (text_a, text_b),
        (None, ""),
        ("short", ""),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    anchors_df = pairs_df.select(anchors("a").alias("own"), anchors("b").alias("other"))
    similarities = [
        value
        for (value,) in anchors_df.select(anchor_similarity("other", "own")).collect()
    ]
    assert similarities == [1, pytest.approx(1 / 3, abs=0.04), 0, 1, 0]


def reference_similarity(*anchor_lists):
    left, right = (
        {anchor >> 32: anchor % 2**32 for anchor in reversed(anchor_list)}
        for anchor_list in anchor_lists
    )
    shifts = [right[kmer] - left[kmer] for kmer in left.keys() & right.keys()]
    tolerance = 64 + 0.05 * max(anchor_list[-1] % 2**32 for anchor_list in anchor_lists)
    median_shift = median_low(shifts or [0])
    return sum(abs(shift - median_shift) <= tolerance for shift in shifts) / len(
        left | right
    )


def test_next_and_version_comparisons_match_reference_similarity(spark):
    parts = [prose(seed, 80) for seed in range(10)]
    texts = [
        "\n".join(parts[::-1]),
        "\n".join(parts),
        " and more\n".join(parts),
        "ab" * 400,
    ]
    rows = [
        *zip((-(2**63), 255, 256, 257), texts),
        *make_edge_case_rows(long_words=2000),
        (256, texts[2]),
    ]
    paired_df = compare_with_next(make_documents_df(spark, rows))
    spliced_df = paired_df.selectExpr("*", "substr(text, 900) || next_text AS cut")
    result = compare_with_version(spliced_df, anchors("cut"), "cut").withColumn(
        "of_cut", anchors("cut")
    )
    actual = sorted(result.collect())
    assert [(row.doc_id, row.text) for row in actual] == list(
        get_texts_by_id(rows).items()
    )
    for row, next_row in zip(actual, actual[1:] + actual[:1]):
        assert row.next_text == next_row.text
        assert row.near_next == reference_similarity(row.anchors, next_row.anchors)
        assert row.near_cut == reference_similarity(row.anchors, row.of_cut)
    assert actual[0].near_next < 0.15 and actual[1].near_next > 0.85


def test_spliced_anchors_match_full_scan(spark):
    source = prose(4, 80, "aébc😀")
    texts = [source[size : 2 * size] for size in (0, 3, 14, 17, 22, 150)] + ["a" * 90]
    parts = {
        (text, text[:size])
        for text in texts
        for size in (0, 9, 16, 31, 48, 49, 71, 72, 150)
    }
    rows = [(*first, *second) for first, second in product(sorted(parts), repeat=2)]
    pairs_df = spark.createDataFrame(
        rows, "a string, head string, b string, tail string"
    )
    anchors_df = pairs_df.withColumns({"of_a": anchors("a"), "of_b": anchors("b")})
    result = anchors_df.select(
        spliced_anchors("head", "of_a", "tail", "of_b"), anchors("head || tail")
    )
    assert all(spliced == scanned for spliced, scanned in result.collect())


def test_align_anchors_locates_shifted_passage(spark):
    passage = prose(0, 100)
    texts = [
        prose(1, 50)[:100] + passage,
        prose(2, 90)[:350] + passage + "!",
        prose(3, 100),
    ]
    pairs_df = spark.createDataFrame(
        [(0, 1), (0, 1), (0, 2)], "doc_id long, other_id long"
    )
    (match,) = align_anchors(
        fingerprint_documents(make_documents_df(spark, texts)), pairs_df
    ).collect()
    assert (match.other_id, match.shift) == (1, 250)
    assert 98 <= match.start < 100 + 17 and len(texts[0]) - 17 < match.end <= len(
        texts[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
    assert compare_with_next(make_documents_df(spark, [])).collect() == []
