from base64 import b64decode
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsync.llm.byte_bpe import read_vocabulary
from shelfsync.llm.corpus import materialize
from shelfsync.llm.packing import (
    fill_batches,
    optimal_buckets,
    pack_documents,
    plan_batches,
    token_sequences,
)
from shelfsync.llm.queries import training_batches
from shelfsync.llm.subwords import SPLIT_PATTERN, SubwordTokeniser
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    prose,
    load_sample_and_edge_case_rows,
    load_sample_rows,
    get_texts_by_id,
)
from tests.support import sample_dir


@cache
def tokenizers():
    entries = map(bytes.split, read_vocabulary().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return SubwordTokeniser(read_vocabulary()), reference


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("the's  \n\t  é1.😀", max_size=30), min_size=1, max_size=4))
def test_batched_tokeniser_matches_tiktoken(texts):
    tokeniser, reference = tokenizers()
    ids, offsets = tokeniser.encode(pa.array(texts))
    expected = [reference.encode_ordinary(text) for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert tokeniser.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_very_long_word_round_trips():
    tokeniser, reference = tokenizers()
    text = "start " + "aé" * 300_000
    assert reference.decode(tokeniser.encode(pa.array([text]))[0].tolist()) == text


def test_long_word_token_ids_match_tiktoken():
    tokeniser, reference = tokenizers()
    texts = [
        f"a {prose(1, 3000).replace(' ', '')} b",
        "漢字の" * 900,
        "x" + " " * 3000 + "y's",
    ]
    ids, offsets = tokeniser.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [reference.encode_ordinary(text) for text in texts]


def test_optimal_buckets_prefers_lower_boundary_on_ties():
    assert optimal_buckets(np.array([1, 2, 3]), np.array([1, 1, 1]), 2).tolist() == [
        1,
        3,
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_buckets_minimises_padding(histogram, n_buckets):
    lengths = sorted(histogram)

    def compute_padded_size(boundaries):
        return sum(
            n * min(x for x in boundaries if x >= size) for size, n in histogram.items()
        )

    actual = optimal_buckets(
        np.array(lengths), np.array([histogram[n] for n in lengths]), n_buckets
    )
    candidates = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    assert len(actual) <= n_buckets
    assert compute_padded_size(actual) == min(
        compute_padded_size([*splits, lengths[-1]]) for splits in candidates
    )


def test_batches_contain_each_full_document_exactly_once(spark):
    rows, (tokeniser, reference) = load_sample_and_edge_case_rows(), tokenizers()
    sequences_df = materialize(
        token_sequences(make_documents_df(spark, rows), max_length=256)
    )
    plan = plan_batches(sequences_df, buckets=4, batch_tokens=2048)
    batches = collect_by_id(fill_batches(plan), "batch_id")
    plan_rows = sorted(plan.collect())
    tokens_by_doc = defaultdict(list)
    for row in plan_rows:
        columns = ("input_ids", "doc_ids", "token_starts", "lengths")
        input_ids, *metadata = (
            batches[row.batch_id][name][row.slot] for name in columns
        )
        assert metadata == [row.doc_id, row.token_start, row.n_tokens]
        assert input_ids[row.n_tokens :] == [tokeniser.end] * (
            row.padded_length - row.n_tokens
        )
        tokens_by_doc[row.doc_id] += input_ids[: row.n_tokens]
    assert tokens_by_doc == {
        doc_id: [*reference.encode_ordinary(t), tokeniser.end]
        for doc_id, t in get_texts_by_id(rows).items()
    }

    batch_sizes = Counter((row.padded_length, row.batch_id) for row in plan_rows)
    assert sorted(batch_id for _, batch_id in batch_sizes) == list(range(len(batches)))
    assert all(length * n <= 2048 for (length, _), n in batch_sizes.items())
    assert sum(n < 2048 // length for (length, _), n in batch_sizes.items()) <= 4
    assert (
        sorted(plan_batches(sequences_df.repartition(5), 4, 2048).collect())
        == plan_rows
    )


def test_sharded_bucket_has_at_most_one_partial_batch_per_shard(spark, monkeypatch):
    monkeypatch.setattr("shelfsync.llm.packing._SHARD_TOKENS", 1)
    batches = pack_documents(
        make_documents_df(spark, ["one two three"] * 1000), batch_tokens=40
    ).collect()
    assert sorted(batch.batch_id for batch in batches) == list(range(len(batches)))
    assert sorted(doc_id for batch in batches for doc_id in batch.doc_ids) == list(
        range(1000)
    )
    assert max(len(batch.input_ids) for batch in batches) == 10
    assert sum(len(batch.input_ids) < 10 for batch in batches) <= 13


def test_job_padding_overhead_is_under_ten_percent(spark):
    batches = training_batches(spark, sample_dir()).collect()
    n_tokens = sum(
        len(tokenizers()[1].encode_ordinary(row["text"])) + 1
        for row in load_sample_rows()
    )
    assert sum(sum(batch.lengths) for batch in batches) == n_tokens
    assert (
        sum(len(row) for batch in batches for row in batch.input_ids) < 1.1 * n_tokens
    )


def test_empty_input_returns_no_batches(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []
