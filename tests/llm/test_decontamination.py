"""Tests for benchmark decontamination. All questions and the people in them are fictional."""

import random
import re
from itertools import product

from shelfsync.llm.decontamination import MatchConfig, find_leaks, flag_contaminated
from shelfsync.llm.queries import benchmark_contamination
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir

QUESTION_TEMPLATE = (
    "{0} buys {3} {5} of rice at the market and gives {4} {5} of it to {1}, who wants to cook."
    " How much of the rice does {2} still have in the bag?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Ann", "Bob", "Ann", 12, 5, "kg")
RENAMED = QUESTION_TEMPLATE.format(
    "Émile", "Chen", "Émile", "1,250.5", "seven", "pounds"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (9, ORIGINAL),
    (2, "which river flows through the capital?"),
    (3, "yes or no"),
    (4, "1 2 3 4 5 6 7 8 9"),
    (5, None),
    (6, "小明有5个苹果，吃了2个，还剩几个？"),
    (None, prose(7, 30)),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def test_flags_copied_and_reparameterised_questions(spark):
    item_ids_by_text = {
        f"{prose(1, 30)} {ORIGINAL} {prose(2, 30)}": [1],
        RENAMED: [1],
        ORIGINAL.replace("does Ann", "does Anne"): [1],
        ORIGINAL.upper().replace(" ", " | "): [1],
        f"{prose(3, 100_000)} {ORIGINAL.title()}": [1],
        f"Which river flows through the capital? {ORIGINAL} {ORIGINAL}": [1, 2],
        "问：小明有12个苹果，吃了7个，还剩几个？": [6],
    }
    clean_texts = [
        QUESTION_TEMPLATE.format("Cy", "Di", "Di", 9, 2, "cups"),
        "Ann buys 12 kg of rice at the market and walks home.",
        "Say yes or no to 9 8 7 6 5 4 3 2 1.",
        prose(7, 30),
    ]
    rows = [
        *enumerate([*item_ids_by_text, *clean_texts]),
        (1, RENAMED),
        *make_edge_case_rows(),
    ]
    result_df = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    )
    actual = {
        doc_id: row["item_ids"]
        for doc_id, row in collect_by_id(result_df).items()
        if row["contaminated"]
    }
    assert actual == dict(enumerate(item_ids_by_text.values()))
    assert result_df.count() == len(rows) - 1


def test_reports_leak_offsets_and_changed_slot_count(spark):
    text = f"😀 intro: {RENAMED} Next."
    (leak,) = find_leaks(
        make_documents_df(spark, [text, (0, text)]), make_benchmark_df(spark)
    ).collect()
    assert (leak.coverage, leak.changed_slots) == (1, 7)
    assert text[leak.start : leak.end] == RENAMED.rstrip("?")


def test_configured_instruction_alone_is_not_flagged(spark):
    instruction = prose(100, 25)
    items = [(item_id, f"{instruction} {prose(item_id, 10)}") for item_id in range(40)]
    variants = [
        (item_id, QUESTION_TEMPLATE.format("Ann", "Bob", "Ann", item_id, 5, "kg"))
        for item_id in range(40, 60)
    ]
    docs_df = make_documents_df(spark, [instruction, items[7][1], RENAMED])
    config = MatchConfig(instructions=[instruction])
    actual = collect_by_id(
        flag_contaminated(docs_df, make_benchmark_df(spark, items + variants), config)
    )
    assert [actual[doc_id]["item_ids"] for doc_id in range(3)] == [
        [],
        [7],
        list(range(40, 60)),
    ]
    assert (actual[0]["contaminated"], actual[1]["coverage"]) == (False, 1)


def test_flags_shared_passage_regardless_of_item_count(spark):
    item_counts = (10, 11, 1000)
    passages = [prose(count, 200) for count in item_counts]
    items = {
        10_000 * count + i: f"{passage} {prose(10_000 * count + i, 8)}"
        for count, passage in zip(item_counts, passages)
        for i in range(count)
    }
    docs_df = make_documents_df(spark, [*passages, items[110_007]])
    actual = collect_by_id(
        flag_contaminated(docs_df, make_benchmark_df(spark, list(items.items())))
    )
    for doc_id, count in enumerate(item_counts):
        assert actual[doc_id]["shared_passages"] == [
            {"item_id": 10_000 * count, "n_items": count}
        ]
        assert (actual[doc_id]["contaminated"], actual[doc_id]["coverage"]) == (
            True,
            200 / 208,
        )
    assert (actual[3]["item_ids"], actual[3]["coverage"]) == ([110_007], 1)


def test_short_items_are_matched_literally_and_reported_separately(spark):
    docs_df = make_documents_df(
        spark, ["Yes, or no? Yes or no! 7 kg", "yes or maybe 8 kg", "no"]
    )
    actual = collect_by_id(
        flag_contaminated(
            docs_df,
            make_benchmark_df(spark, [*BENCHMARK_ITEMS, (10, "7 kg"), (11, "no")]),
        )
    )
    assert [actual[doc_id]["short_item_ids"] for doc_id in range(3)] == [
        [3, 10, 11],
        [],
        [11],
    ]
    assert not any(row["contaminated"] for row in actual.values())


def reference_match_count(item_words, doc_words):
    """Count the item's words that are covered by consistent alignments with the document."""

    def get_placeholder(word, mask_names):
        is_name = mask_names and word.istitle()
        return (
            "#"
            if word.isdigit()
            else "~" if word in ("kg", "cups") else "@" if is_name else ""
        )

    covered_positions = set()
    for offset in range(-len(item_words), len(doc_words)):
        slots = set()
        for start, mask_names in product(
            range(max(-offset, 0), len(item_words) - 7), (False, True)
        ):
            item_ngram, doc_ngram = (
                item_words[start : start + 8],
                doc_words[start + offset : start + offset + 8],
            )
            templates = [
                [get_placeholder(w, mask_names) or w for w in ngram]
                for ngram in (item_ngram, doc_ngram)
            ]
            has_enough_literals = (
                sum(not get_placeholder(word, mask_names) for word in item_ngram) >= 3
            )
            if (
                templates[0] == templates[1]
                if has_enough_literals
                else item_ngram == doc_ngram and not mask_names
            ):
                slots |= {
                    (pos, get_placeholder(item_words[pos], mask_names))
                    for pos in range(start, start + 8)
                }
        item_to_doc, doc_to_item, consistent = {}, {}, []
        for pos, placeholder in sorted(slot for slot in slots if slot[1]):
            forward_matches = (
                item_to_doc.setdefault(item_words[pos], doc_words[pos + offset])
                == doc_words[pos + offset]
            )
            reverse_matches = (
                doc_to_item.setdefault(doc_words[pos + offset], item_words[pos])
                == item_words[pos]
            )
            consistent.append(
                forward_matches and (placeholder != "@" or reverse_matches)
            )
        verbatim = [item_words[pos] == doc_words[pos + offset] for pos, _ in slots]
        if any(10 * sum(flags) >= 9 * len(flags) for flags in (consistent, verbatim)):
            covered_positions |= {pos for pos, _ in slots}
    return len(covered_positions)


def test_template_and_slot_matching_agrees_with_reference(spark):
    rng = random.Random(1)
    pools = [["Ann", "Bob", "Cy", "Di"], ["3", "4", "75"], ["kg", "cups"]]
    items = [
        [
            rng.choice(rng.choice(pools)) if rng.random() < 0.3 else word
            for word in text.split()
        ]
        for text in (prose(seed, rng.randint(10, 40)) for seed in range(40))
    ]
    docs = []
    for item in items:
        substitutions = {
            a: b for pool in pools for a, b in zip(pool, rng.sample(pool, len(pool)))
        }
        scrambled = [rng.choice(next((p for p in pools if w in p), [w])) for w in item]
        renamed = [substitutions.get(word, word) for word in item]
        docs += [
            renamed,
            ["so", *scrambled],
            renamed[rng.randrange(len(item)) :],
            item[:20],
            item[:19],
        ]
    benchmark_df = make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    leaks = find_leaks(
        make_documents_df(spark, list(map(" ".join, docs))), benchmark_df
    ).collect()
    actual = {(leak.doc_id, leak.item_id): leak.coverage for leak in leaks}
    match_counts = {
        (doc_id, doc_id // 5): reference_match_count(items[doc_id // 5], doc)
        for doc_id, doc in enumerate(docs)
    }
    coverages = {
        pair: count / len(items[pair[1]]) for pair, count in match_counts.items()
    }
    assert actual == {
        pair: coverage
        for pair, coverage in coverages.items()
        if coverage >= 0.6 or match_counts[pair] >= 20
    }
    assert all((5 * item_id, item_id) in actual for item_id in range(len(items)))


def test_flags_renamed_copy_regardless_of_template_frequency(spark):
    names = prose(11, 30).title().split()
    items = [
        (item_id, QUESTION_TEMPLATE.format(name, "Bob", name, 12, 5, "kg"))
        for item_id, name in enumerate(names)
    ]
    swapped_roles = QUESTION_TEMPLATE.format("Cy", "Di", "Di", 9, 2, "cups")
    docs_df = make_documents_df(spark, [RENAMED, swapped_roles, RENAMED[:60]])
    for count in (10, 11, 30):
        actual = collect_by_id(
            flag_contaminated(docs_df, make_benchmark_df(spark, items[:count]))
        )
        assert [actual[doc_id]["item_ids"] for doc_id in range(3)] == [
            list(range(count)),
            [],
            [],
        ]
        assert (actual[0]["coverage"], actual[0]["changed_slots"]) == (1, 7 * count)


def test_passage_shared_by_near_duplicate_items_matches_verbatim_and_renamed(spark):
    items = [(item_id, f"{ORIGINAL} {prose(item_id, 1)}") for item_id in range(12)]
    actual = collect_by_id(
        flag_contaminated(
            make_documents_df(spark, [ORIGINAL, RENAMED]),
            make_benchmark_df(spark, items),
        )
    )
    assert all(
        row["shared_passages"] == [{"item_id": 0, "n_items": 12}]
        for row in actual.values()
    )


def test_items_of_mostly_numbers_and_units_are_matched_literally(spark):
    items = [(1, "What is 12 + 7 * 3 - 5 + 2 + 8?"), (2, "3 kg + 40 g + 2 lb")]
    copies = [f"{prose(1, 9)} {text} {prose(2, 9)}" for _, text in items]
    clean_texts = ["What is 13 + 6 * 4 - 1 + 9 + 7?", "3 km + 40 m + 2 ft"]
    docs_df = make_documents_df(spark, [*copies, copies[0].upper(), *clean_texts])
    actual = collect_by_id(flag_contaminated(docs_df, make_benchmark_df(spark, items)))
    assert [actual[doc_id]["item_ids"] for doc_id in range(5)] == [
        [1],
        [2],
        [1],
        [],
        [],
    ]
    assert (actual[0]["coverage"], actual[0]["changed_slots"]) == (1, 0)


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = make_documents_df(
        spark, ["which river flows", "through the capital"], 1
    ).orderBy("doc_id")
    assert find_leaks(docs_df, make_benchmark_df(spark)).collect() == []


def test_job_flags_documents_with_long_ngram_overlap(spark):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row["text"])
            for row in load_sample_rows("benchmark", "sf0.01")
        )
    )
    docs = load_sample_rows(size="sf0.01")
    expected = {
        row["doc_id"]: bool(extract_ngrams(row["text"]) & benchmark_ngrams)
        for row in docs
    }
    actual = collect_by_id(benchmark_contamination(spark, sample_dir("sf0.01")))
    assert any(expected.values())
    assert {doc_id: row["contaminated"] for doc_id, row in actual.items()} == expected


def test_empty_inputs_return_no_leaks(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_df(spark, [ORIGINAL]), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
