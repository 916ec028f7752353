"""Tests for detecting benchmark items, verbatim or with changed parameters. Items are synthetic."""

from __future__ import annotations

import re
from collections import Counter

from castmill.llm import queries
from castmill.llm.corpus import SCHEMAS, read_table
from castmill.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    create_df,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to see {1} and then walks {3} {4} back with {1} before lunch. "
    "If {5} rests after {2} {4} of walking, how many {4} has {6} still to go?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Mara", "Odo", 12, 7, "miles", "Mara", "Mara")


def benchmark(spark, texts):
    return create_df(spark, list(enumerate(texts)), SCHEMAS["benchmark"])


def get_contamination_flags(spark, texts, items) -> list[bool]:
    flagged_df = flag_contaminated(corpus(spark, texts), benchmark(spark, items))
    return [row.contaminated for row in flagged_df.orderBy("doc_id").collect()]


def test_flags_substituted_parameters_only_when_consistent(spark, rng):
    consistent = QUESTION_TEMPLATE.format(
        "Ike", "Una", "1,250.5", 3, "km", "Ike", "Ike"
    )
    inconsistent = QUESTION_TEMPLATE.format("Ike", "Una", 9, 3, "km", "Una", "Bo")
    wrong_types = QUESTION_TEMPLATE.format(1, 2, "Ike", "Una", "Bo", 1, 1)
    texts = [
        f"{prose(rng, 30)} {text} {prose(rng, 30)}"
        for text in (consistent, inconsistent, wrong_types)
    ]
    texts.append(
        f"{consistent} {QUESTION_TEMPLATE.format('Al', 'Bo', 1, 2, 'feet', 'Al', 'Al')}"
    )
    assert get_contamination_flags(spark, texts, [BENCHMARK_ITEM]) == [
        True,
        False,
        False,
        True,
    ]
    leak = find_leaks(
        corpus(spark, texts[:1]), benchmark(spark, [BENCHMARK_ITEM])
    ).first()
    assert (leak.verbatim_tokens, leak.matched_tokens) == (0, leak.item_tokens)


def test_flags_copies_regardless_of_case_whitespace_and_position(spark, rng):
    words = BENCHMARK_ITEM.split()
    copies = [
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower(),
        BENCHMARK_ITEM.title(),
        " |\n".join(words),
        " ".join(words[5:18]),
    ]
    copies += [
        f"{prose(rng, 100_000)} {BENCHMARK_ITEM}",
        "So: which bird lays square eggs? None.",
    ]
    clean = [
        " ".join(words[5:17]),
        "yes or no",
        " ".join(map(str, range(50, 99))),
        *EDGE_CASE_TEXTS,
    ]
    items = [
        BENCHMARK_ITEM,
        "Which bird lays square eggs?",
        "yes or no",
        "1 2 3 4 5 6 7 8 9",
        None,
        "",
        BENCHMARK_ITEM,
    ]
    assert get_contamination_flags(spark, copies + clean, items) == [True] * len(
        copies
    ) + [False] * len(clean)


def test_matched_token_counts_equal_brute_force_reference(
    spark, rng, without_broadcasts
):
    items, texts = (
        [rng.choices("abc", k=size) for _ in range(25)] for size in (40, 300)
    )
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            starts = [
                pos
                for pos in range(33)
                if "".join(item[pos : pos + 8]) in "".join(text)
            ]
            if starts:
                expected[doc_id, item_id] = len(
                    {pos + n for pos in starts for n in range(8)}
                )
    documents_df = corpus(spark, [" ".join(text) for text in texts])
    matches = find_leaks(documents_df, benchmark(spark, map(" ".join, items))).collect()
    assert {
        (row.doc_id, row.item_id): row.matched_tokens for row in matches
    } == expected


def get_leak_matches(spark, texts, items, **options) -> dict[tuple, tuple]:
    rows = find_leaks(
        corpus(spark, texts), benchmark(spark, items), **options
    ).collect()
    return {(row.doc_id, row.item_id): (row.matched_tokens, row.leaked) for row in rows}


def test_flags_parameter_heavy_items_with_substituted_values(spark, rng):
    templates = [
        "John drove {} miles in {} hours and Mary drove {} miles in {} hours. Who drove faster?",
        "Add {} kg to {} kg, {} kg and {} kg.",
        "Is {} km over {} miles?",
        "now sort this list: {} {} {} {} 31 32 33 34 35 36 37",
        "{} {} {} {} 31 32 33 34 35 36 37: which comes after these?",
    ]
    items = [template.format(120, 2, 90, 3) for template in templates]
    texts = [
        f"{prose(rng, 9)} {template.format(75, 4, 60, 5)} {prose(rng, 9)}"
        for template in templates
    ]
    texts += [template.format(8, 7, 6, 5) for template in templates]
    sizes = [18, 11, 6, 15, 15]
    assert get_leak_matches(spark, texts, items) == {
        (n, n % 5): (sizes[n % 5], True) for n in range(10)
    }


def test_wide_templates_require_matching_literals_and_consistent_values(spark):
    item = "Al 1 Bo 2 Al 1 Bo 2 beats Al 1 Bo 2"
    texts = [
        "Cy 5 Di 6 Cy 5 Di 6 beats Cy 5 Di 6",
        "Cy 5 Di 6 Cy 5 Di 6 meets Cy 5 Di 6",
    ]
    texts.append("Cy 5 Di 6 Ed 7 Fay 8 beats Gus 9 Hal 3")
    assert get_contamination_flags(spark, texts, [item]) == [True, False, False]


def test_boilerplate_matches_are_pruned_but_count_towards_each_leaked_item(spark, rng):
    opening = prose(rng, 10)
    instruction = prose(rng, 20)
    prefixes = [opening] * 200 + [instruction] * 200
    items = [f"{prefix} {'x' * n}{prose(rng, 20)}" for n, prefix in enumerate(prefixes)]
    items += [
        BENCHMARK_ITEM.replace("12", str(n)).replace(" 7 ", f" {n + 1} ")
        for n in range(100, 300)
    ]
    texts = [
        opening,
        instruction,
        BENCHMARK_ITEM,
        " ".join(items[150].split()[:13]),
        items[350],
    ]
    assert get_leak_matches(spark, texts, items) == {
        **{(1, n): (20, True) for n in range(200, 400)},
        **{(2, n): (len(BENCHMARK_ITEM.split()), True) for n in range(400, 600)},
        (3, 150): (13, True),
        **{(4, n): (20, True) for n in range(200, 400)},
        (4, 350): (40, True),
    }


def test_counts_all_items_sharing_a_leaked_passage(spark, rng):
    passages = {count: prose(rng, 20) for count in (16, 17, 200)}
    items = [
        f"{text} {prose(rng, 20)}"
        for count, text in passages.items()
        for _ in range(count)
    ]
    documents_df = corpus(spark, [*passages.values(), items[16], items[100]])
    flagged = (
        flag_contaminated(documents_df, benchmark(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    expected = [(16, 0, 20), (17, 16, 20), (200, 33, 20), (17, 16, 40), (200, 100, 40)]
    assert [
        (row.n_items, row.item_id, row.matched_tokens) for row in flagged
    ] == expected


def test_boilerplate_pruning_does_not_change_detected_leaks(
    spark, rng, without_broadcasts
):
    def generate_phrases(count: int, min_words: int, max_words: int) -> list[str]:
        words = ["so"] * 9 + ["be"] * 5 + ["Al", "Bo"]
        sizes = (rng.randint(min_words, max_words) for _ in range(count))
        return [" ".join(rng.choices(words, k=size)) for size in sizes]

    def get_max_overlaps(matches: dict) -> dict:
        leaks = [
            (doc_id, tokens)
            for (doc_id, _), (tokens, leaked) in matches.items()
            if leaked
        ]
        return dict(sorted(leaks))

    texts = generate_phrases(200, 5, 25)
    items = generate_phrases(80, 7, 30)
    baseline, pruned = (
        get_leak_matches(spark, texts, items, stock_items=limit)
        for limit in (len(items), 1)
    )
    assert (
        get_max_overlaps(pruned) == get_max_overlaps(baseline)
        and 20 < len(get_max_overlaps(baseline)) < 180
    )
    assert pruned.keys() < baseline.keys()
    assert (
        {pair for pair in baseline.items() if pair[1][1]}
        <= pruned.items()
        <= baseline.items()
    )
    condensed_df = find_leaks(
        corpus(spark, texts), benchmark(spark, items), stock_items=1, condensed=True
    )
    counts = condensed_df.filter("leaked").groupBy("doc_id").sum("n_items").collect()
    assert dict(counts) == Counter(
        doc_id for (doc_id, _), (_, leaked) in baseline.items() if leaked
    )


def test_finds_short_items_of_each_length_including_at_end_of_text(spark, rng):
    items = [prose(rng, size) for size in (5, 6, 7, 8)]
    texts = [
        f"{prose(rng, 9)} {item}{suffix}"
        for suffix in ("", " and so on")
        for item in items
    ]
    texts += [item.rpartition(" ")[0] for item in items]
    assert get_leak_matches(spark, texts, items) == {
        (n, n % 4): (5 + n % 4, True) for n in range(8)
    }


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [
        (BENCHMARK_ITEM, 1),
        (BENCHMARK_ITEM, 1),
        ("clean", 2),
        ("clean", 2),
        (None, 3),
        ("clean", None),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows, "text string, doc_id long")
    )
    clean_df = drop_contaminated(
        documents_df, with_conflicting_columns(benchmark(spark, [BENCHMARK_ITEM]))
    )
    assert clean_df.columns == documents_df.columns
    assert [row[:2] for row in clean_df.collect()] == rows[2:]
    assert get_contamination_flags(spark, [BENCHMARK_ITEM], []) == [False]
    assert get_contamination_flags(spark, [], [BENCHMARK_ITEM]) == []


def test_sample_corpus_flags_match_13_gram_overlap(spark, usual_folder):
    def get_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    items = read_table(spark, usual_folder, "benchmark").collect()
    item_ngrams = set().union(*(get_ngrams(row.text) for row in items))
    documents = read_table(spark, usual_folder, "documents").collect()
    flagged_df = queries.benchmark_leaks(spark, usual_folder)
    expected = {
        row.doc_id: not item_ngrams.isdisjoint(get_ngrams(row.text))
        for row in documents
    }
    assert dict(flagged_df.select("doc_id", "contaminated").collect()) == expected
    assert any(expected.values()) and not uses_python_udf(flagged_df)
