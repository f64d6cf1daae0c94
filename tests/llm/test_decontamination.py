"""Tests that compare phrase search, proximity search and decontamination with a brute-force scan."""

import random
from collections import Counter
from string import ascii_lowercase, digits

from pyspark.sql import DataFrameWriter

from stocktide.llm import queries, tables
from stocktide.llm.decontamination import drop_contaminated, find_contamination
from stocktide.llm.postings import PositionalIndex, extract_terms
from tests.llm import brute_force
from tests.llm.corpora import BENCHMARK_ITEMS, documents, read_rows
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.sources import columns


def test_phrase_and_proximity_search_with_broadcast_disabled(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(2)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randrange(40)) for _ in range(30)
    ]
    phrases = [rng.choices("abcde", k=length) for length in (1, 2, 2, 3, 3, 4, 6)] + [
        ["a", "absent"]
    ]
    term_counts = Counter(sum(texts, []))
    expected = []
    for phrase_id, phrase in enumerate(phrases):
        pivot = min(range(len(phrase)), key=lambda offset: term_counts[phrase[offset]])
        for doc_id, text in enumerate(texts):
            for start in (
                pos - pivot for pos, term in enumerate(text) if term == phrase[pivot]
            ):
                term_positions = [
                    [pos for pos, word in enumerate(text) if word == term]
                    for term in phrase
                ]
                distances = [
                    [abs(pos - expected_pos) for pos in positions]
                    for expected_pos, positions in enumerate(term_positions, start)
                ]
                expected.append(
                    (
                        doc_id,
                        phrase_id,
                        start,
                        max(
                            min(term_distances, default=9)
                            for term_distances in distances
                        ),
                    )
                )

    index = PositionalIndex.build(
        documents(
            spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
        )
    )
    matches = index.search(
        columns(spark, phrase_id=list(range(len(phrases))), terms=phrases), slop=1
    )
    actual = collect_sorted_tuples(
        matches.join(index.documents(), "entry"),
        "doc_id",
        "phrase_id",
        "start",
        "displacement",
    )
    assert actual == sorted(match for match in expected if match[-1] <= 1) and {
        match[-1] for match in actual
    } == {0, 1}


def test_terms_split_only_on_non_alphanumeric_ascii(spark):
    non_ascii = "\x80É\ud7ff\ue000\uffff\U00010000🍷\U0010ffff"
    docs = columns(spark, text=["".join(map(chr, range(128))) + non_ascii])
    assert docs.select(extract_terms(docs.text)).first()[0] == [
        digits,
        ascii_lowercase,
        ascii_lowercase,
        non_ascii,
    ]


def test_edge_cases_match_reference_without_python_udfs(
    spark, odd, odd_docs, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    item_ids, texts = zip(*BENCHMARK_ITEMS)
    result_df = find_contamination(
        odd_docs, columns(spark, item_id=list(item_ids), text=list(texts))
    )
    rows = collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert_same_rows(rows, brute_force.compute_contamination(odd, BENCHMARK_ITEMS))
    assert (16, 60, 3, [9], True) in rows and (17, 61, 3, [9], False) in rows
    assert plans and not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "Cross")
    )


def test_only_contaminated_rows_are_dropped(odd, odd_docs, odd_items):
    contamination_flags = [
        row[-1] for row in brute_force.compute_contamination(odd, BENCHMARK_ITEMS)
    ]
    clean_rows = [
        row
        for row, contaminated in zip(
            odd_docs.collect(), contamination_flags, strict=True
        )
        if not contaminated
    ]
    assert_same_rows(drop_contaminated(odd_docs, odd_items).collect(), clean_rows)


def test_benchmark_overlap_matches_reference_on_sample_data(spark, small_dir, small):
    reference_rows = brute_force.compute_contamination(
        small, read_rows(small_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            *fields,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            contaminated,
        )
        for *fields, item_ids, contaminated in reference_rows
    ]
    assert collect_sorted_tuples(
        queries.benchmark_overlap(spark, small_dir).drop("n_near")
    ) == sorted(expected)
    assert any(row[-1] for row in expected)


def test_handles_empty_corpus_and_empty_benchmark(spark, no_docs, odd_items):
    assert find_contamination(no_docs, odd_items).collect() == []
    result_df = find_contamination(
        documents(spark, [(1, "la la la")]), odd_items.limit(0)
    )
    assert collect_sorted_tuples(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(3, 0, [], False)]
