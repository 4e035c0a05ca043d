"""Test containment search against a brute-force comparison of all benchmark items and documents."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
import regex

from bidloom.llm import queries
from bidloom.llm.decontamination import drop_contaminated, find_contamination
from bidloom.storage.scratch import materialize
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.task_metrics import measure_query

TEMPLATE = "which of the following statements is true of"
BENCHMARK_ITEMS = [
    *[(i, generate_text(i, size)) for i, size in enumerate([5, 9, 14, 54, 300])],
    *[(10 + i, f"{TEMPLATE} {generate_text(50 + i, 12)}") for i in range(25)],
    (40, generate_text(2, 14)),
    (41, None),
    (42, "?!"),
    (43, "three short words"),
    (None, generate_text(44, 20)),
]


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items).selectExpr(
        "*", "1 AS hash", "2 AS item"
    )


def brute_force(rows, items):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())

    def get_shingles(text):
        return set(zip(*(tokenize(text)[offset:] for offset in range(5))))

    long_items = [
        (item_id, get_shingles(text)) for item_id, text in items if get_shingles(text)
    ]
    short_items = [
        (item_id, " ".join(tokenize(text)))
        for item_id, text in items
        if 0 < len(tokenize(text)) < 5
    ]
    for doc_id, text in rows:
        shingles, padded_text = get_shingles(text), f" {' '.join(tokenize(text))} "
        matches = [
            (len(shingles & s) / len(s), item)
            for item, s in long_items
            if 5 * len(shingles & s) >= 4 * len(s)
        ]
        matches += [
            (1.0, item) for item, phrase in short_items if f" {phrase} " in padded_text
        ]
        containment, item = min(
            matches,
            key=lambda hit: (-hit[0], hit[1] is None, hit[1]),
            default=(0.0, None),
        )
        yield doc_id, bool(matches), len(matches), item, containment


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_finds_short_items_in_long_documents_and_handles_edge_cases(
    spark, no_broadcast, broadcast_rows
):
    fifty_shingle_words = generate_text(3, 54).split()
    rows = [
        *make_edge_case_rows(),
        *[
            (item_id, f"{generate_text(700, 3000)} {text}, {generate_text(701, 99)}")
            for item_id, text in BENCHMARK_ITEMS[:8]
        ],
        (100, " ".join(fifty_shingle_words[:44]).upper()),
        (101, " ".join(fifty_shingle_words[:43])),
        (102, replace_random_words(generate_text(4, 300), 8, 0)),
        (103, f"{TEMPLATE} nothing at all"),
        (104, "Three short words."),
        (105, "there are three short words in this text"),
        (106, " ".join(text or "" for _, text in BENCHMARK_ITEMS)),
        *[(None, generate_text(44, 20))] * 2,
    ]
    expected = list(brute_force(rows, BENCHMARK_ITEMS))
    assert {
        (100, True, 1, 3, 0.8),
        (101, False, 0, None, 0.0),
        (2, True, 2, 2, 1.0),
    } <= set(expected)
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, BENCHMARK_ITEMS),
        broadcast_rows=broadcast_rows,
    )
    assert_rows(result_df, expected)


def test_finds_items_of_one_to_four_words_at_any_position(spark):
    items = list(
        enumerate(
            ["Photosynthesis", "Name three", "Capital of Peru", "Who wrote Moby Dick?"],
            1,
        )
    )
    rows = [
        *[
            (
                item_id,
                f"{generate_text(1, 4000)}. {text.upper()} {generate_text(2, 500)}",
            )
            for item_id, text in items
        ],
        *[
            (10 + item_id, f"{generate_text(3, item_id)} {text}")
            for item_id, text in items
        ],
        (
            21,
            "who wrote moby, the capital of perugia, name two or three photosynthesises",
        ),
    ]
    expected = list(brute_force(rows, items))
    assert [row[3] for row in expected] == [1, 2, 3, 4, 1, 2, 3, 4, None]
    assert_rows(
        find_contamination(documents(spark, rows), benchmark(spark, items)), expected
    )


def test_drops_only_contaminated_row_when_ids_are_duplicated(spark):
    docs = documents(
        spark, [(1, generate_text(2, 14)), (1, "clean"), (1, "clean"), (None, None)]
    )
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.dtypes == docs.dtypes
    assert_rows(
        clean_df.select("doc_id", "text"), [(1, "clean"), (1, "clean"), (None, None)]
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert_rows(
        find_contamination(documents(spark, [(1, "a")]), benchmark(spark, [])),
        [(1, False, 0, None, 0.0)],
    )
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()


def test_query_matches_brute_force(spark, data_dir, sample_rows):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    assert_rows(
        queries.benchmark_contamination(spark, data_dir),
        brute_force(sample_rows, items),
    )


def test_clean_rows_are_not_shuffled_when_matches_exceed_broadcast_threshold(
    spark, configure
):
    item = generate_text(0, 14)
    rows = [
        (n, generate_text(n, 20) if n % 40 else f"{generate_text(n, 20)} {item}")
        for n in range(1, 8001)
    ]
    docs = materialize(make_df(spark, "doc_id long, text string", rows), "docs")
    configure("spark.sql.autoBroadcastJoinThreshold", "2000")
    clean_df = drop_contaminated(
        docs, make_df(spark, "item_id long, text string", [(1, item)])
    )
    assert_rows(clean_df, [row for row in rows if row[0] % 40])
    assert measure_query(spark, lambda: clean_df).rows_shuffled < len(rows) / 8
