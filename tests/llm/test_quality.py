"""Tests for the quality filter cascade: metrics, filtering decisions and rule ordering."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from bidloom.llm import quality_rules as rules
from bidloom.llm import queries
from bidloom.llm.quality import drop_low_quality, evaluate_quality, order_rules
from tests.compare import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

QUALITY_METRICS = (
    rules.n_words,
    rules.word_chars,
    rules.n_symbols,
    rules.n_dup_lines,
    rules.n_repeat_words,
)


def compute_reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "x " * 8),
        (2, "x " * 9),
        (3, "a\n\na\n \n \na\r\na#<>"),
        (4, generate_text(4, 9) * 2),
    ]
    actual = evaluate_quality(
        documents(spark, rows), rules.STANDARD_RULES, QUALITY_METRICS
    )
    assert_rows(
        actual.drop("kept", "rejected_by"),
        [(doc_id, *compute_reference_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_its_target_and_filtering_is_order_independent(spark):
    clean_text = generate_text(0, 100)
    # Synthetic, deliberately corrupted texts, keyed by the rule expected to reject them.
    text_by_rule = {
        None: clean_text,
        "too_few_words": None,
        "repeated_passages": f"{clean_text} {clean_text}",
        "repeated_lines": "".join(
            f"{word} again\nmenu\n" for word in clean_text.split()
        ),
        "stuttering": " ".join(f"{word} {word}" for word in clean_text.split()),
        "too_many_symbols": clean_text.replace(" ", " | "),
        "odd_word_length": " ".join(clean_text),
        "shouting": clean_text.upper(),
        "too_few_letters": " ".join(map(str, range(1000, 1100))),
        "too_compressible": " ".join(
            f"download the latest version number {n}" for n in range(300)
        ),
    }
    docs = documents(spark, enumerate(text_by_rule.values()))
    expected = [
        (doc_id, rule_name is None, rule_name)
        for doc_id, rule_name in enumerate(text_by_rule)
    ]
    assert_rows(evaluate_quality(docs, rules.STANDARD_RULES), expected)
    assert_rows(
        drop_low_quality(docs, rules.STANDARD_RULES[::-1]), docs.filter("doc_id = 0")
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_rule(name, cost, rejected_values):
        def rejects(document):
            sum(range(cost * 20_000))
            return int(document.text) in rejected_values

        rejects.__name__ = name
        return rejects

    candidates = [
        make_rule("useless", 1, ()),
        make_rule("costly", 20, range(40, 90)),
        make_rule("redundant", 3, range(35)),
        make_rule("cheap", 1, range(40)),
    ]
    ordered = order_rules(
        documents(spark, [(n, str(n)) for n in range(100)]), candidates
    )
    assert [rule.__name__ for rule in ordered] == [
        "cheap",
        "costly",
        "useless",
        "redundant",
    ]


def test_shared_metric_cost_is_counted_once(spark):
    def value_metric(document):
        sum(range(200_000))
        return int(document.text)

    def tens_metric(document):
        return document[value_metric] // 10

    def broad_rule(document):
        return document[value_metric] < 60

    def narrow_rule(document):
        return document[tens_metric] == 6

    def independent_rule(document):
        sum(range(300_000))
        return int(document.text) >= 70

    docs = documents(spark, [(n, str(n)) for n in range(100)])
    assert order_rules(docs, [narrow_rule, independent_rule]) == [
        independent_rule,
        narrow_rule,
    ]
    assert order_rules(docs, [independent_rule, narrow_rule, broad_rule]) == [
        broad_rule,
        narrow_rule,
        independent_rule,
    ]
    assert order_rules(
        docs, [independent_rule, narrow_rule], measures=[tens_metric]
    ) == [narrow_rule, independent_rule]


def test_rules_short_circuit_after_first_rejection(spark):
    def fail_if_called(document):
        raise AssertionError

    assert drop_low_quality(
        documents(spark, [(1, "short")]), [rules.too_few_words, fail_if_called]
    ).isEmpty()


def test_empty_input(spark):
    docs = documents(spark, [])
    assert order_rules(docs) == list(rules.STANDARD_RULES)
    assert evaluate_quality(docs, rules.STANDARD_RULES).isEmpty()


def test_query_matches_reference_metrics_and_labels(spark, data_dir, sample_rows):
    verdicts = queries.quality_verdicts(spark, data_dir)
    expected = [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in sample_rows
    ]
    assert_rows(
        verdicts.drop("kept"),
        [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected],
    )
    assert verdicts.filter("kept AND base_failed").isEmpty()
    labelled = verdicts.filter("NOT base_failed").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rate = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.2
