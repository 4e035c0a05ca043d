"""A quality filter that runs its rules in the cheapest order, and stops at the first rejection.

    rules = order_rules(docs)
    good = drop_low_quality(docs, rules)

A document is kept if no rule rejects it. The order therefore decides only how much work that takes,
and which rule is named for a document that several would reject. Filtering shuffles nothing.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.batches import make_text_udf
from bidloom.llm.columns import sanitized_text
from bidloom.llm.quality_rules import STANDARD_RULES, Document

Rule = Callable[[Document], bool]
Metric = Callable[[Document], int]

_PROFILE_SCHEMA = (
    "rejects array<boolean>, steps array<struct<users: array<int>, cost: long>>"
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_rows: int = 5000,
    measures: Sequence[Metric] = (),
) -> list[Rule]:
    """The rules by falling rejections per unit of cost, as seen on about `sample_rows` random rows.

    A rule costs what it adds to the cascade: a measure is free once an earlier rule has taken it, and
    so are the `measures` that `judge_quality` will report anyway. Each next rule is judged on the sampled
    documents that the earlier ones let through, so one that only repeats their verdicts moves back.
    Rules that reject nothing come last, cheapest first. Without rows, the given order stands.
    """
    sample = docs.sample(min(1.0, sample_rows / max(1, docs.count())), seed=0)
    tried = make_text_udf(
        partial(_trial, rules=rules, measures=measures), _PROFILE_SCHEMA
    )(sanitized_text())
    steps = sample.select(tried.alias("trial")).select(
        "trial.rejects", F.posexplode("trial.steps")
    )
    totals = F.count_if(F.col("pos") == 0).alias("rows"), F.sum("col.cost").alias(
        "cost"
    )
    outcomes = steps.groupBy("rejects", "col.users").agg(*totals).collect()
    waiting, ordered = list(range(len(rules))), []

    def merit(number: int) -> tuple[float, int]:
        unpaid = (
            outcome for outcome in outcomes if set(outcome.users).isdisjoint(ordered)
        )
        cost = 1 + sum(outcome.cost for outcome in unpaid if number in outcome.users)
        return (
            sum(outcome.rows for outcome in outcomes if outcome.rejects[number]) / cost,
            -cost,
        )

    while waiting:
        best = max(waiting, key=merit)
        waiting.remove(best)
        ordered.append(best)
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best]]
    return [rules[number] for number in ordered]


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule], measures: Sequence[Metric] = ()
) -> DataFrame:
    """(doc_id, kept, rejected_by) for each row of `docs`, and a column for each of the `measures`.

    `rejected_by` names the first rule that rejects the text, or is null. Later rules don't run, but
    the `measures` are taken of every text, and share their work with the rules.

    A null text is empty, which the standard rules reject, and a text of any length is judged in full.
    Every row is judged on its own, also if it is repeated or its id is null. Other columns are ignored,
    and no rows give no rows.
    """
    judged = docs.select(
        "doc_id", _apply_rule_cascade(rules, measures).alias("verdict")
    )
    return judged.select(
        "doc_id", F.col("verdict.rejected_by").isNull().alias("kept"), "verdict.*"
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns."""
    return docs.filter(_apply_rule_cascade(rules, ())["rejected_by"].isNull())


def _apply_rule_cascade(rules: Sequence[Rule], measures: Sequence[Metric]) -> Column:
    def verdict(text: str) -> tuple:
        document = Document(text)
        rejected_by = next((rule.__name__ for rule in rules if rule(document)), None)
        return rejected_by, *(document[measure] for measure in measures)

    fields = [
        "rejected_by string",
        *(f"{measure.__name__} long" for measure in measures),
    ]
    return make_text_udf(verdict, ", ".join(fields))(sanitized_text())


class _TimedDocument(Document):
    """Notes what each step, a rule or a measure, `costs` by itself, and all the steps that it `needs`."""

    def __init__(self, text: str) -> None:
        super().__init__(text)
        self.costs = Counter()
        self.needs = {}
        self._running = None

    def __getitem__(self, step: Callable[[Document], Any]) -> Any:
        needed = self.needs.setdefault(step, {step})
        caller, self._running = self._running, step
        began = time.thread_time_ns()
        value = super().__getitem__(step)
        spent, self._running = time.thread_time_ns() - began, caller
        self.costs[step] += spent
        if caller is not None:
            self.costs[caller] -= spent
            self.needs[caller] |= needed
        return value


def _trial(
    text: str, rules: Sequence[Rule], measures: Sequence[Metric]
) -> tuple[list[bool], list[tuple]]:
    """Every rule's verdict on a text, and for each step the numbers of the rules that use it and its cost."""
    document = _TimedDocument(text)
    verdicts = [bool(document[step]) for step in (*rules, *measures)][: len(rules)]
    free = set().union(*(document.needs[measure] for measure in measures))
    return verdicts, [
        (
            [n for n, rule in enumerate(rules) if step in document.needs[rule]],
            0 if step in free else cost,
        )
        for step, cost in document.costs.items()
    ]
