"""Test frequent itemsets and association rules against brute-force counts of each transaction's subsets."""

from collections import Counter
from itertools import combinations
from math import comb

import pandas as pd
import pytest
from tabassay.queries import baskets
from tabassay.queries.inputs import ENGINE_MEASURES


def find_frequent_itemsets(transactions: list[set]) -> dict[tuple, int]:
    item_counts = Counter(item for items in transactions for item in items)
    pruned_transactions = [
        sorted(item for item in items if 20 * item_counts[item] >= len(transactions))
        for items in transactions
    ]
    counts = Counter(
        subset
        for items in pruned_transactions
        for size in range(1, 5)
        for subset in combinations(items, size)
    )
    return {subset: n for subset, n in counts.items() if 20 * n >= len(transactions)}


def assert_itemsets(actual: pd.DataFrame, transactions: list[set]) -> None:
    expected = {
        ", ".join(items): n for items, n in find_frequent_itemsets(transactions).items()
    }
    assert dict(zip(actual["itemset"], actual["n"])) == expected


def assert_rules(actual: pd.DataFrame, transactions: list[set]) -> None:
    counts = find_frequent_itemsets(transactions)
    lifts = {}
    for items, n in counts.items():
        for antecedent in (
            subset
            for size in range(1, len(items))
            for subset in combinations(items, size)
        ):
            consequent = tuple(item for item in items if item not in antecedent)
            if (
                10 * n >= 3 * counts[antecedent]
                and n * len(transactions) >= counts[antecedent] * counts[consequent]
            ):
                lifts[", ".join(antecedent), ", ".join(consequent)] = (
                    n * len(transactions) / counts[antecedent] / counts[consequent]
                )
    assert lifts and actual.set_index(["antecedent", "consequent"])[
        "lift"
    ].to_dict() == pytest.approx(lifts)


def test_basket_itemsets_and_rules_match_brute_force(tables):
    transactions = [
        set(lines.dropna())
        for _, lines in tables.read("basket_lines").groupby("basket_id")["product"]
    ]
    assert_itemsets(tables.run(baskets.basket_itemsets), transactions)
    assert_rules(tables.run(baskets.basket_rules), transactions)


def test_binary_table_rules_match_brute_force(tables):
    addons = tables.read("booking_addons").drop(columns=["booking_id", "parcels"])
    assert_rules(
        tables.run(baskets.binary_table_rules),
        [set(row.index[row == 1]) for _, row in addons.iterrows()],
    )


def test_quartile_itemsets_match_brute_force(tables):
    checks = tables.finite("engine_checks")
    bin_labels = ["low", "med_low", "med_high", "high"]
    items = pd.concat(
        [
            pd.qcut(checks[c], 4, [f"{c}_{label}" for label in bin_labels])
            for c in ENGINE_MEASURES
        ],
        axis=1,
    )
    assert_itemsets(
        tables.run(baskets.quartile_itemsets),
        [set(row.dropna()) for _, row in items.iterrows()],
    )


def test_association_report_returns_and_saves_categorical_rules(tables):
    shipments = tables.finite("shipments").convert_dtypes()
    job = baskets.association_rules_report
    categorical_cols = [
        name
        for name, values in shipments.items()
        if values.dtype == "string" or values.nunique() <= 15
    ]
    transactions = [
        {f"{name}={value}" for name, value in row.dropna().items()}
        for _, row in shipments[categorical_cols].iterrows()
    ]
    rules = tables.run(job)
    assert_rules(rules, transactions)
    assert_rules(tables.saved_csv(job, "rules"), transactions)
    assert tables.saved_csv(job, "rules")["lift"].is_monotonic_decreasing
    assert_itemsets(tables.saved_csv(job, "frequent_itemsets"), transactions)
    assert tables.saved_report(job, "association_report")["n_rules"] == len(rules)
