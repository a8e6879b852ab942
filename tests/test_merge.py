"""Test merges (first write wins) and revisions (last write wins)."""

from datetime import timedelta
from itertools import product

import pytest

from caretally.operators import merge, scaling
from caretally.operators.history import revision_history
from caretally.schemas import FACT_KEY, NAME_KEY
from caretally.sources.inputs import read_table
from tests.builders import NOON
from tests.comparing import rows_of


def test_consolidate_matches_reference_for_all_short_sequences(make):
    sequences = [
        s for size in (1, 2, 3) for s in product([None, -2, 0, 5, 9], repeat=size)
    ]
    rows = [
        {"subgroup": str(values), "quantity": q} for values in sequences for q in values
    ]
    expected = {
        str(values): values[0]
        or next((value for value in values if value and value > 0), 0)
        for values in sequences
    }
    merged_df = merge.consolidate(make.half_rows(*rows).repartition(5), ["half_id"])
    assert dict(rows_of(merged_df, "subgroup", "quantity")) == expected


@pytest.mark.parametrize("key", [FACT_KEY, NAME_KEY])
def test_consolidate_equals_backfill_then_dedup_and_is_idempotent(
    spark, awkward_dir, key
):
    df = read_table(spark, awkward_dir, "half_rows")
    order_by = ["half_id"]
    merged_df = merge.consolidate(df, order_by, key)
    expected_df = merge.dedup_keep_first(
        merge.backfill_measures(df, order_by, key), order_by, key
    )
    assert rows_of(merged_df) == rows_of(expected_df)
    assert rows_of(merged_df) == rows_of(merge.consolidate(merged_df, order_by, key))


@pytest.mark.parametrize(
    "min_hot_rows", [100, 10**6], ids=["a hot place", "no hot place"]
)
def test_consolidate_by_month_matches_consolidate(
    spark, awkward_dir, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(scaling, "MIN_HOT_ROWS", min_hot_rows)
    df = read_table(spark, awkward_dir, "half_rows")
    by_month_df = merge.consolidate_by_month(df, ["half_id"], {"2025-12": 3})
    assert rows_of(by_month_df) == rows_of(merge.consolidate(df, ["half_id"]))


def test_null_and_empty_codes_are_distinct_merge_keys(make):
    df = make.half_rows(
        {"municipality_code": None, "quantity": 3},
        {"municipality_code": "", "amount": 8},
        {"municipality_code": None, "amount": 5},
    )
    merged_df = merge.consolidate(df, ["half_id"])
    assert rows_of(merged_df, "municipality_code", "quantity", "amount") == [
        (None, 3, 5),
        ("", 0, 8),
    ]


@pytest.mark.parametrize("min_hot_rows", [0, 100], ids=["hot", "ordinary"])
def test_history_validity_intervals_span_unchanged_loads(
    make, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(scaling, "MIN_HOT_ROWS", min_hot_rows)
    loads = [
        (0, 5),
        (0, 6),
        (1, 5),
        (60, 5),
        (61, 0),
        (120, 0),
        (180, 0),
        (240, 5),
        (241, None),
    ]
    rows = [
        {"loaded_at": NOON + timedelta(seconds=s), "quantity": value}
        for s, value in loads
    ]
    unchanged = [
        {"measure": "amount", "loaded_at": NOON + timedelta(days=d)} for d in range(3)
    ]
    history = revision_history(make.half_rows(*rows, *unchanged))
    v2_valid_from = NOON + timedelta(seconds=61)
    v3_valid_from = NOON + timedelta(seconds=240)
    assert rows_of(history, "version", "value", "delta", "valid_from", "valid_to") == [
        (1, 5, None, NOON, v2_valid_from),
        (2, 0, -5, v2_valid_from, v3_valid_from),
        (3, 5, 5, v3_valid_from, None),
    ]
