"""Evaluate the models on held-out rows and check that test labels do not leak into training."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    concat,
    explode,
    lit,
    log,
    pmod,
    regexp_replace,
    upper,
    when,
)

from tests.support import row_multiset, collect_by_key, make_df, make_tracker_tables
from workferry.model import NUMBERED_TABLES, SCHEMAS
from workferry.plans.learning import queries
from workferry.plans.learning.hours import forecast_hours
from workferry.plans.learning.priority import suggest_priority
from workferry.plans.learning.rematch import rematch_lost_items
from workferry.plans.reconcile.queries import renumbered_item_matches
from workferry.sources.tables import read_table, read_tables


@pytest.fixture(scope="module")
def work_item(spark, medium_dir):
    return read_table(spark, medium_dir, "work_item")


def held_out(results, work_item):
    return results.filter("split = 'test'").join(
        work_item, F.col("assignment_id") == F.col("id")
    )


def replace_test_labels(work_item, label_col, value):
    is_test = F.col("id").rlike("[05]$") & (F.col(label_col) > 0)
    return work_item.withColumn(
        label_col, when(is_test, value).otherwise(F.col(label_col))
    )


def test_hours_forecast_beats_estimate_without_label_leakage(work_item):
    forecast = forecast_hours(work_item)
    prediction_cols = F.col("predicted_hours"), F.col("estimated_hours")
    errors = (avg(F.abs(log(col / F.col("required_hours")))) for col in prediction_cols)
    forecast_error, estimate_error = held_out(forecast, work_item).agg(*errors).first()
    assert forecast_error <= 0.85 * estimate_error
    relabelled = replace_test_labels(work_item, "required_hours", 999)
    assert row_multiset(forecast_hours(relabelled)) == row_multiset(forecast)


def test_priority_suggestion_beats_majority_class_without_label_leakage(work_item):
    suggestions = suggest_priority(work_item)
    rows = held_out(suggestions, work_item).collect()
    correct_count = sum(row.suggested_priority == row.priority for row in rows)
    majority_count = max(row_multiset((row.priority,) for row in rows).values())
    assert correct_count - majority_count >= 0.08 * len(rows)
    relabelled = replace_test_labels(work_item, "priority", 1)
    assert row_multiset(suggest_priority(relabelled)) == row_multiset(suggestions)


def test_models_fall_back_to_defaults_without_training_rows(spark):
    finished = {
        "percent_complete": 100,
        "estimated_hours": 8,
        "required_hours": 16,
        "priority": 1,
    }
    rows = [
        {"id": "task5", **finished},
        {"id": "task1", "estimated_hours": 3},
        {"id": "task2"},
    ]
    items = make_df(spark, rows, SCHEMAS["work_item"])
    assert collect_by_key(forecast_hours(items)) == {
        "task5": ("test", 8.0),
        "task1": ("score", 3.0),
    }
    assert collect_by_key(suggest_priority(items).drop("split")) == {
        "task5": 3,
        "task1": 3,
        "task2": 3,
    }


def test_models_fit_on_two_training_rows(spark):
    done = {"percent_complete": 100, "estimated_hours": 2}
    rows = [
        {
            "id": "task1",
            "priority": 2,
            "description": "Ürgent",
            "required_hours": 2,
            **done,
        },
        {
            "id": "task2",
            "priority": 5,
            "description": "someday",
            "required_hours": 8,
            **done,
        },
        {
            "id": "task3",
            "description": "filler " * 20_000 + "someday",
            "estimated_hours": 2,
        },
    ]
    items = make_df(spark, rows, SCHEMAS["work_item"])
    assert collect_by_key(suggest_priority(items).drop("split")) == {
        "task1": 2,
        "task2": 5,
        "task3": 5,
    }
    assert collect_by_key(forecast_hours(items))["task3"] == ("score", pytest.approx(4))


def test_edge_case_rows_are_not_dropped(spark, awkward_dir):
    items = read_table(spark, awkward_dir, "work_item")
    hours = collect_by_key(
        queries.actual_hours_forecast(spark, awkward_dir).drop("split")
    ).values()
    assert len(hours) == items.filter("estimated_hours > 0").count()
    assert all(0 < value < float("inf") for value in hours)
    suggestions = queries.missing_priority_suggestion(spark, awkward_dir)
    assert (
        suggestions.filter("suggested_priority BETWEEN 1 AND 5").count()
        == items.count()
    )


def test_rematch_recovers_renumbered_and_corrupted_items(spark, medium_dir):
    # Synthetic corruption: out of every 20 items, one is renumbered and corrupted, one is only
    # corrupted, one is deleted and one is new.
    source = read_tables(spark, medium_dir, NUMBERED_TABLES)
    bucket = pmod(F.hash("id"), lit(20))
    shift = datetime.timedelta(hours=5)
    corruptions = {
        "title": upper(regexp_replace("title", r"[^\x00-\x7f]", "?")),
        "description": when(F.hash("id", "id") > 0, upper("description")).otherwise(
            "cut"
        ),
        "folder_id": when(F.hash("id", lit(1)) % 4 != 0, F.col("folder_id")),
        **{
            name: F.col(name) + shift
            for name in ("estimation_start", "start_date", "end_date")
        },
    }

    def simulate_migration(table):
        columns = corruptions.keys() & table.columns
        changes = {
            name: when(bucket < 2, corruptions[name]).otherwise(table[name])
            for name in columns
        }
        changes["id"] = when(bucket == 0, concat(lit("new-"), "id")).otherwise(
            F.col("id")
        )
        return table.filter(bucket != 2).withColumns(changes)

    pre = {name: table.filter(bucket != 3) for name, table in source.items()}
    verdicts = rematch_lost_items(
        pre, {name: simulate_migration(table) for name, table in source.items()}
    )
    matches = collect_by_key(
        verdicts.filter("verdict = 'matched'").select("old_id", "new_id")
    )
    correct_count = sum(new == f"new-{old}" for old, new in matches.items())
    assert correct_count >= 0.99 * len(matches)
    assert correct_count >= 0.97 * source["work_item"].filter(bucket == 0).count()


def test_fuzzy_matches_include_exact_matches(spark, medium_dir):
    exact = renumbered_item_matches(spark, medium_dir).filter("unambiguous")
    exact = exact.select("old_id", "new_id")
    fuzzy = (
        queries.fuzzy_item_rematch(spark, medium_dir)
        .select("old_id", "new_id")
        .dropna()
    )
    assert collect_by_key(exact).items() < collect_by_key(fuzzy).items()


def test_identical_candidates_are_ambiguous_and_unmatched(spark, small_dir):
    source = read_tables(spark, small_dir, NUMBERED_TABLES)
    values = dict.fromkeys(
        ["id", "title", "description", "folder_id", "created_by_id"], "same"
    )
    template = make_tracker_tables(spark, work_item=[values], article=[values])

    def with_identical_items(prefix):
        ids = explode(lit([f"{prefix}{n}" for n in range(3)]))
        return {
            name: table.drop("oid").unionByName(template[name].withColumn("id", ids))
            for name, table in source.items()
        }

    verdicts = rematch_lost_items(
        with_identical_items("old"), with_identical_items("new")
    ).select("new_id", "verdict")
    assert row_multiset(verdicts) == row_multiset([(None, "ambiguous")] * 3)


def test_empty_tables_return_no_matches(spark, empty_dir):
    assert queries.fuzzy_item_rematch(spark, empty_dir).isEmpty()
