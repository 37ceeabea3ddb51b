"""Streaming job tests. Jobs are rebuilt between batches, so they resume only from stored state."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when

from tests.support import row_multiset, collect_by_key, make_df, make_tracker_tables
from workferry.model import ASSOCIATION, CHANGE_FEED_SCHEMA, DEPENDENCY, SCHEMAS
from workferry.operators.fingerprints import snapshot_tables
from workferry.operators.hubs import HOT_KEY_THRESHOLD_CONF
from workferry.plans.export.rows import build_export_rows
from workferry.sources.stored import MergeOnReadTable, StoredTable
from workferry.streaming.export import (
    export_items,
    maintain_link_lists,
    join_items_with_articles,
    track_mission_sizes,
)
from workferry.streaming.jobs import SHUFFLE_PARTITIONS, read_landing_stream
from workferry.streaming.live import apply_changes, read_current_copies, reconcile_live
from workferry.streaming.replay import DELIVERY, replay_tables
from workferry.streaming.verification import reconcile_tables, verify_rows

NOON = datetime.datetime(2024, 1, 1, 12)
MINUTE = datetime.timedelta(minutes=1)


class FileStreamSource:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.stream = read_landing_stream(spark, folder, schema)
        self._folder = folder

    def deliver(self, *rows):
        df = make_df(self.stream.sparkSession, rows, self.stream.schema)
        df.write.parquet(str(self._folder), mode="append")


def crash_after(monkeypatch, cls, method_name, job):
    """Run a job and fail it after it writes a batch but before Spark commits that batch."""
    original = getattr(cls, method_name)

    def write_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(cls, method_name, write_then_crash)
        job.catch_up()


def test_batch_retried_after_crash_is_merged_once(spark, tmp_path, monkeypatch):
    links = FileStreamSource(spark, tmp_path / "links", SCHEMAS["liaison"])

    def build_job():
        items_df = make_df(spark, [("t1",)], "id string")
        return maintain_link_lists(links.stream, items_df, tmp_path / "job")

    links.deliver(("t1", "t2", DEPENDENCY, False), ("t1", "z,a", DEPENDENCY, False))
    crash_after(monkeypatch, MergeOnReadTable, "merge", build_job())
    links.deliver(
        ("t1", "t10", DEPENDENCY, False),
        ("t1", "t2", DEPENDENCY, True),
        ("t1", "t1", ASSOCIATION, False),
    )
    build_job().catch_up()
    assert row_multiset(build_job().result()) == row_multiset(
        [("t1", "t10,t2,z,a", None, "t1,t1")]
    )


def test_incremental_digest_matches_batch_digest_after_crash(
    spark, tmp_path, monkeypatch
):
    rows = [("u1", "Ada"), ("u2", None), ("u3", "")]
    sources = {"user_info": make_tracker_tables(spark, user_info=rows)["user_info"]}
    users = FileStreamSource(spark, tmp_path / "users", SCHEMAS["user_info"])

    def build_job():
        return reconcile_tables(
            spark, {"user_info": users.stream}, sources, tmp_path / "job"
        )

    users.deliver(rows[2])
    crash_after(monkeypatch, StoredTable, "replace", build_job())
    assert row_multiset(
        build_job().result().select("premig_cnt", "pstmig_cnt", "matches")
    ) == row_multiset([(3, 1, False)])

    users.deliver(*rows[:2])
    build_job().catch_up()
    digest = snapshot_tables(spark, sources).first().digest
    assert row_multiset(build_job().result()) == row_multiset(
        [("user_info", 3, 3, digest, digest, True)]
    )


def test_exports_hot_keys_on_arrival_without_duplicates_after_crash(
    spark, tmp_path, monkeypatch, setting
):
    setting(HOT_KEY_THRESHOLD_CONF, "1")
    items = [{"id": "task1"}, {"id": "task2"}]
    tables = make_tracker_tables(
        spark,
        work_item=items,
        article=[
            (id_, "f", "u", "Title", False) for id_ in ("task1", "task2", "docu3")
        ],
        folder=[("f", None, "m", "Top", False)],
        user_info=[("u", "Ada")],
        liaison=[
            ("task1", target_id, ASSOCIATION, False)
            for target_id in ("task2", "docu3", "docu3")
        ],
    )
    feed = FileStreamSource(spark, tmp_path / "items", SCHEMAS["work_item"])

    def build_job():
        return export_items(feed.stream, tables, tmp_path / "job")

    feed.deliver(items[1])
    crash_after(monkeypatch, StoredTable, "append", build_job())
    feed.deliver(items[0])
    build_job().catch_up()
    assert row_multiset(build_job().result()) == row_multiset(build_export_rows(tables))
    assert collect_by_key(
        StoredTable(spark, tmp_path / "job" / "context").read()
    ).keys() == {"task2"}


def test_stream_join_emits_match_once_when_both_sides_have_arrived(spark, tmp_path):
    items = FileStreamSource(spark, tmp_path / "items", SCHEMAS["work_item"])
    articles = FileStreamSource(spark, tmp_path / "articles", SCHEMAS["article"])

    def run_join():
        job = join_items_with_articles(items.stream, articles.stream, tmp_path / "job")
        job.catch_up()
        return row_multiset(job.result().select("id", "title"))

    items.deliver({"id": "t1"}, {"id": "t3"})
    articles.deliver(
        ("t2", None, None, "Two", False), ("t3", None, None, "Three", False)
    )
    assert run_join() == row_multiset([("t3", "Three")])

    items.deliver({"id": "t2"}, {"id": "t3", "priority": 1})
    articles.deliver(("t1", None, None, "One", False), ("t1", None, None, "Gone", True))
    assert run_join() == row_multiset([("t1", "One"), ("t2", "Two"), ("t3", "Three")])


def test_replay_delivers_rows_in_their_scheduled_batch(spark, setting):
    setting(SHUFFLE_PARTITIONS, "200")
    articles = [(f"task{key}", "f", None, None, False) for key in (1, 5, 9)]
    tables = make_tracker_tables(
        spark,
        work_item=[{"id": article[0]} for article in articles],
        article=articles,
        folder=[("f", None, "m", None, True)],
    )
    scheduled_df = tables["article"].withColumn(
        DELIVERY, when(col("id") == "task5", 0).otherwise(2)
    )

    def build_job(streams, folder):
        return track_mission_sizes(streams["article"], tables, folder, max_rows=2)

    snapshots = []
    replay_tables(
        spark,
        {"article": scheduled_df},
        SCHEMAS,
        build_job,
        after_delivery=snapshots.append,
    )
    assert [collect_by_key(sizes)["m"] for sizes in snapshots] == [
        (1, 5, 5, 1),
        (1, 5, 5, 1),
        (3, 1, 9, 3),
    ]
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "200"


def test_verification_reads_source_only_once(spark, tmp_path):
    users = FileStreamSource(spark, tmp_path / "users", SCHEMAS["user_info"])
    source_df = make_tracker_tables(spark, user_info=[(id_, "a") for id_ in "wxyz"])[
        "user_info"
    ]
    verify_rows(users.stream, source_df, tmp_path / "job")
    unreadable_df = source_df.withColumn(
        "full_name", raise_error("read again").cast("string")
    )
    job = verify_rows(users.stream, unreadable_df, tmp_path / "job")
    for rows in (
        [("x", "a"), ("y", "a"), ("z", "a")],
        [("y", "a"), ("z", "b"), ("new", "a")],
    ):
        users.deliver(*rows)
        job.catch_up()
    assert collect_by_key(job.result()) == {
        "w": (0, 0, "missing"),
        "x": (1, 1, "verified"),
        "y": (2, 2, "repeated"),
        "z": (2, 1, "different"),
        "new": (1, 0, "unexpected"),
    }


def make_change_event(user_id, full_name, minutes, operation="update"):
    row = None if full_name is None else {"full_name": full_name}
    return minutes, NOON + minutes * MINUTE, "user_info", user_id, operation, row


@pytest.mark.parametrize("settles", [False, True])
def test_lag_clears_and_mismatches_persist_despite_frequent_updates(
    spark, tmp_path, monkeypatch, settles
):
    monkeypatch.setattr(StoredTable, "is_due", lambda *_: settles)
    source, target = (
        FileStreamSource(spark, tmp_path / side, CHANGE_FEED_SCHEMA)
        for side in ("source", "target")
    )
    tables = make_tracker_tables(
        spark, user_info=[("saved as is", "a"), ("undeleted", "a")]
    )

    def run_reconciliation():
        job = reconcile_live(
            source.stream, target.stream, tables, tmp_path / "job", 5 * MINUTE
        )
        job.catch_up()
        return collect_by_key(job.result().select("row_key", "verdict"))

    source.deliver(
        *(
            make_change_event(user, "a", 0)
            for user in ("twice", "slow", "cut", "saved as is")
        )
    )
    target.deliver(make_change_event("twice", "a", 1), make_change_event("cut", "", 1))
    assert run_reconciliation() == {"slow": "lagging", "cut": "different"}

    updates = [
        make_change_event(user, f"v{minute}", minute)
        for user in ("busy", "lost")
        for minute in range(0, 61, 4)
    ]
    source.deliver(*updates, make_change_event("undeleted", None, 9, "delete"))
    target.deliver(
        *(
            make_change_event("busy", f"v{minute}", minute + 2)
            for minute in range(0, 57, 4)
        )
    )
    target.deliver(
        make_change_event("slow", "a", 30),
        make_change_event("twice", "a", 30),
        make_change_event("stray", "a", 4),
    )
    mismatches = {
        "cut": "different",
        "lost": "missing",
        "stray": "unexpected",
        "undeleted": "unexpected",
    }
    assert run_reconciliation() == mismatches | {"busy": "lagging"}

    if settles:
        retained_counts_df = (
            StoredTable(spark, tmp_path / "job" / "result")
            .read()
            .groupBy("row_key")
            .count()
        )
        assert collect_by_key(retained_counts_df) == {
            "cut": 2,
            "lost": 3,
            "stray": 1,
            "undeleted": 1,
            "busy": 4,
        }


def test_ignores_stale_changes_and_quarantines_once_after_crash(
    spark, tmp_path, monkeypatch
):
    feed = FileStreamSource(spark, tmp_path / "feed", CHANGE_FEED_SCHEMA)
    tables = make_tracker_tables(
        spark, user_info=[(user, "old") for user in ("kept", "gone", "edited")]
    )

    def build_job():
        return apply_changes(feed.stream, tables, tmp_path / "job")

    feed.deliver(
        make_change_event("gone", None, 5, "delete"),
        make_change_event("edited", "new", 5),
        make_change_event("x", None, 1),
    )
    crash_after(monkeypatch, StoredTable, "replace", build_job())
    feed.deliver(
        make_change_event("gone", "late", 2),
        make_change_event("edited", "late", 2),
        make_change_event("y", "b", 3, "merge"),
    )
    build_job().catch_up()
    users_df = read_current_copies(spark, tmp_path / "job")["user_info"]
    assert collect_by_key(users_df.drop("row_key")) == {
        "kept": ("old", None),
        "edited": ("new", 5),
    }
    quarantine_df = StoredTable(spark, tmp_path / "job" / "quarantine").read()
    assert collect_by_key(quarantine_df.select("row_key", "reason")) == {
        "x": "no_row",
        "y": "unknown_operation",
    }
