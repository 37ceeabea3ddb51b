"""Test extraction from Derby, which ships with Spark and runs in memory in the test JVM."""

import datetime
import json
import uuid
from dataclasses import replace

import pytest

from tests.support import collect_by_key
from workferry.plans.extract.dump import load_articles

DERBY_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
TABLE_DEFINITIONS = (
    "work_item (id VARCHAR(30), estimation_start TIMESTAMP, include_weekends SMALLINT)",
    "folder (id VARCHAR(30), mission_id VARCHAR(30))",
    """article (id VARCHAR(30), folder_id VARCHAR(30), created_by_id VARCHAR(30),
                title VARCHAR(30), is_deleted SMALLINT)""",
)


def test_loads_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    dump = tmp_path / "article.csv"
    records = ['a1,f,u,"",f', "a2,f,u,NULL,y", 'a3,f,u," x\r\n",0']
    records += ["a4,,,,?", "a5,,,,1", 'a6,"",,,n']
    dump.write_bytes(
        "\n".join(["id,folder_id,created_by_id,title,is_deleted", *records]).encode()
    )
    load_articles(spark, dump, tmp_path / "table", tmp_path / "quarantine")

    loaded_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / n)) for n in ("table", "quarantine")
    )
    expected_rows = {"a1": ("", False), "a2": ("NULL", True), "a3": (" x\r\n", False)}
    assert (
        collect_by_key(loaded_df.select("id", "title", "is_deleted")) == expected_rows
    )
    expected_reasons = {"a4": "bad_flag", "a5": "no_folder", "a6": "no_creator"}
    assert collect_by_key(quarantine_df.select("id", "load_status")) == expected_reasons


def test_rejects_dump_with_swapped_columns(spark, tmp_path):
    dump = tmp_path / "article.csv"
    dump.write_text("id,created_by_id,folder_id,title,is_deleted\na1,u,f,x,f\n")
    with pytest.raises(Exception, match="article.csv"):
        load_articles(spark, dump, tmp_path / "table", tmp_path / "quarantine")
    assert not (tmp_path / "table").exists()
