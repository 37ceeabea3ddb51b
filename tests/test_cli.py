import pytest

from workferry.cli import main


@pytest.mark.parametrize("split", ["key-range", "row-count", "none"])
def test_export_writes_files_for_each_split_mode(spark, small_dir, tmp_path, split):
    main(
        [
            "export",
            "--tables",
            small_dir,
            "-p",
            str(tmp_path),
            "-r",
            "100",
            "--split",
            split,
        ]
    )
    file_names = [path.name for path in tmp_path.glob("*_assignmentExport*.csv")]
    assert file_names
    assert any("Part" in name for name in file_names) == (split != "none")


def test_export_reports_missing_table(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="table other is missing"):
        main(
            [
                "export",
                "--tables",
                small_dir,
                "-p",
                str(tmp_path),
                "--work-item-table",
                "other",
            ]
        )


@pytest.mark.parametrize("options", [["-r", "many"], ["--split", "none", "--resume"]])
def test_export_rejects_invalid_options(tmp_path, options):
    with pytest.raises(SystemExit):
        main(["export", "--tables", str(tmp_path), "-p", str(tmp_path), *options])


def test_listed_query_runs_by_name(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "link_quality_audit" in capsys.readouterr().out
    main(
        [
            "query",
            "link_quality_audit",
            "--tables",
            small_dir,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_purge_and_drop_column_remove_deleted_rows_and_row_id(
    spark, small_dir, tmp_path, capsys
):
    retained_dir = tmp_path / "warehouse" / "main"
    archive_dir = tmp_path / "archive"
    main(
        [
            "purge",
            f"--tables={small_dir}",
            f"--kept={retained_dir}",
            f"--archive={archive_dir}",
        ]
    )
    main(["drop-column", f"--warehouse={retained_dir.parent}"])
    assert capsys.readouterr().out.count("rewritten") == 3
    article_df = spark.read.parquet(str(retained_dir / "article.parquet"))
    assert "oid" not in article_df.columns
    assert article_df.filter("is_deleted").isEmpty()


def test_load_articles_reports_quarantined_rows(spark, tmp_path, capsys):
    dump, table, quarantine = (
        tmp_path / name for name in ("dump.csv", "table", "quarantine")
    )
    dump.write_text("id,folder_id,created_by_id,title,is_deleted\na1,f,u,x,?\n")
    main(
        [
            "load-articles",
            f"--dump={dump}",
            f"--table={table}",
            f"--quarantine={quarantine}",
        ]
    )
    assert "bad_flag" in capsys.readouterr().out
