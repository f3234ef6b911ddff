from os.path import relpath

import pytest

from lakewarden.cli import main
from tests.helpers import write_file


def test_writes_report_using_cli_options(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "report")
    options = [
        "--data-dir",
        data_dir,
        "--resource-types",
        "DATABASE",
        "LF_TAG",
        "--output",
        output_path,
    ]
    main(["permissions_by_resource_type", *options])
    assert {row.kind for row in spark.read.parquet(output_path).collect()} == {
        "DATABASE",
        "LF_TAG",
    }


def test_landing_files_can_be_queried(spark, tmp_path, database, capsys):
    write_file(
        tmp_path / "landing" / "reg_eot_2024_1_07_v1.txt",
        "E|07|0000000042|24|1| Doe, Jo ",
    )
    dir_options = [
        "--landing",
        relpath(tmp_path / "landing"),
        "--work-dir",
        relpath(tmp_path / "lake"),
    ]
    sql = "SELECT name, campus_registered_code FROM reg_eot"
    main(["landing_to_sql", *dir_options, "--database", database, "--sql", sql])
    assert "|Doe, Jo|07 " in capsys.readouterr().out
    main(["query_tables", "--data-dir", str(tmp_path / "lake" / "typed"), "--sql", sql])
    assert "|Doe, Jo|07 " in capsys.readouterr().out


def test_missing_directory_option_is_usage_error():
    with pytest.raises(SystemExit):
        main(["stale_grants"])
