import pytest

from daywright.cli import main


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_cli


def test_install_fails_if_already_installed(command, tmp_path):
    exit_code, output = command("install", "--path", tmp_path)
    assert (exit_code, output) == (0, "installed version 01.00.00 with 73049 days\n")
    exit_code, output = command("install", "--path", tmp_path)
    assert exit_code == 1 and "already installed" in output


def test_build_upgrade_and_describe(spark, command, awkward_dir, tmp_path):
    common_args = ["--path", tmp_path, "--start", "2024-01-01", "--end", "2024-12-31"]
    assert command("build", *common_args, "--mask", 3)[0] == 0
    rules_path = f"{awkward_dir}/holiday_rules.parquet"
    exit_code, output = command(
        "upgrade", *common_args, "--rules", rules_path, "--version", "2"
    )
    assert (exit_code, output) == (
        0,
        "upgraded to version 2: 0 days inserted, 366 updated\n",
    )
    exit_code, describe_output = command("describe", "--path", tmp_path)
    assert (
        describe_output.startswith("version 2: ") and "HolidayName" in describe_output
    )
    assert (
        spark.read.parquet(str(tmp_path))
        .filter("YYYYMMDD = 20240704")
        .first()
        .IsHoliday
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [(["--mask", 4096], "without a rule"), (["--end", "1899-01-01"], "reversed")],
)
def test_invalid_options_print_single_line_error(command, tmp_path, options, complaint):
    exit_code, output = command("build", "--path", tmp_path, *options)
    assert exit_code == 1 and complaint in output and output.count("\n") == 1


def test_list_and_run_jobs(spark, command, sample_dir, tmp_path):
    run_args = ["run", "monthly_revenue_per_business_day", "--data", sample_dir]
    assert run_args[1] in command("jobs")[1]
    assert "One row per month" in command("jobs", run_args[1])[1]
    assert command(*run_args, "--output", tmp_path / "report")[0] == 0
    first_month = spark.read.parquet(str(tmp_path / "report")).orderBy("YYYYMM").first()
    assert first_month[:5] == (199501, 20, 182, 125, pytest.approx(48593367.15))
    assert command(*run_args, "--year", 2024)[0] == 1
    assert command("run", "no_such_job", "--data", sample_dir)[0] == 1
