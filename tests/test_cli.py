"""The command line runs a report, a status check and a promotion."""

from __future__ import annotations

import json

import pytest

from stageflow.__main__ import main
from stageflow.sources.tables import LeadTables, read_staging, read_target

from .fixtures import write_tables


@pytest.fixture(autouse=True)
def keep_session_settings(spark):
    """The command line sizes shuffles for its tables; restore the test settings."""
    keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    )
    saved = {k: spark.conf.get(k) for k in keys}
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def test_report_and_status(spark, workdir, capsys):
    folder = write_tables(spark, workdir)
    assert main(["report", "backfill_outcome_counts", "--tables", folder, "--as-of", "2025-01-10T15:30:00+00:00"]) == 0
    out = capsys.readouterr().out
    assert "copied" in out and "unmatched" in out
    assert main(["status", "--staging", LeadTables.in_folder(folder).staging]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["total_leads"] == 12


def test_report_writes_its_whole_result(spark, workdir):
    folder = write_tables(spark, workdir)
    assert main(["report", "nul_scrub", "--tables", folder, "--output", f"{workdir}/scrubbed"]) == 0
    assert spark.read.parquet(f"{workdir}/scrubbed").count() == 12


def test_promote(spark, workdir, capsys):
    tables = LeadTables.in_folder(write_tables(spark, workdir))
    args = ["promote", "--staging", tables.staging, "--documents", tables.documents, "--target", tables.target]
    assert main(args + ["--as-of", "2025-01-10T15:30:00+00:00"]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert (report["rows_added"], report["outcome"]) == (12, "purged")
    assert read_target(spark, tables.target).count() == 17
    assert read_staging(spark, tables.staging).count() == 0


def test_stream_commands(spark, workdir):
    from .fixtures import LEAD_CASES, staging_df

    tables = LeadTables.in_folder(write_tables(spark, workdir, cases=[], target_rows=0))
    arrivals = f"{workdir}/arrivals"
    staging_df(spark, LEAD_CASES[:6]).write.parquet(f"{arrivals}")
    staging_df(spark, LEAD_CASES[6:]).write.mode("append").parquet(f"{arrivals}")
    common = ["--staging", arrivals, "--documents", tables.documents, "--target", tables.target]
    assert main(["stream", *common, "--checkpoint", f"{workdir}/ck", "--max-files", "1", "--as-of", "2025-01-10T15:30:00"]) == 0
    assert read_target(spark, tables.target).count() == 12
    out = f"{workdir}/audit"
    assert main(["audit-stream", "--staging", arrivals, "--output", out, "--checkpoint", f"{workdir}/ck2"]) == 0
    assert spark.read.parquet(out).first()["title_bad"] == 2


def test_every_report_is_reachable_by_name():
    import inspect

    from stageflow.__main__ import REPORT_MODULES, _report

    names = [
        name
        for module in REPORT_MODULES
        for name, fn in vars(module).items()
        if inspect.isfunction(fn) and fn.__module__ == module.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    ]
    assert len(names) >= 45
    for name in names:
        assert callable(_report(name))
    with pytest.raises(SystemExit):
        _report("no_such_report")
