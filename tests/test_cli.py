"""The command-line entry point."""

import os

from ledgerline.__main__ import main
from tests.conftest import data_root


def test_fill_rate_report_command(spark, scratch, capsys):
    spark.read.parquet(f"{data_root('sf0.001')}/merchant_master.parquet").createOrReplaceTempView("cli_master")
    main(["fill-rate-report", "--table", "cli_master", "--folder", f"{scratch}/rep"])
    assert os.listdir(f"{scratch}/rep") == ["fill_rate_report.csv"]
    assert "fill_rate_report.csv" in capsys.readouterr().out
