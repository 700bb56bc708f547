"""The command-line runner."""

import glob

from tillroll.__main__ import REPORTS, main


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == sorted(REPORTS)
    assert "city_revenue" in printed


def test_run_writes_the_whole_result(spark, data_root, scratch):
    out = f"{scratch}/promo"
    assert main(["promo_tier_summary", f"{data_root}/sf0.001", "--output", out, "--format", "csv"]) == 0
    written = spark.read.option("header", "true").csv(out)
    assert written.columns == ["Promo", "line_count", "TotalPrice", "PromoAmount"]
    assert written.count() == 3
    assert glob.glob(f"{out}/_SUCCESS")


def test_run_shows_rows(spark, data_root, capsys):
    assert main(["city_count_if", f"{data_root}/sf0.001", "--rows", "1"]) == 0
    assert "city_count" in capsys.readouterr().out
