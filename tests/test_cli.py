from __future__ import annotations

from pitchlens.__main__ import available, main
from pitchlens.session import fresh_folder


def test_list_names_every_query(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "first_pitch_summary" in listed and "streaming_first_pitch_summary" in listed
    assert listed == sorted(available())


def test_runs_a_query_and_writes_csv(spark, small):
    out = fresh_folder(spark, "t-cli")
    main(["first_pitch_summary", small, "--out", out, "--format", "csv"])
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["pitcher", "name", "bucket", "pitch_name", "count", "pct"]
    assert back.count() > 0
