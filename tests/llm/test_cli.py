"""Test the corpus CLI jobs on synthetic data."""

from __future__ import annotations

import pytest

from kerbflow.llm import cli
from kerbflow.operators.frames import local_table
from tests.comparing import collect_tuples


def test_every_job_prints_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__.replace("_", "-"), "--help"])
        assert "usage: python -m kerbflow.llm" in capsys.readouterr().out


def test_jobs_can_be_chained(spark, tmp_path):
    rows = [
        (1, "All rights reserved", "a", "ftp://a.org/ads/1"),
        (2, "x y z", "b", "ftp://b.org/"),
    ]
    docs = local_table(
        spark, rows, "doc_id BIGINT, text STRING, source STRING, url STRING"
    )
    docs.write.parquet(f"{tmp_path}/0")
    for command in (
        "urls --pages {0}/0 --blocklist {0}/0 --allow org --block a.org/ads/ --output {0}/1",
        "licenses --docs {0}/1 --output {0}/2",
        "mix --docs {0}/2 --weights a=1 b=2 --share 1.5 --output {0}/3",
    ):
        assert cli.main(command.format(tmp_path).split()) == 0
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/3"), "doc_id", "verdict", "licenses"
    ) == [
        (1, "block", ["All-Rights-Reserved"]),
        (2, "allow", []),
        (2, "allow", []),
    ]
