"""End-to-end CLI tests, from synthetic feed files to the dashboard."""

import json

import pytest

from emberquake.cli import main
from emberquake.jobs.dashboard import read_view
from emberquake.plans.catalog import QUERIES
from tests.samples import feature
from tests.support import collect_sorted_rows


def test_lists_every_query_with_description(capsys):
    main(["queries"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in entries] == list(QUERIES)


def test_run_applies_as_of_and_rejects_unsupported_output(spark, tables_of, tmp_path):
    command = ["run", "top_quake_regions", "--data", tables_of("awkward")]
    main([*command, "--as-of", "2024-02-01T12:00", "--save", f"{tmp_path}/result"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (1, "Westland", 1)
    ]
    with pytest.raises(SystemExit, match="takes no --output"):
        main([*command, "--output", str(tmp_path)])
