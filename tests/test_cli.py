"""End-to-end tests for the CLI. All records, including malformed ones, are synthetic."""

import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart import cli

REPOSITORY = Path(__file__).parents[1]


@pytest.mark.parametrize(
    "command", ["report", "analyse", "predict", "watch", "stream", "query"]
)
def test_help_describes_available_choices(capsys, command):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert re.search(r"^\w+\n    [A-Z].*\.$", capsys.readouterr().out, re.MULTILINE)
