"""End-to-end CLI tests, from landing directories to query results."""

import pytest
from tillhouse.cli import main
from tillhouse.sources.database import SETTINGS_PREFIX, read_staging
from tillhouse.sources.tables import read_table


@pytest.fixture
def run(warehouse, capsys):
    def run_command(name: str, *args: object, status: int = 0) -> str:
        assert main([name, "--warehouse", warehouse.root, *map(str, args)]) == status
        return capsys.readouterr().out

    return run_command


def test_invalid_input_logs_error_and_exits_with_status_1(run, tmp_path, caplog):
    run("load", "--source", tmp_path / "missing", status=1)
    assert "does not exist" in caplog.text
    run("run", "kpi_summary", status=1)
    assert "is no warehouse" in caplog.text
