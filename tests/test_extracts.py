"""Discovery, validation and parsing of CSV extracts. The malformed files are synthetic."""

import csv
import io
import posixpath
import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.builders import table, values
from tillhouse.sources.archive import unpack_archive
from tillhouse.sources.tables import EXTRACT_FILES, read_table


def make_messy_csv(seed: int, num_records: int) -> str:
    """Generate CSV text with ragged rows, mixed line endings, stray quotes and quoted fields that resemble records."""
    rng = random.Random(seed)
    fields = [
        "",
        "",
        "NA",
        " x ",
        '12"',
        'a""b',
        "\\",
        "#",
        '""',
        '""""',
        '"a,b"',
        '"\\"',
        "\N{GRINNING FACE}",
    ]
    fields += [
        '"one\ntwo"',
        '"one\r\ntwo"',
        '"\n"',
        '"a,\n""b"",c\n\n,"',
        '"' + "long,line\n" * 30 + '"',
    ]
    records = (
        ",".join(rng.choices(fields, k=rng.choice([1, 2, 5, 38, 39, 39, 42])))
        for _ in range(num_records)
    )
    return (
        "".join(
            record + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
            for record in records
        )
        + "last"
    )


def parse_records_with_line_numbers(text: str) -> list[tuple[int, list[str]]]:
    """Return each non-empty CSV record with its 1-based starting line number."""
    reader = csv.reader(io.StringIO(text, newline="\n"))
    records = []
    start_line = 1
    for record in reader:
        records += [(start_line, record)] if record else []
        start_line = reader.line_num + 1
    return records


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    archive = table(
        spark, EXTRACT_FILES, [{"file_path": "../escaped.csv", "file_text": "x"}]
    )
    with pytest.raises(PythonException, match="would leave"):
        unpack_archive(archive, str(tmp_path / "drop"))
    assert not (tmp_path / "escaped.csv").exists()
