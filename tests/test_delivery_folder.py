import gzip

import pytest

from claimsieve.schemas import CSV_HEADERS
from claimsieve.sources.deliveries import load_folder
from claimsieve.sources.store import read_published
from claimsieve.sources.text_files import read_numbered_lines
from tests.support import MONDAY, assert_rows, configured, claim_line, collect_rows

HEADER = ",".join(CSV_HEADERS.values())
VALID_LINE = f"1,1,A1,10,{MONDAY},{MONDAY},1,Provider"


def test_line_numbers_are_contiguous_across_input_splits(spark, tmp_path, either_size):
    lines = [" é" * (line_no % 3) for line_no in range(700)]
    (tmp_path / "2.csv").write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    (tmp_path / "-3.csv").write_bytes("".join(f"{line}\n" for line in lines).encode())
    (tmp_path / "4.csv.gz").write_bytes(gzip.compress(b"packed\nno last line end"))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 211,
        "spark.sql.files.openCostInBytes": 0,
    }
    with configured(spark, small_split_conf):
        lines_df, files_df = read_numbered_lines(spark, str(tmp_path))
    expected = [
        (file_id, line_no, line)
        for file_id in (2, -3)
        for line_no, line in enumerate(lines)
    ]
    assert_rows(lines_df, [*expected, (4, 0, "packed"), (4, 1, "no last line end")])
    assert_rows(files_df, [(2, 700), (-3, 700), (4, 2)], ["file_id", "n_lines"])


def test_nonstandard_file_names_get_unique_ids_and_id_collisions_raise(spark, tmp_path):
    for name in ("7.csv", "007.csv", "march 7.csv", f"{10**30}.csv"):
        (tmp_path / name).write_text("x\n")
    file_ids = {
        file_id
        for (file_id,) in collect_rows(
            read_numbered_lines(spark, str(tmp_path))[1], "file_id"
        )
    }
    assert 7 in file_ids and len(file_ids) == 4
    (tmp_path / "7.csv.gz").write_bytes(gzip.compress(b"x\n"))
    with pytest.raises(ValueError, match="both have the id 7"):
        read_numbered_lines(spark, str(tmp_path))


def test_load_folder_tracks_source_file_and_line_number(spark, tmp_path):
    # The malformed records in these files are synthetic.
    lines_by_file = {
        1: [
            HEADER,
            VALID_LINE,
            "",
            VALID_LINE,
            VALID_LINE.replace("10", "ten"),
            HEADER,
        ],
        2: [VALID_LINE, VALID_LINE],
    }
    (tmp_path / "in").mkdir()
    for file_id, lines in lines_by_file.items():
        (tmp_path / "in" / f"{file_id}.csv").write_text("\n".join(lines), "utf-8-sig")
    result_df = load_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    statuses = (
        "header accepted rejected accepted rejected rejected header rejected".split()
    )
    source_rows = [
        (file_id, *numbered_line)
        for file_id, lines in lines_by_file.items()
        for numbered_line in enumerate(lines)
    ]
    assert_rows(
        result_df, [(*row, status) for row, status in zip(source_rows, statuses)]
    )
    assert_rows(
        read_published(spark, f"{tmp_path}/out/claims"),
        [(1, 1, *claim_line()), (1, 3, *claim_line())],
    )
    rejection_reasons = {
        2: "bad_shape",
        4: "bad_value",
        5: "bad_value",
        7: "bad_header",
    }
    expected_rejected = [
        (*source_rows[i], reason) for i, reason in rejection_reasons.items()
    ]
    assert_rows(read_published(spark, f"{tmp_path}/out/rejected"), expected_rejected)
