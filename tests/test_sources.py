import datetime as dt
from pathlib import Path

import pytest

from claimsieve import read_published
from claimsieve.schemas import CLAIMS_SCHEMA, CSV_HEADERS
from claimsieve.sources.deliveries import audit_delivery, load_delivery, read_delivery
from claimsieve.sources.quality import check_quality
from claimsieve.sources.store import UpsertTable, new_version, publish
from claimsieve.sources.tables import read_table
from tests.support import (
    MONDAY,
    assert_rows,
    make_claims_df,
    configured,
    day,
    frame,
    claim_line,
    to_decimal,
    collect_rows,
    table,
)

HEADER = ",".join(CSV_HEADERS.values())

# Synthetic edge-case strings.
EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        " A1 ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\slash\\",
        '\\"',
        "#1",
        "null",
        "\\N",
    ],
    *[
        "two\nlines",
        "dos\r\nbreak",
        "mac\rbreak",
        "\n",
        "\r",
        "\t",
        "É2",
        "😀",
        "\ufeffx",
        "a\x00b",
        "x" * 70_000,
    ],
]


def make_csv_line(**overrides):
    defaults = dict(
        zip(CLAIMS_SCHEMA, ["1", "1", "A1", "10", MONDAY, MONDAY, "1", "Provider"])
    )
    return ",".join((defaults | overrides).values())


def make_claim_files_df(spark, lines_by_file):
    rows = [
        (file_id, line_no, dt.datetime(2017, 1, 1), text)
        for file_id, lines in lines_by_file.items()
        for line_no, text in lines
    ]
    return table(spark, "claim_files", rows)


def make_correction(correction_id, hour, member, codes, treated=MONDAY):
    lines = codes and [
        code and {"procedure_code": code, "paid_amt": to_decimal(10)} for code in codes
    ]
    return (
        correction_id,
        dt.datetime(2017, 1, 1, hour),
        1,
        member,
        day(treated),
        day(treated),
        1,
        "Provider",
        lines,
    )


def test_load_delivery_parses_valid_lines_and_rejects_malformed_lines(spark, tmp_path):
    # Synthetic CSV lines: valid edge cases first, then malformed records.
    accepted = {
        make_csv_line(): claim_line(),
        make_csv_line(provider_id='"007"', paid_amt="-0.5"): claim_line(
            7, paid="-0.50"
        ),
        make_csv_line(procedure_code='"a,""b"""', billing_party='""'): claim_line(
            code='a,"b"', party=None
        ),
        make_csv_line(procedure_code=" A1", member_id=""): claim_line(
            member=None, code=" A1"
        ),
        make_csv_line(procedure_code='"' + 'x,""' * 30_000 + '"'): claim_line(
            code='x,"' * 30_000
        ),
        make_csv_line(treatment_date="2016-02-29"): claim_line(
            treated="2016-02-29", billed=MONDAY
        ),
        ",,,,,,,": (None,) * 8,
    }
    bad_shape = ["", make_csv_line() + ",", "1,1"]
    bad_shape += [
        make_csv_line(procedure_code=code)
        for code in ('"A1', 'A"1', '"A"1', ' "A1"', '"A1" ')
    ]
    bad_value = [HEADER, make_csv_line(prov_specialism="1" * 10)]
    bad_value += [
        make_csv_line(member_id=text)
        for text in ("-1", " 1", "1.0", "１", "1" * 19, "1\n")
    ]
    bad_value += [
        make_csv_line(paid_amt=text)
        for text in ("1.234", ".5", "1.", "+1", "1e3", "1" * 17, '"1,5"')
    ]
    bad_value += [
        make_csv_line(billing_date=text)
        for text in ("2015-02-29", "2016-1-01", "0000-01-01", "2016-01-01T")
    ]

    lines = list(enumerate([HEADER, *accepted, *bad_shape, *bad_value]))
    assert_rows(
        load_delivery(make_claim_files_df(spark, {1: lines * 2}), str(tmp_path)),
        accepted.values(),
        CLAIMS_SCHEMA,
    )
    rejected = [(text, "bad_shape") for text in bad_shape] + [
        (text, "bad_value") for text in bad_value
    ]
    assert_rows(
        read_published(spark, f"{tmp_path}/rejected"), rejected, ["line_text", "reason"]
    )


def test_header_must_contain_each_required_column_exactly_once(spark, either_size):
    lines_by_file = {
        1: [
            (0, f',{HEADER},"note",note'),
            (1, f"0,{make_csv_line()},a,b"),
            (2, f"0,{make_csv_line()},a,b"),
        ],
        2: [(0, HEADER), (0, HEADER)],
        3: [(1, make_csv_line())],
        4: [(0, f"{HEADER},Paid_amt"), (1, f"{make_csv_line()},10")],
        5: [(0, HEADER.lower()), (1, make_csv_line())],
        6: [(0, f'{HEADER},"'), (1, f"{make_csv_line()},")],
    }
    expected = [
        (1, 0, 2, 0, 0, 0, 2),
        (2, 1, 0, 0, 0, 0, 0),
        *((file_id, 0, 1, 1, 0, 0, 0) for file_id in (3, 4, 5, 6)),
    ]
    assert_rows(audit_delivery(make_claim_files_df(spark, lines_by_file)), expected)


def test_line_numbers_are_sequential_across_file_splits(
    spark, tmp_path, nothing_is_small
):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("".join(f"{i}\r\n" for i in range(2000)))
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines_df = read_delivery(spark, str(tmp_path))
    assert_rows(
        lines_df, [(i, str(i)) for i in range(2000)] * 2, ["line_no", "line_text"]
    )


def test_quality_check_quarantines_invalid_lines(spark, tmp_path):
    lines = [
        claim_line(1),
        claim_line(2, code="", paid=0),
        claim_line(3, code=None, treated="2017-01-02", billed=MONDAY),
    ]
    counts_df = check_quality(
        make_claims_df(spark, lines),
        table(spark, "tariff", [("A1", None)]),
        str(tmp_path),
    )
    assert dict(collect_rows(counts_df))["any"] == 2
    assert_rows(read_published(spark, f"{tmp_path}/passed"), lines[:1])
    expected_failures = [
        (2, ["unlisted_code", "amount_not_positive"]),
        (3, ["null_procedure_code", "outside_year", "billed_before_treatment"]),
    ]
    assert_rows(
        read_published(spark, f"{tmp_path}/quarantined"),
        expected_failures,
        ["provider_id", "failed_checks"],
    )


JUNE = "2016-06-01"
UNCHANGED_LINES = [
    claim_line(1, 5),
    claim_line(1, 5),
    claim_line(1, None),
    claim_line(treated=None),
    claim_line(treated="2016-09-01"),
]
ORIGINAL_LINES = [
    *UNCHANGED_LINES,
    claim_line(1, 1),
    claim_line(1, 1, "B1"),
    claim_line(1, 2, treated=JUNE),
]
CORRECTIONS = [
    make_correction(9, 1, member=1, codes=["C1"]),
    make_correction(1, 2, member=1, codes=["C2"]),
    make_correction(2, 2, member=1, codes=["C3", None, "C3"]),
    make_correction(3, 1, member=2, codes=["D1"], treated=JUNE),
    make_correction(4, 2, member=2, codes=[], treated=JUNE),
    make_correction(5, 1, member=3, codes=["E1"], treated="2017-01-02"),
    make_correction(6, 9, member=1, codes=None),
    make_correction(7, 9, member=None, codes=["F1"]),
]
CORRECTED_LINES = [
    *UNCHANGED_LINES,
    claim_line(1, 1, "C3"),
    claim_line(1, 1, "C3"),
    claim_line(1, 3, "E1", treated="2017-01-02"),
]


def test_read_published_ignores_uncommitted_version(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(2), path)
    with pytest.raises(KeyboardInterrupt), new_version(spark, path) as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert Path(version_dir).exists()
    assert_rows(read_published(spark, path), [(0,), (1,)])


def test_upserts_are_correct_after_compaction_and_batch_replay(spark, tmp_path):
    batches = [
        frame(spark, [(0, i), (i + 1, i)], "key int, value int") for i in range(5)
    ]
    upsert_table = UpsertTable(
        spark, str(tmp_path), batches[0].schema, ["key"], fold_every=2
    )
    assert_rows(upsert_table.read(), [])
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        upsert_table.add(batches[batch_id], batch_id)
    assert_rows(upsert_table.read(), [(0, 4), *((i + 1, i) for i in range(5))])
    assert len({Path(file).parent for file in upsert_table.read().inputFiles()}) == 2
