"""Tests for reading and writing CSV. The malformed input in these tests is synthetic."""

import csv
import io
import random
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from starmart.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from starmart.sources import csv_splits
from starmart.sources.archive import unpack_files
from starmart.sources.csv_export import export_csv, read_csv, read_export
from starmart.sources.csv_records import (
    MAX_WHOLE_FILE_BYTES,
    StagedRecords,
    find_files,
    read_records,
)
from starmart.sources.csv_tree import CsvTree, scan_csv
from tests.builders import EDGE_CASE_TEXTS, read_tree, make_df, write_tree
from tests.compare import assert_rows

SPECIAL_CHARACTERS = "\"',\\\n\r\t #\0aé会\N{LINE SEPARATOR}"
EDGE_CASE_FILES = {
    "quotes.csv": 'a,b\n"x, ""y""",back\\\n"",""""\n5" disk,12"\n"closed" early,z\n',
    "breaks.csv": '"two\nlines",b\r\n"1\r\n\r\n2\n",x\r\n\r\n"\n","\n"\r\nlast,"no end"',
    "a b+%20[1]/ragged.csv": "\n\na,b\n1\n1,2,\n,\n \n",
    "header only.csv": "a,b",
    "_resent/.late/_x.csv": "a\n" + "1\n" * 150,
    ".x.csv": "a\n2\n",
    "long field.csv": 'a,b\n1,"' + "line\n" * 200 + '"\n2,"' + '""' * 5_000 + '"\n',
    "unclosed.csv": 'a,b\n1,"never\nclosed,2',
}


def parse_with_python(files: dict[str, str]) -> list[tuple]:
    def parse(text: str):
        trimmed_text = text.removesuffix("\n").removesuffix("\r")
        return filter(None, csv.reader(io.StringIO(trimmed_text, newline="")))

    parsed = {path: parse(text) for path, text in files.items()}
    return [
        (path, record_no, header, fields)
        for path, (header, *records) in parsed.items()
        for record_no, fields in enumerate([header, *records])
    ]


def parse_with_spark(spark, root: str, max_whole_bytes: int):
    records = read_records(find_files(spark, root, "*.csv"), root, max_whole_bytes)
    return records.select("file_path", "record_no", "header", "fields")


@pytest.fixture(params=["whole", "split", "mixed"])
def max_whole_bytes(request, settings, monkeypatch) -> int:
    """Read files whole, or in splits and blocks small enough that many records cross their boundaries."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    monkeypatch.setattr(
        csv_splits, "LINES_PER_BLOCK", 3 if request.param == "split" else 11
    )
    return {"whole": MAX_WHOLE_FILE_BYTES, "split": 0, "mixed": 60}[request.param]


def test_parsed_records_match_stdlib_csv(spark, tmp_path, max_whole_bytes):
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "ab", "é", "\\", " "]
    fuzz_files = {
        f"noise/{n}.csv": "h\n" + "".join(random.Random(n).choices(tokens, k=400))
        for n in range(12)
    }
    files = EDGE_CASE_FILES | fuzz_files
    root = write_tree(tmp_path / "a root", files)
    assert_rows(
        parse_with_spark(spark, root, max_whole_bytes), parse_with_python(files)
    )


def test_find_files_lists_all_matches_in_wide_directory_tree(spark, tmp_path):
    files = {
        f"{prefix}{day}/_in/t.csv": "a\n1\n"
        for day in range(60)
        for prefix in ("", "_", ".")
    }
    files_df = find_files(
        spark, write_tree(tmp_path, files | {"t.csv": "a\n1\n", "u.csv": "a"}), "t.csv"
    )
    assert_rows(files_df, [(path, 4) for path in [*files, "t.csv"]])


def test_rejects_record_with_unclosed_quote(spark, tmp_path):
    tree = CsvTree(
        spark, write_tree(tmp_path, {"t.csv": 'a,b\n1,"x"""\n2,"open\n3,4\n'})
    )
    assert_rows(
        tree.rejected().select("record_no", "record_text"), [(2, '2,"open\n3,4')]
    )


def test_disambiguates_names_that_differ_only_in_case(spark, tmp_path):
    files = {
        "a/t.csv": "id,flag\n1,1\n2,0\n",
        "b/t.csv": "id,Flag,a.b\n3,1,x\n",
        "T.csv": "id\n4\n",
    }
    session = spark.newSession()
    tree = CsvTree(
        session, write_tree(tmp_path / "in", files | {"t.old.csv": "id\n5\n"})
    )
    assert tree.register_views() == {"t": "t", "T": "T_2", "t.old": "t.old"}
    assert_rows(
        session.sql("SELECT id, flag, Flag_2 FROM t"),
        [(1, 1, None), (2, 0, None), (3, None, 1)],
    )
    assert_rows(
        session.sql("SELECT * FROM T_2 UNION ALL SELECT * FROM `t.old`"), [(4,), (5,)]
    )
    tree.tables()["t"].write.parquet(str(tmp_path / "out"))


def test_includes_blank_files_and_skips_zero_byte_files(
    spark, tmp_path, max_whole_bytes
):
    files = {
        "blank.csv": "\n\r\n" * 150,
        "empty.csv": "",
        "late.csv": "\n" * 450 + "a",
        "marked.csv": '\N{BYTE ORDER MARK}"a"',
    }
    records = parse_with_spark(spark, write_tree(tmp_path, files), max_whole_bytes)
    assert_rows(
        records.select("file_path", "record_no", "header"),
        [("blank.csv", 0, []), ("late.csv", 0, ["a"]), ("marked.csv", 0, ["a"])],
    )


def test_staging_casts_by_header_name_and_rejects_records_with_extra_fields(
    spark, tmp_path
):
    files = {
        "1/t.csv": 'name,id,flag,other\n"NA",1.9,3000000000,x\n Ann ,"2",1,x,\nshort\n',
        "2/t.csv": "pay,Flag,id\n 1.5 ,1,1e3\n",
    }
    root = write_tree(tmp_path / "in", files)
    schema = build_schema(id=BIGINT, flag=INT, pay=DOUBLE, name=STRING)
    records = read_records(find_files(spark, root, "t.csv"), root)
    staged = StagedRecords.write(records, schema, str(tmp_path / "staged"))
    assert_rows(
        staged.accepted("t", schema),
        [
            ("1/t.csv", 1, 1, None, None, None),
            ("1/t.csv", 3, None, None, None, "short"),
            ("2/t.csv", 1, None, None, 1.5, None),
        ],
    )
    assert_rows(staged.rejected("t"), [("1/t.csv", 2, ' Ann ,"2",1,x,')])


def test_csv_tree_groups_files_into_tables_by_file_name(spark, tmp_path):
    files = {
        "a/perks.csv": "id,paid\n1,True\n",
        "b/c/perks.csv": "worth,id\n2e1,2\n",
        "Perks.csv": "note\n007x\n",
        "perks.CSV": "id\n3\n",
        "perks.csv.tmp": "id\n4\n",
    }
    tables = CsvTree(spark, write_tree(tmp_path, files)).tables()
    assert sorted(tables) == ["Perks", "perks"]
    assert tables["perks"].dtypes == [
        ("id", "bigint"),
        ("paid", "boolean"),
        ("worth", "double"),
    ]
    assert_rows(tables["perks"], [(1, True, None), (2, None, 20.0)])
    assert_rows(tables["Perks"], [("007x",)])


def test_scan_csv_reads_single_file_with_or_without_schema(spark, tmp_path):
    path = (
        write_tree(tmp_path, {"sizes.csv": "id,size\n1.0,n/a\n2,big\n"}) + "/sizes.csv"
    )
    assert_rows(scan_csv(spark, path), [(1.0, None), (2.0, "big")])
    assert_rows(
        scan_csv(spark, path, build_schema(absent=STRING, id=INT)),
        [(None, 1), (None, 2)],
    )


@hypothesis_settings(
    max_examples=5, deadline=None, database=None, derandomize=True, phases=["generate"]
)
@given(st.lists(st.text(st.sampled_from(SPECIAL_CHARACTERS), max_size=6), min_size=100))
def test_export_round_trips_all_strings_except_empty(spark, tmp_path_factory, texts):
    texts = [*EDGE_CASE_TEXTS, *texts]
    df = make_df(
        spark,
        "first string, id int, last string",
        *((t, n, t) for n, t in enumerate(texts)),
    )
    path = str(tmp_path_factory.mktemp("export"))
    export_dir = export_csv(df.coalesce(1), path)
    expected = [
        (text or None, row_id, text or None) for row_id, text in enumerate(texts)
    ]
    assert_rows(read_export(spark, path, df.schema), expected)
    with next(Path(export_dir).glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert [row["last"] for row in csv.DictReader(file)] == [
            text or "" for text in texts
        ]


def test_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    ddl = "listed timestamp_ntz, pay double"
    new_row = (datetime(2024, 3, 10, 2, 30), 1 / 3 * 1e9)
    export_csv(make_df(spark, ddl, (None, 1.0), (None, 2.0)), str(tmp_path))
    export_csv(make_df(spark, ddl, new_row), str(tmp_path))
    assert_rows(
        read_export(spark, str(tmp_path), make_df(spark, ddl).schema), [new_row]
    )
    with pytest.raises(Exception, match="broken"):
        export_csv(
            spark.range(1).selectExpr("string(raise_error('broken')) AS pay"),
            str(tmp_path),
        )
    for recursive in (False, True):
        assert (
            spark.read.csv(
                str(tmp_path), header=True, recursiveFileLookup=recursive
            ).count()
            == 1
        )


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    before = read_tree(write_tree(tmp_path, {"part-00000.csv": "not ours"}))
    with pytest.raises(FileExistsError, match="part-00000.csv"):
        export_csv(spark.range(1), str(tmp_path))
    assert read_tree(tmp_path) == before


def test_export_columns_are_resolved_by_header_name(spark, tmp_path):
    root = write_tree(
        tmp_path, {"export.csv": "note,extra,id,Date\nNA,x,1,NaT\nb,y,oops,\n"}
    )
    schema = build_schema(id=INT, note=STRING, cal_date=STRING)
    assert_rows(read_csv(spark, root, schema), [(1, "NA", "NaT"), (None, "b", None)])
    assert read_export(spark, f"{root}/export.csv", schema).count() == 2


def test_unpack_restores_files_byte_for_byte(spark, tmp_path):
    files = {"a b/c.csv": "é\r\n", "empty": "", "not packed.gz": "text"}
    root = tmp_path / "a root"
    unpack_files(
        make_df(spark, "file_path string, file_text string", *files.items()), str(root)
    )
    assert read_tree(tmp_path) == {
        root / path: text.encode() for path, text in files.items()
    }


def test_unpack_rejects_path_traversal(spark, tmp_path):
    archive = make_df(
        spark, "file_path string, file_text string", ("a/../../escaped", "x")
    )
    with pytest.raises(Exception, match="outside the folder"):
        unpack_files(archive, str(tmp_path / "root"))
    assert not read_tree(tmp_path)
