import csv
import io
import random
import re
from collections import Counter, defaultdict
from itertools import zip_longest

import pytest

from docketlake.operators.column_types import STATISTICS_SCHEMA
from docketlake.operators.gate import RejectedUploads
from docketlake.operators.headers import InconsistentFolders
from docketlake.plans.uploads import jobs
from docketlake.sources import production
from tests.models import lake as model
from tests.support import (
    assert_rows_equal,
    at,
    csv_files,
    read_folder,
    lake,
    load,
    collect_rows,
    write_folder,
)

STATISTICS_HEADER = ",".join(STATISTICS_SCHEMA).encode()

# Synthetic test files with deliberately malformed headers, records, names and encodings.
EDGE_CASE_FILES = lake(
    ("readme.txt", b"at the top"),
    ("prod/a/old.csv", b"x,y_z\n1,caf\xe9\n"),
    ("prod/a/same name.csv", b"x,y_z\r\n2,replaced\r\n"),
    ("staging/a/", b""),
    (
        "staging/a/first.csv",
        b'\xef\xbb\xbf"x","y_z"\r\n"a\r\nb","q""q"\r\n\r\n"\r",\\\r\n',
    ),
    ("staging/a/same name.csv", b"x,y_z\n3\n4,NA"),
    ("staging/a/long.csv", b"x,y_z\n1,2,3\n"),
    ("staging/a/lenient.csv", b"x,y z\n5, 6 \n"),
    ("staging/a/blocked.csv", b"x,y_z\n7,8\n"),
    ("staging/a/swapped.csv", b"y_z,x\n7,8\n"),
    ("staging/a/UPPER.CSV", b"x,y_z\n"),
    ("staging/a/deep/er/indexed.csv", b",v,Unnamed: 0\n0,1,2\n1,,3\n"),
    ("staging/b/clash.csv", b"a b,a_b\n1,2\n"),
    ("staging/c/empty.csv", b""),
    ("staging/c/after_empty.csv", b"k\n1\n"),
    ("staging/d/blank_lines.csv", b'\n\r\nk\n""\n \n#x\n\n'),
    ("prod/e/one.csv", b"k\n1\n"),
    ("prod/e/two.csv", b"K,k\n1,2\n"),
    ("staging/e/two.csv", b"k\n9\n"),
    ("staging/e/three.csv", b"k\n9\n"),
    ("prod/f/other.csv", b"m\n\xe9\n"),
    ("prod/f/twin.csv", "m\né\n".encode()),
    ("staging/f/new.csv", b"n\n"),
    ("prod/f/g [1]/_hidden.csv", b'"a.b","c`d"\n#1,2\n,\n" ",\n'),
    ("prod/f/g [1]/TWIN.csv", b'"a.b","c`d"\n'),
    ("prod/h=1/../é:x.csv", b"only\n"),
    (
        "staging/s/good.csv",
        STATISTICS_HEADER
        + b'\n 2020 ,"A\nB",c,t,007,v,1e2\n,,,,,,\n20,a,c,t,1,v,1\n2020,a,c,t,1,v,"1,310"\n',
    ),
    (
        "prod/s/shuffled.csv",
        b"value,extra,variable,case type code,case_type,case_category,county,year\n-.5,e,v,1,t,c,a,0001\n",
    ),
    (
        "prod/s/twice.csv",
        STATISTICS_HEADER + b",year\n2020,a,c,t,1,v,1234567890123456789,2021\n",
    ),
)
VALID_PATH_FILES = [
    item
    for item in EDGE_CASE_FILES
    if not item["path"].endswith("/") and ".." not in item["path"]
]


@pytest.fixture
def lake_dir(data_dir, write_tables):
    return write_tables(lake_files=EDGE_CASE_FILES + load(data_dir, "lake_files"))


@pytest.fixture
def objects(lake_dir):
    return load(lake_dir, "lake_files")


def test_load_mixed_encoding(spark, lake_dir, objects):
    expected = [
        (file.path, record_no, file.encoding, cells)
        for file in model.read_files(objects, "staging/", "prod/")
        for record_no, cells in enumerate(file.records, 1)
    ]
    assert_rows_equal(jobs.load_mixed_encoding(spark, lake_dir), expected)


def test_random_cells_round_trip_across_quoting_modes_and_line_endings(
    spark, write_tables
):
    rng, files, expected = random.Random(1), [], []
    for index in range(300):
        width = rng.randint(1, 4)
        rows = [
            [
                "".join(rng.choices('a, "\r\n\\é', k=rng.randint(0, 4)))
                for _ in range(width)
            ]
            for _ in range(5)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerows(rows)
        files.append(
            (
                f"prod/{index}.csv",
                buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"])),
            )
        )
        expected += [
            (files[-1][0], record_no, [cell or None for cell in row])
            for record_no, row in enumerate(rows)
            if record_no
        ]
    loaded_df = jobs.load_mixed_encoding(spark, write_tables(lake_files=lake(*files)))
    assert_rows_equal(loaded_df.drop("encoding"), expected)


def test_large_cells_and_wide_records_are_not_truncated(spark, write_tables):
    large_cell = 'line ""quoted""\n' * 50_000
    wide_row = ",".join(['"x"'] * 20_000)
    files = lake(
        ("prod/a.csv", f'h\n"{large_cell}"\n'.encode()),
        ("prod/b.csv", f"{wide_row}\n{wide_row}".encode()),
    )
    cells = dict(
        collect_rows(
            jobs.load_mixed_encoding(spark, write_tables(lake_files=files)).select(
                "path", "cells"
            )
        )
    )
    assert cells == {
        "prod/a.csv": [large_cell.replace('""', '"')],
        "prod/b.csv": ["x"] * 20_000,
    }


def test_parses_unbalanced_quotes_bare_carriage_returns_and_null_tokens(
    spark, write_tables
):
    input_dir = write_tables(
        lake_files=lake(("prod/a.csv", b'h,i\n5" pipe,a\rb\nNA,"open\n'))
    )
    loaded_df = jobs.load_mixed_encoding(spark, input_dir, null_tokens=["NA"])
    assert_rows_equal(
        loaded_df.select("cells"), [(['5" pipe', "a\rb"],), ([None, '"open'],)]
    )


def test_scrub_uploads(spark, lake_dir, objects):
    expected = [
        (file.path, record_no, file.clean_header, cells)
        for file in model.read_files(objects, "staging/")
        for record_no, cells in enumerate(file.clean_records, 1)
    ]
    assert_rows_equal(jobs.scrub_uploads(spark, lake_dir), expected)


def test_canonical_headers(spark, lake_dir, objects):
    files_by_folder = model.group_by_folder(
        model.read_files(objects, "staging/", "prod/")
    )
    expected = [
        (folder, files[0].path, files[0].header, len(files))
        for folder, files in files_by_folder.items()
    ]
    assert_rows_equal(jobs.canonical_headers(spark, lake_dir), expected)


def test_reports_header_mismatches_against_oldest_file(spark, lake_dir, objects):
    expected = []
    for oldest, *others in model.group_by_folder(
        model.read_files(objects, "staging/", "prod/")
    ).values():
        for file in others:
            differences = [
                (n, a, b)
                for n, (a, b) in enumerate(zip_longest(oldest.header, file.header), 1)
                if a != b
            ]
            if differences:
                is_reordered = Counter(oldest.header) == Counter(file.header)
                expected.append(
                    (
                        file.path,
                        oldest.path,
                        *differences[0],
                        is_reordered,
                        len(file.records),
                    )
                )
    assert_rows_equal(jobs.find_deviant_files(spark, lake_dir), expected)


def test_check_upload_headers(spark, lake_dir, objects):
    expected = [
        (path, *outcomes) for path, outcomes in model.header_checks(objects).items()
    ]
    assert_rows_equal(jobs.check_upload_headers(spark, lake_dir), expected)


def test_audit_lake(spark, lake_dir, objects):
    report_df = jobs.audit_lake(spark, lake_dir)
    assert_rows_equal(
        report_df.dropna().drop("detail"),
        model.findings(objects, jobs.UNAUDITED_PREFIXES),
    )


def test_load_typed_statistics(spark, lake_dir, objects, out):
    valid_rows, invalid_rows = [], []
    for file in model.read_files(objects, "staging/", "prod/"):
        columns = [name.replace(" ", "_") for name in file.header]
        if all(columns.count(name) == 1 for name in STATISTICS_SCHEMA):
            for record_no, record in enumerate(file.records, 1):
                year, *text_fields, value = (
                    record[columns.index(name)] for name in STATISTICS_SCHEMA
                )
                year, value = ((text or "").strip(" ") for text in (year, value))
                if (year and not re.fullmatch("[0-9]{4}", year)) or (
                    value and model.number(value) is None
                ):
                    invalid_rows.append((file.path, record_no))
                else:
                    valid_rows.append(
                        (
                            file.path,
                            record_no,
                            int(year) if year else None,
                            *text_fields,
                            model.number(value),
                        )
                    )
    assert_rows_equal(
        jobs.load_typed_statistics(spark, lake_dir, output_dir=out), valid_rows
    )
    quarantine_df = spark.read.parquet(
        str(out / "load_typed_statistics/statistics/zone=quarantine")
    )
    assert_rows_equal(
        quarantine_df.where("reason LIKE 'bad %'").select("path", "record_no"),
        invalid_rows,
    )


def test_infer_upload_types(spark, lake_dir, objects):
    cells_by_column = defaultdict(list)
    for file in model.read_files(objects, "prod/"):
        for index, name in enumerate(file.header):
            cells_by_column[file.folder, name] += [
                (record[index] or "").strip(" ") for record in file.records
            ]
    expected = []
    for column, cells in cells_by_column.items():
        non_empty = [cell for cell in cells if cell]
        inferred_type = "string"
        if non_empty and all(model.number(cell) is not None for cell in non_empty):
            inferred_type = (
                "bigint"
                if all(re.fullmatch("[-+]?[0-9]{1,18}", cell) for cell in non_empty)
                else "double"
            )
        expected.append(
            (*column, inferred_type, len(non_empty), len(cells) - len(non_empty))
        )
    assert_rows_equal(jobs.infer_upload_types(spark, lake_dir), expected)


def test_register_csv_tables(spark, lake_dir, objects, out):
    files_by_folder = model.group_by_folder(model.read_files(objects, "prod/"))
    expected = {}
    for files in sorted(
        files_by_folder.values(),
        key=lambda files: (files[-1].modified_at, files[-1].path),
    ):
        latest = files[-1]
        if (
            latest.header
            and "" not in latest.header
            and len({n.lower() for n in latest.header}) == len(latest.header)
        ):
            name = "src_" + re.sub("[^A-Za-z0-9]", "_", latest.name[:-4]).lower()
            first_cells = [record[0] for file in files for record in file.records]
            expected[name] = (
                name,
                latest.folder,
                latest.header,
                len(first_cells),
                len(set(first_cells) - {None}),
            )

    assert_rows_equal(
        jobs.register_csv_tables(spark, lake_dir, output_dir=out), expected.values()
    )
    for name, _, header, *_ in expected.values():
        assert spark.table(name).dtypes == [(column, "string") for column in header]
    skipped_df = spark.read.parquet(str(out / "register_csv_tables/tables")).dropna(
        subset="skipped"
    )
    assert skipped_df.count() == len(files_by_folder) - len(expected)


def test_table_scan_packs_small_files_into_few_partitions(
    spark, write_tables, monkeypatch
):
    file_counts = {"few": 20, "many": 600}
    files = [
        (f"prod/{name}/{n}.csv", b"x\n%d\n" % n)
        for name, count in file_counts.items()
        for n in range(count)
    ]
    partition_counts = {}

    def scan_table_spy(session, name):
        partition_counts[name] = session.table(name).rdd.getNumPartitions()
        return session.table(name)

    monkeypatch.setattr(production, "scan_table", scan_table_spy)
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    tables_df = jobs.register_csv_tables(spark, write_tables(lake_files=lake(*files)))
    assert_rows_equal(
        tables_df.select("row_count", "first_column_values"), [(20, 20), (600, 600)]
    )
    assert partition_counts == {"default.src_19": 1, "default.src_599": 3}
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


def test_table_counts_handle_nulls_duplicates_long_cells_and_empty_files(
    spark, write_tables
):
    # Synthetic cells that require quoting, in a file much larger than the reader's buffer.
    cells = [f'{n % 700} "a",\r\n{"é" * (n % 7)}' for n in range(9000)] + [
        "x" * 100_000,
        "x" * 100_001,
    ]
    quoted_rows = "".join('"' + cell.replace('"', '""') + '",1\n' for cell in cells)
    files = lake(
        ("prod/odd/empty.csv", b""),
        ("prod/odd/long.csv", f"x,y\n{quoted_rows}".encode()),
        ("prod/odd/nulls.csv", b'x,y\n,1\n"",2\n\nsame\nsame,3,4\n'),
        ("prod/odd/odd.csv", b"x,y\n"),
        ("prod/bare/bare.csv", b"z"),
    )
    expected_row = (
        "src_odd",
        "prod/odd",
        ["x", "y"],
        len(cells) + 4,
        len(set(cells)) + 1,
    )
    tables_df = jobs.register_csv_tables(spark, write_tables(lake_files=files))
    assert_rows_equal(tables_df, [expected_row, ("src_bare", "prod/bare", ["z"], 0, 0)])


@pytest.mark.parametrize("job", [jobs.ingest_uploads, jobs.ingest_uploads_stream])
def test_only_accepted_uploads_reach_production(spark, lake_dir, objects, out, job):
    expected = model.verdicts(objects)
    assert_rows_equal(job(spark, lake_dir, output_dir=out), expected)

    accepted_paths = {path for path, verdict, _ in expected if verdict == "accepted"}
    existing = {file.path: file for file in model.read_files(objects, "prod/")}
    for file in model.read_files(objects, "staging/"):
        target = "prod" + file.path.removeprefix("staging")
        output_path = out / job.__name__ / "lake" / target
        if file.path in accepted_paths or output_path.exists():
            (written,) = model.read_files(lake((target, output_path.read_bytes())), "")
            cleaned = (
                (file.clean_header, file.clean_records)
                if file.path in accepted_paths
                else None
            )
            assert (written.header, written.records) == (
                cleaned or (existing[target].header, existing[target].records)
            )
            assert written.encoding == "UTF-8"


def test_ingest_assigns_each_verdict_and_is_idempotent(spark, write_tables, out):
    input_dir = write_tables(lake_files=EDGE_CASE_FILES)
    for _ in range(2):
        verdicts = {
            path: verdict
            for path, verdict, _ in collect_rows(
                jobs.ingest_uploads(spark, input_dir, output_dir=out)
            )
        }
        assert_rows_equal(
            spark.table("src_lenient"),
            [
                ("1", "café"),
                ("a b", 'q"q'),
                (None, "\\"),
                ("3", None),
                ("4", "NA"),
                ("5", " 6 "),
            ],
        )
    expected = {
        "a/": "skipped",
        "a/UPPER.CSV": "not_csv",
        "a/long.csv": "unreadable",
        "c/empty.csv": "unreadable",
        "a/swapped.csv": "staging_header",
        "a/lenient.csv": "accepted",
        "a/blocked.csv": "staging_folder",
        "b/clash.csv": "name_clash",
        "f/new.csv": "prod_header",
        "e/three.csv": "prod_folder",
        "e/two.csv": "accepted",
    }
    assert {path: verdicts[f"staging/{path}"] for path in expected} == expected


def test_fail_on_rejection_raises_after_loading_accepted_files_into_named_table(
    spark, write_tables
):
    input_dir = write_tables(
        lake_files=lake(
            ("staging/a/good.csv", b"x,y\n1,2\n"), ("staging/a/swapped.csv", b"y,x\n")
        )
    )
    with pytest.raises(
        RejectedUploads, match=r"staging/a/swapped.csv \(staging_header\)"
    ):
        jobs.ingest_uploads(
            spark,
            input_dir,
            table_names={"prod/a": "chosen_name"},
            fail_on_rejection=True,
        )
    assert collect_rows(spark.table("chosen_name")) == [("1", "2")]


def test_filesystem_audit_is_read_only_and_does_not_open_non_csv_files(spark, tmp_path):
    root = tmp_path / "real lake"
    write_folder(root, VALID_PATH_FILES)
    with (root / "prod/a/dump.zip").open("wb") as sparse_file:
        sparse_file.truncate(2200 << 20)

    report_df = jobs.audit_lake(
        spark, "", lake_root=str(root), ignore_prefixes=["staging/e/"]
    )
    expected = [
        *model.findings(VALID_PATH_FILES, ("staging/e/",)),
        ("prod/a/dump.zip", "not_csv"),
    ]
    assert_rows_equal(report_df.drop("detail"), expected)
    assert all(
        (root / item["path"]).read_bytes() == item["content"]
        for item in VALID_PATH_FILES
    )


def test_filesystem_stream_and_batch_produce_same_verdicts_files_and_tables(
    spark, tmp_path, out
):
    existing = [
        item for item in VALID_PATH_FILES if not item["path"].startswith("staging/")
    ]
    uploads = [item for item in VALID_PATH_FILES if item not in existing]

    def run_ingest(job, name: str, *batches: list[dict]) -> tuple:
        spark.sql(f"CREATE DATABASE {name}")
        for files in batches:
            verdicts_df = job(
                spark,
                "",
                lake_root=write_folder(tmp_path / name, files),
                database=name,
                output_dir=out,
            )
        table_names = [table.name for table in spark.catalog.listTables(name, "src*")]
        tables = {
            table: Counter(collect_rows(spark.table(f"{name}.{table}")))
            for table in table_names
        }
        return sorted(collect_rows(verdicts_df)), read_folder(tmp_path / name), tables

    verdicts, files, tables = run_ingest(
        jobs.ingest_uploads, "at_once", VALID_PATH_FILES
    )
    assert verdicts == sorted(model.verdicts(VALID_PATH_FILES))
    assert csv_files(tmp_path / "at_once/prod/e") == [[["k"], ["1"]], [["k"], ["9"]]]
    assert tables["src_two"] == {("1",): 1, ("9",): 1}
    assert "staging/e/three.csv" in files
    stream_result = run_ingest(
        jobs.ingest_uploads_stream, "streamed", existing + uploads[:2], uploads[2:]
    )
    assert stream_result == (verdicts, files, tables)


def test_uploads_overwrite_prod_files_with_special_paths_and_tables_keep_all_rows(
    spark, tmp_path, out
):
    names = [
        "a/r [1].csv",
        "b/100%.csv",
        "y=1/f.csv",
        "c/_u.csv",
        "d/plain.csv",
        "d/x=1/below.csv",
        "e/latin.csv",
    ]
    folders = [name.rpartition("/")[0] for name in names]
    contents = [
        "k\ncafé\n".encode("latin-1" if folder == "e" else "utf-8")
        for folder in folders
    ]
    existing = [
        (f"prod/{folder}/old.csv", content)
        for folder, content in zip(folders, contents)
    ]
    stale_files = [(f"prod/{name}", b"k\nstale\n") for name in names]
    uploads = [(f"staging/{name}", b"k\nnew\n") for name in names]
    root = write_folder(tmp_path / "lake", lake(*existing, *stale_files, *uploads))

    verdicts_df = jobs.ingest_uploads(spark, "", lake_root=root, output_dir=out)
    assert {row.verdict for row in verdicts_df.collect()} == {"accepted"}
    prod_files = {
        f"prod/{path}": content
        for path, content in read_folder(tmp_path / "lake/prod").items()
    }
    assert prod_files == dict(existing) | {
        path: b'"k"\nnew\n' for path, _ in stale_files
    }
    for table in ("r__1_", "100_", "f", "_u", "plain", "below", "latin"):
        assert_rows_equal(spark.table(f"src_{table}"), [("café",), ("new",)])


def test_rerun_does_not_reopen_unchanged_production_files(spark, tmp_path, out):
    objects = lake(("prod/a/old.csv", b"k\n1\n"), ("staging/a/new.csv", b"k\n2\n"))
    # A header change with the same modification time is only detected if the file is reopened.
    runs = [
        ({}, "accepted"),
        ({"content": b"x\n"}, "accepted"),
        ({"modified_at": at(-1)}, "prod_header"),
    ]
    for change, expected_verdict in runs:
        objects[0] |= change
        verdicts_df = jobs.ingest_uploads(
            spark,
            "",
            lake_root=write_folder(tmp_path / "lake", objects),
            output_dir=out,
        )
        assert verdicts_df.first().verdict == expected_verdict


@pytest.mark.parametrize(
    "in_one_run",
    [False, True],
    ids=["a real folder in two runs", "a table of versions"],
)
def test_revalidates_corrected_uploads_and_lists_blocking_files(
    spark, write_tables, tmp_path, out, in_one_run
):
    objects = lake(
        *(
            (f"prod/p/{name}.csv", header)
            for name, header in (("1", b"k"), ("2", b"x"), ("3", b"y"), ("4", b"z"))
        ),
        ("staging/p/3.csv", b"k\n1\n"),
        ("staging/a/1.csv", b"k\n1\n"),
        ("staging/a/2.csv", b"x\n2\n"),
        ("staging/a/3.csv", b"k\n3\n"),
        ("staging/a/4.csv", b"y\n4\n"),
        ("staging/a/2.csv", b"k\n2\n"),
        ("staging/a/4.csv", b"k\n4\n"),
        ("staging/a/1.csv", b"k\n5\n6\n"),
    )
    options = dict(list_blockers=True, output_dir=out)
    if in_one_run:
        verdicts_df = jobs.ingest_uploads_stream(
            spark, write_tables(lake_files=objects), batch_bytes=1, **options
        )
    else:
        root = write_folder(tmp_path / "lake", objects[:9])
        with pytest.raises(
            RejectedUploads,
            match=r"a/3.csv \(staging_folder because of staging/a/2.csv\)",
        ):
            jobs.ingest_uploads_stream(
                spark, "", lake_root=root, fail_on_rejection=True, **options
            )
        write_folder(tmp_path / "lake", objects[9:])
        verdicts_df = jobs.ingest_uploads_stream(spark, "", lake_root=root, **options)

    expected = [
        ("staging/p/3.csv", 1, "prod_folder", 0, ["prod/p/2.csv", "prod/p/4.csv"]),
        ("staging/a/1.csv", 1, "accepted", 1, []),
        ("staging/a/2.csv", 1, "staging_header", 0, []),
        ("staging/a/3.csv", 1, "staging_folder", 0, ["staging/a/2.csv"]),
        ("staging/a/4.csv", 1, "staging_header", 0, []),
        ("staging/a/2.csv", 2, "staging_folder", 0, ["staging/a/4.csv"]),
        ("staging/a/4.csv", 2, "accepted", 1, []),
        ("staging/a/1.csv", 2, "accepted", 2, []),
    ]
    assert_rows_equal(verdicts_df, expected)
    assert_rows_equal(spark.table("src_1"), [("4",), ("5",), ("6",)])


def test_folder_cleanup_quarantines_header_mismatches_and_non_csv_files(
    spark, lake_dir, objects, out
):
    uploads = [
        item for item in objects if item["path"].startswith(("staging/", "prod/"))
    ]
    findings = model.findings(uploads, jobs.UNAUDITED_PREFIXES)
    removed = {
        path: finding
        for path, finding in findings
        if finding in ("header_mismatch", "not_csv")
    }
    remaining = [item for item in objects if item["path"] not in removed]
    accepted = [
        {row[0] for row in model.verdicts(files) if row[1] == "accepted"}
        for files in (objects, remaining)
    ]
    paths_by_folder, expected = defaultdict(set), []
    for path in (item["path"] for item in uploads):
        if not path.endswith("/") and not path.startswith(jobs.UNAUDITED_PREFIXES):
            paths_by_folder[path.rpartition("/")[0]].add(path)
    for folder, paths in paths_by_folder.items():
        kinds = ("header_mismatch", "not_csv", None)
        mismatched, non_csv, retained = (
            sorted(path for path in paths if removed.get(path) == kind)
            for kind in kinds
        )
        verdict = (
            "inconsistent"
            if mismatched
            else "consistent" if retained else "no_baseline"
        )
        expected.append(
            (
                folder,
                verdict,
                mismatched,
                non_csv,
                len(retained),
                *(len(paths & passed) for passed in accepted),
            )
        )

    assert_rows_equal(
        jobs.clean_upload_folders(spark, lake_dir, output_dir=out), expected
    )
    cleaned_dir = out / "clean_upload_folders"
    expected_quarantine = {
        item["path"]: item["content"] for item in objects if item["path"] in removed
    }
    assert read_folder(cleaned_dir / "quarantine") == expected_quarantine
    cleaned_df = spark.read.parquet(str(cleaned_dir / "lake_files.parquet"))
    assert_rows_equal(cleaned_df, [tuple(item.values()) for item in remaining])
    rerun_df = jobs.clean_upload_folders(
        spark, str(cleaned_dir), fail_on_inconsistency=True
    )
    assert rerun_df.where("size(deviant_files) + size(stray_files) > 0").isEmpty()


def test_fail_on_inconsistency_raises_for_mismatched_headers(spark, write_tables):
    input_dir = write_tables(
        lake_files=lake(("prod/a/1.csv", b"x,y\n"), ("prod/a/2.csv", b"y,x\n"))
    )
    with pytest.raises(InconsistentFolders, match=r"prod/a \(prod/a/2.csv\)"):
        jobs.clean_upload_folders(spark, input_dir, fail_on_inconsistency=True)


def test_canonical_headers_breaks_timestamp_ties_by_smallest_path(spark, write_tables):
    files = [
        dict(path=f"prod/t/{name}.csv", modified_at=at(), content=name.encode())
        for name in ("b", "B", "é")
    ]
    headers_df = jobs.canonical_headers(spark, write_tables(lake_files=files))
    assert collect_rows(headers_df) == [("prod/t", "prod/t/B.csv", ["B"], 3)]
