"""Production stays consistent with validation results when an upload changes after it is listed or validated."""

import hashlib
from collections import Counter
from pathlib import Path

import pytest

from docketlake.operators import gate
from docketlake.operators.reconciliation import UnreconciledUploads
from docketlake.plans.uploads import jobs
from docketlake.sources.lake import Lake
from docketlake.sources.output import Output
from docketlake.sources.production_copy import ProductionCopy
from docketlake.sources.vault import Vault
from docketlake.streaming.uploads import UploadGate
from tests.models import lake as model
from tests.support import (
    assert_rows_equal,
    at,
    csv_files,
    read_folder,
    lake,
    collect_rows,
    write_folder,
)
from tests.test_uploads import EDGE_CASE_FILES

UPLOADS = lake(
    ("staging/a/kept.csv", b"k\n1\n"),
    ("staging/a/replaced.csv", b"k\n2\n"),
    ("staging/a/taken.csv", b"k\n1\n"),
)

# Synthetic test data covering each kind of drift between production files and their uploads.
DRIFTED_FILES = lake(
    ("prod/r/quoted.csv", b'"k","v"\r\n"1","caf\xe9"\r\n2,""\r\n\r\n'),
    ("prod/r/moved.csv", b"k,v\n2,\n1,x\n"),
    ("prod/r/copies.csv", b"k,v\n1,x\n2,\n2,\n2,\nk,v\n"),
    ("prod/r/refused.csv", b"k,v\n"),
    ("prod/r/notes.txt", b"\xff"),
    ("prod/q/first.csv", b"k,v\n"),
    ("prod/q/renamed.csv", b"k,w\n1,x\n"),
    ("staging/r/quoted.csv", "k,v\n1,café\n2\n".encode()),
    ("staging/r/moved.csv", b"k,v\n1,x\n2,\n"),
    ("staging/r/copies.csv", b"k,v\n1,x\n1,x\n2,\n"),
    ("staging/r/bare.csv", b"k,v"),
    ("staging/r/refused.csv", b"v,k\n"),
    ("staging/q/renamed.csv", b"k,v\n1,x\n"),
)


def simulate_concurrent_change(root: Path, content: bytes = b"x\n3\n") -> None:
    write_folder(
        root, [dict(path="staging/a/replaced.csv", modified_at=at(9), content=content)]
    )
    (root / "staging/a/taken.csv").unlink(missing_ok=True)


@pytest.fixture
def root(tmp_path) -> Path:
    return Path(write_folder(tmp_path / "lake", UPLOADS))


@pytest.fixture
def meddle_after(monkeypatch, root):
    """Patch a function so that one upload is overwritten and another is deleted right after it returns."""

    def patch_function(target, name: str, **options) -> None:
        original = getattr(target, name)

        def wrapper(*args):
            result = original(*args)
            simulate_concurrent_change(root, **options)
            return result

        monkeypatch.setattr(target, name, wrapper)

    return patch_function


def test_promotes_validated_content_and_records_size_and_checksum(
    spark, root, out, meddle_after
):
    meddle_after(gate, "schema_gate")
    verdicts = jobs.ingest_uploads(spark, "", lake_root=str(root), output_dir=out)
    assert_rows_equal(verdicts, [(upload["path"], "accepted", 1) for upload in UPLOADS])
    assert csv_files(root / "prod") == [[["k"], [value]] for value in "121"]

    written = read_folder(root / "prod").items()
    audit_df = spark.read.parquet(f"{out}/ingest_uploads/verdicts").select(
        "path", "written_bytes", "written_sha256"
    )
    assert_rows_equal(
        audit_df,
        [
            (f"staging/{p}", len(data), hashlib.sha256(data).hexdigest())
            for p, data in written
        ],
    )
    assert sorted(read_folder(out / "ingest_uploads/vault").values()) == [
        b"k\n1\n",
        b"k\n2\n",
    ]


def test_restart_keeps_last_accepted_version_when_replacement_is_invalid(
    spark, root, out, stop_at
):
    options = dict(lake_root=str(root), list_blockers=True, output_dir=out)
    with stop_at(UploadGate, "start"):
        jobs.ingest_uploads_stream(spark, "", **options)
    simulate_concurrent_change(root)
    verdicts = jobs.ingest_uploads_stream(spark, "", **options).select(
        "path", "attempt", "verdict"
    )
    first_attempts = [(upload["path"], 1, "accepted") for upload in UPLOADS]
    assert_rows_equal(
        verdicts, [*first_attempts, ("staging/a/replaced.csv", 2, "staging_header")]
    )
    assert_rows_equal(spark.table("src_taken"), [("1",), ("2",), ("1",)])


def test_upload_modified_after_listing_is_validated_once_and_deleted_upload_is_reported(
    spark, root, out, meddle_after
):
    meddle_after(Lake, "of_folder", content=b"k\n3\n4\n")
    with pytest.raises(gate.RejectedUploads, match=r"staging/a/taken.csv \(vanished\)"):
        jobs.ingest_uploads_stream(
            spark, "", lake_root=str(root), fail_on_rejection=True, output_dir=out
        )
    verdicts = jobs.ingest_uploads_stream(
        spark, "", lake_root=str(root), output_dir=out
    )
    assert [row[1:] for row in sorted(collect_rows(verdicts))] == [
        ("accepted", 1),
        ("accepted", 2),
        ("vanished", 0),
    ]
    assert csv_files(root / "prod") == [[["k"], ["1"]], [["k"], ["3"], ["4"]]]


@pytest.mark.parametrize("job", [jobs.ingest_uploads, jobs.ingest_uploads_stream])
def test_upload_is_accepted_only_after_successful_write(spark, tmp_path, out, job):
    table = f"{job.__name__}_late"
    blocking_file = tmp_path / "lake/prod/b"
    files = lake(
        ("prod/b", b"in the way"),
        ("staging/a/good.csv", b"k\n1\n"),
        (f"staging/b/{table}.csv", b"k\n2\n"),
    )
    options = dict(lake_root=write_folder(tmp_path / "lake", files), output_dir=out)

    assert [row[1:] for row in sorted(collect_rows(job(spark, "", **options)))] == [
        ("accepted", 1),
        ("not_written", 0),
    ]
    assert not spark.catalog.tableExists(f"src_{table}")
    blocking_file.unlink()
    assert [row[1:] for row in sorted(collect_rows(job(spark, "", **options)))] == [
        ("accepted", 1),
        ("accepted", 1),
    ]
    assert collect_rows(spark.table(f"src_{table}")) == [("2",)]


def test_corrupted_stored_copy_is_not_promoted(spark, root, out, stop_at):
    with stop_at(UploadGate, "start"):
        jobs.ingest_uploads_stream(spark, "", lake_root=str(root), output_dir=out)
    (stored_copy,) = out.rglob(hashlib.sha256(b"k\n2\n").hexdigest())
    # Deliberately corrupted for the test.
    stored_copy.write_bytes(b"k\n7\n")
    with pytest.raises(
        gate.RejectedUploads, match=r"prod/a/replaced.csv \(Its content is lost"
    ):
        jobs.ingest_uploads_stream(
            spark, "", lake_root=str(root), fail_on_rejection=True, output_dir=out
        )
    assert sorted(read_folder(root / "prod")) == ["a/kept.csv", "a/taken.csv"]


def test_reconciliation_matches_file_by_file_comparison(spark, write_tables, out):
    objects = EDGE_CASE_FILES + DRIFTED_FILES
    verdicts = {
        "prod" + path.removeprefix("staging"): verdict
        for path, verdict, _ in model.verdicts(objects)
    }
    uploads = {
        "prod" + file.path.removeprefix("staging"): file
        for file in model.read_files(objects, "staging/")
    }
    accepted = [path for path, verdict in verdicts.items() if verdict == "accepted"]
    source = {
        path: (uploads[path].clean_header, uploads[path].clean_records)
        for path in accepted
    }
    target = {
        file.path: (file.header, file.records)
        for file in model.read_files(objects, "prod/")
    }
    expected = {}
    for path, (header, records) in (target | source).items():
        finding = "rejected_upload" if path in verdicts else "no_upload", None, None
        if path in source:
            source_rows, target_rows = (
                Counter(map(tuple, side.get(path, ([], []))[1]))
                for side in (source, target)
            )
            status = (
                "missing"
                if path not in target
                else "current" if target[path] == source[path] else "stale"
            )
            finding = (
                status,
                (source_rows - target_rows).total(),
                (target_rows - source_rows).total(),
            )
        expected[path] = (*finding, header, len(records))

    input_dir = write_tables(lake_files=objects)
    result = jobs.reconcile_production(
        spark, input_dir, fail_on_unrepaired=True, output_dir=out
    )
    assert_rows_equal(result, [(path, *row) for path, row in expected.items()])
    known_findings = {
        "r/quoted": ("current", 0, 0),
        "r/moved": ("stale", 0, 0),
        "r/copies": ("stale", 1, 3),
        "q/renamed": ("stale", 0, 0),
        "r/bare": ("missing", 0, 0),
        "r/refused": ("rejected_upload", None, None),
        "q/first": ("no_upload", None, None),
    }
    assert {
        name: expected[f"prod/{name}.csv"][:3] for name in known_findings
    } == known_findings


def test_reconciliation_repairs_only_the_copy_using_validated_content(
    spark, root, out, meddle_after
):
    write_folder(root, DRIFTED_FILES)
    original_files = read_folder(root)
    first_result = collect_rows(
        jobs.reconcile_production(spark, "", lake_root=str(root), output_dir=out)
    )
    assert read_folder(root) == original_files
    meddle_after(gate, "schema_gate")
    assert_rows_equal(
        jobs.reconcile_production(spark, "", lake_root=str(root), output_dir=out),
        first_result,
    )

    output = Output.of(spark, "reconcile_production", out)
    copied_files = read_folder(Path(output.path("lake")))
    changed_paths = {
        path
        for path, content in copied_files.items()
        if original_files.get(path) != content
    }
    assert changed_paths == {
        path for path, status, *_ in first_result if status in ("missing", "stale")
    }
    assert (copied_files["prod/a/replaced.csv"], copied_files["prod/r/notes.txt"]) == (
        b'"k"\n2\n',
        b"\xff",
    )

    copy = ProductionCopy(output.path("lake"))
    repaired = Lake.of_folder(spark, output.path("lake")).csv_files()
    accepted_df = spark.read.parquet(output.path("verdicts")).where(
        "verdict = 'accepted'"
    )
    rerun_result = copy.reconcile(
        Vault(output).due_files(accepted_df), copy.survey(repaired.listing())
    )
    assert Counter(status for _, status, *_ in collect_rows(rerun_result.findings)) == {
        "current": 8
    }


def test_reports_unrepairable_file(spark, write_tables, out):
    input_dir = write_tables(
        lake_files=lake(
            ("prod/a/x.csv/in the way", b""), ("staging/a/x.csv", b"k\n1\n")
        )
    )
    with pytest.raises(UnreconciledUploads, match="prod/a/x.csv is missing"):
        jobs.reconcile_production(
            spark, input_dir, fail_on_unrepaired=True, output_dir=out
        )
    report_dir = out / "reconcile_production"
    unrepaired_df, audit_df = (
        spark.read.parquet(f"{report_dir}/{name}")
        for name in ("unrepaired", "receipts")
    )
    assert collect_rows(unrepaired_df) == [
        ("prod/a/x.csv", "missing", 1, 0, "A folder has its name.")
    ]
    assert collect_rows(audit_df) == [("prod/a/x.csv", "missing", 1, 0, None, None)]
