"""Reference model that parses lake files with the standard library's CSV reader and compares them pairwise."""

from __future__ import annotations

import csv
import io
import math
import re
from dataclasses import dataclass
from datetime import datetime

csv.field_size_limit(1 << 30)


@dataclass
class File:
    path: str
    modified_at: datetime
    encoding: str
    header: list[str]
    raw_records: list[list[str]]

    @property
    def folder(self) -> str:
        return self.path.rpartition("/")[0]

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def records(self) -> list[list[str | None]]:
        width = len(self.header)
        return [
            [cell or None for cell in (record + [""] * width)[:width]]
            for record in self.raw_records
        ]

    @property
    def kept_columns(self) -> list[int]:
        return [
            index
            for index, name in enumerate(self.header)
            if name != "Unnamed: 0" and (index, name) != (0, "")
        ]

    @property
    def clean_header(self) -> list[str]:
        return [self.header[index].replace(" ", "_") for index in self.kept_columns]

    @property
    def clean_records(self) -> list[list[str | None]]:
        indices = self.kept_columns
        return [
            [(record[i] or "").translate({10: " ", 13: None}) or None for i in indices]
            for record in self.records
        ]


def read_files(objects: list[dict], *prefixes: str) -> list[File]:
    """Parse the CSV files under ``prefixes`` and return them oldest first."""
    files = []
    for obj in sorted(objects, key=lambda obj: (obj["modified_at"], obj["path"])):
        if obj["path"].endswith(".csv") and obj["path"].startswith(prefixes):
            try:
                text, encoding = obj["content"].decode("utf-8-sig"), "UTF-8"
            except UnicodeDecodeError:
                text, encoding = obj["content"].decode("latin-1"), "ISO-8859-1"
            header, *records = [
                record for record in csv.reader(io.StringIO(text, newline="")) if record
            ] or [[]]
            files.append(
                File(obj["path"], obj["modified_at"], encoding, header, records)
            )
    return files


def number(text: str | None) -> float | None:
    try:
        value = (
            float(text) if re.fullmatch(r" *[-+.0-9eE]+ *", text or "") else math.nan
        )
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def group_by_folder(files: list[File]) -> dict[str, list[File]]:
    folders: dict[str, list[File]] = {}
    for file in files:
        folders.setdefault(file.folder, []).append(file)
    return folders


def header_checks(objects: list[dict]) -> dict[str, tuple[str, str, str, str]]:
    def compare(baseline: list[File], predicate) -> str:
        return (
            "no_baseline"
            if not baseline
            else "match" if predicate(baseline[0].header) else "mismatch"
        )

    def normalize_header(header: list[str]) -> list[str]:
        return [name.replace("_", " ") for name in header]

    def check_file(
        file: File, earlier_files: list[File], prod_files: list[File]
    ) -> tuple[str, str, str, str]:
        return (
            compare(
                earlier_files,
                lambda expected: normalize_header(expected)
                == normalize_header(file.header),
            ),
            compare(
                earlier_files,
                lambda expected: all(f.header == expected for f in earlier_files),
            ),
            compare(prod_files, lambda expected: expected == file.clean_header),
            compare(
                prod_files,
                lambda expected: all(
                    f.header == expected for f in prod_files if f.name != file.name
                ),
            ),
        )

    prod_by_folder = group_by_folder(read_files(objects, "prod/"))
    return {
        file.path: check_file(
            file,
            files[:index],
            prod_by_folder.get("prod" + folder.removeprefix("staging"), []),
        )
        for folder, files in group_by_folder(read_files(objects, "staging/")).items()
        for index, file in enumerate(files)
    }


def verdicts(objects: list[dict]) -> list[tuple[str, str, int]]:
    checks = header_checks(objects)
    files = {file.path: file for file in read_files(objects, "staging/")}
    results = []
    for path in (obj["path"] for obj in objects if obj["path"].startswith("staging/")):
        if path not in files:
            results.append((path, "skipped" if path.endswith("/") else "not_csv", 0))
            continue
        file, failed = files[path], [outcome == "mismatch" for outcome in checks[path]]
        violations = {
            "unreadable": not file.header
            or any(len(record) > len(file.header) for record in file.raw_records),
            "staging_header": failed[0],
            "staging_folder": failed[1],
            "name_clash": len(set(file.clean_header)) < len(file.clean_header),
            "prod_header": failed[2],
            "prod_folder": failed[3],
        }
        status = next(
            (name for name, violated in violations.items() if violated), "accepted"
        )
        results.append((path, status, len(file.records) if status == "accepted" else 0))
    return results


def findings(objects: list[dict], ignored: tuple[str, ...]) -> list[tuple[str, str]]:
    objects = [
        obj
        for obj in objects
        if not obj["path"].endswith("/") and not obj["path"].startswith(ignored)
    ]
    folders = {obj["path"].rpartition("/")[0] for obj in objects}
    violations = [
        (obj["path"], "not_csv") for obj in objects if not obj["path"].endswith(".csv")
    ]
    for folder in folders:
        if any(
            other.startswith(folder + "/") or (other and not folder)
            for other in folders
        ):
            violations.append((folder, "mixed_folder"))
    for files in group_by_folder(read_files(objects, "")).values():
        violations += [
            (file.path, "header_mismatch")
            for file in files
            if file.header != files[0].header
        ]
        violations += [
            (file.path, "not_utf8") for file in files if file.encoding != "UTF-8"
        ]
    return violations


def delivered(objects: list[dict], recipient: str) -> dict[str | None, list[File]]:
    """Map each key delivered to ``recipient`` to its source files, with one entry per record, oldest first."""
    files_by_key: dict[str | None, list[File]] = {}
    for file in read_files(objects, f"delivered/{recipient}/"):
        if "Surrogate Key" in file.header:
            for record in file.records:
                files_by_key.setdefault(
                    record[file.header.index("Surrogate Key")], []
                ).append(file)
    return files_by_key
