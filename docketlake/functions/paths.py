"""Column expressions to parse object paths and sanitize values into filesystem-safe names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LABEL_LENGTH = 100


def file_name(path: Column) -> Column:
    """Return the part of the path after the last ``/``."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the part of the path before the last ``/``, or an empty string for an object at the store root."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def ancestor_folders(folder: Column) -> Column:
    """Return the ancestors of ``folder``, starting with the store root (``''``)."""
    segments = F.split(folder, "/")
    return F.when(
        folder != "",
        F.transform(
            segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth), "/")
        ),
    )


def is_csv(path: Column) -> Column:
    """Check for a ``.csv`` extension. The check is case-sensitive, like the engines that query the store."""
    return path.endswith(".csv")


def is_folder_marker(path: Column) -> Column:
    """Check whether the object is a folder marker."""
    return path.endswith("/")


def folder_label(value: Column) -> Column:
    """Sanitize ``value`` into a short ASCII folder name. Altered names get a hash suffix to avoid collisions."""
    text = value.cast("string")
    slug = F.left(
        F.regexp_replace(text, "[^A-Za-z0-9-]", "_"), F.lit(_MAX_LABEL_LENGTH)
    )
    return F.when((slug == text) & (text != ""), text).otherwise(
        F.concat(slug, F.lit("."), F.hex(F.xxhash64(text)))
    )
