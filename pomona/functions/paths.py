"""Path expressions: splitting, labels from folders, hidden segments and globs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and push no data through Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_path(path: Column) -> Column:
    """Split a string on '/', keeping empty elements."""
    return F.split(path, "/", -1)


def element_from_end(parts: Column, n: int) -> Column:
    """The n-th element counted from the end (1 = last); null when out of range."""
    return F.try_element_at(parts, F.lit(-n))


def parent_segment(path: Column) -> Column:
    """Second-last '/'-separated element: the folder holding a file, used as its label.

    Null when the value is null or holds no '/'.
    """
    parts = split_path(path)
    return F.when(F.size(parts) >= 2, element_from_end(parts, 2))


def file_name(path: Column) -> Column:
    """Last '/'-separated element of a path."""
    return element_from_end(split_path(path), 1)


def relative_to(path: Column, root: str) -> Column:
    """The part of ``path`` after ``root + '/'``; null when the path is outside the root."""
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def has_hidden_segment(relative: Column) -> Column:
    """True when any segment (folders or name) starts with '_' or '.'."""
    return F.exists(
        split_path(relative), lambda s: s.startswith("_") | s.startswith(".")
    )


def glob_regex(glob: str) -> str:
    """Translate a name glob ('*' any run, '?' one character) to an anchored regex."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "(?s)^" + "".join(out) + "$"


def matches_glob(name: Column, glob: str) -> Column:
    """Case-sensitive whole-name glob match."""
    return name.rlike(glob_regex(glob))


def folder_segments(relative: Column) -> Column:
    """Folder segments of a relative path (every element but the file name)."""
    parts = split_path(relative)
    return F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
