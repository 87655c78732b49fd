"""Column expressions over file paths.

Two forms of a file's location appear in the data:

- ``path``: what a binary-file scan reports, ``file:/dir/a b.jpg``, raw.
- ``file_path``: the URI form that ``input_file_name()`` reports and that the
  embedding table uses as its primary key, ``file:///dir/a%20b.jpg``.

Joins always convert ``path`` to the URI form and compare it exactly with
``file_path``; the two forms are never compared as they are.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII characters that a URI path may not hold and that java.net.URI writes as
# %XX (upper-case hex).  '%' must be first so that escapes are not re-escaped.
URI_PATH_ESCAPES = [
    ("%", "%25"), (" ", "%20"), ('"', "%22"), ("#", "%23"), ("<", "%3C"),
    (">", "%3E"), ("?", "%3F"), ("[", "%5B"), ("\\", "%5C"), ("]", "%5D"),
    ("^", "%5E"), ("`", "%60"), ("{", "%7B"), ("|", "%7C"), ("}", "%7D"),
    *((chr(c), f"%{c:02X}") for c in [*range(1, 32), 127]),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_uri(path: str | Column) -> Column:
    """URI form of a scanned path: ``file:/`` becomes ``file:///`` and characters
    not allowed in a URI path are percent-encoded; letters beyond ASCII stay."""
    out = _col(path)
    for raw, escaped in URI_PATH_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return F.regexp_replace(out, r"^file:/(?!//)", "file:///")


def folder_of(path: str | Column) -> Column:
    """Everything before the last '/' of a path (or URI)."""
    return F.regexp_extract(_col(path), r"(?s)^(.*)/[^/]*$", 1)


def file_name(path: str | Column) -> Column:
    """The last path segment."""
    return F.substring_index(_col(path), "/", -1)


def extension(path: str | Column) -> Column:
    """Lower-cased text after the last '.' of the last segment; empty when the
    segment has no '.' or only a leading one."""
    name = file_name(path)
    ext = F.regexp_extract(name, r"(?s)^.+\.([^.]*)$", 1)
    return F.lower(ext)


def glob_to_regex(glob: str) -> str:
    """Translate a Hadoop-style file-name glob (``*``, ``?``, ``[..]``, ``{a,b}``)
    to an anchored Java regular expression over one path segment."""
    out, i, depth = [], 0, 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1:j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "{":
            out.append("(?:")
            depth += 1
        elif ch == "}" and depth:
            out.append(")")
            depth -= 1
        elif ch == "," and depth:
            out.append("|")
        elif ch == "\\" and i + 1 < len(glob):
            i += 1
            out.append(re.escape(glob[i]))
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?s)^" + "".join(out) + "$"


def under_root(path: str | Column, root: str) -> Column:
    """True when the path lies below ``root`` (a folder URI ending in '/')."""
    root = root if root.endswith("/") else root + "/"
    return _col(path).startswith(root)


def relative_to(path: str | Column, root: str) -> Column:
    root = root if root.endswith("/") else root + "/"
    return F.substring(_col(path), len(root) + 1, 1 << 30)


def scan_rule(path: str | Column, length: str | Column, root: str,
              glob: str = "*.jpg", recursive: bool = True) -> Column:
    """The file-selection rule of Spark's binary-file scan, as a predicate over a
    listing: the file lies under ``root`` (directly, unless ``recursive``), its
    name matches ``glob`` (case-sensitive), it is not empty, and no segment below
    the root starts with '_' or '.' (hidden and staging files and folders)."""
    rel = relative_to(path, root)
    cond = (
        under_root(path, root)
        & file_name(path).rlike(glob_to_regex(glob))
        & (_col(length) > 0)
        & ~rel.rlike(r"(?s)(^|/)[_.]")
    )
    if not recursive:
        cond = cond & ~rel.contains("/")
    return cond
