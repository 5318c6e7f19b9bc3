"""Rule tables and pattern matching on text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error-code rules for job failure messages: (code, substring), in rule order.
ERROR_RULES = [
    ("notify_failed", "Failed to send failure email notification"),
    ("bat_failed", "Failed to execute .bat file"),
    ("object_missing", "does not exist or is inaccessible"),
    ("script_failed", "Failed to execute SQL script"),
    ("insert_failed", "SQL Insert into"),
    ("file_missing", "CSV file not found"),
    ("no_rows", "No data inserted into table"),
    ("truncated", "String or binary data would be truncated"),
    ("script_start", "MainScriptStart"),
]
ERROR_DEFAULT = "other"

# Request rules for free-text job commands: (label, keywords), first match wins.
REQUEST_RULES = [
    ("import_area", ("IMPORT", "AREA")),
    ("import_contact", ("IMPORT", "CONTACT")),
    ("import_lease", ("IMPORT", "LEASE")),
    ("export_contact", ("EXPORT", "CONTACT")),
    ("export_pmfull", ("EXPORT", "PMFULL")),
    ("export_trfull", ("EXPORT", "TRFULL")),
]


def error_codes(message: Column, rules=ERROR_RULES, default=ERROR_DEFAULT) -> Column:
    """Codes of every rule whose substring occurs in the message, ignoring
    case, in rule order; ``[default]`` when none does."""
    low = F.lower(message)
    hits = F.array_compact(F.array(*[
        F.when(F.contains(low, F.lit(text.lower())), F.lit(code)) for code, text in rules]))
    return F.when(F.size(hits) > 0, hits).otherwise(F.array(F.lit(default)))


def request_label(text: Column, rules=REQUEST_RULES) -> Column:
    """Label of the first rule whose keywords all occur in the upper-cased
    text (substrings inside words count); NULL when none matches."""
    up = F.upper(text)
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = F.contains(up, F.lit(w))
            cond = hit if cond is None else cond & hit
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


_REGEX_SPECIAL = set("\\^$.|?*+()[]{}")


def wildcard_to_regex(pattern: str) -> str:
    """Java regex for a shell-style wildcard pattern.

    ``*`` is any run of characters, ``?`` exactly one, ``[a-c]`` one character
    of a set or range; every other character stands for itself (``%`` and
    ``_`` included).  A ``[`` without a closing ``]`` is literal."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[" and pattern.find("]", i + 2) > i:
            end = pattern.find("]", i + 2)
            body = pattern[i + 1:end]
            out.append("[" + "".join("\\" + b if b in "\\[]^&" else b for b in body) + "]")
            i = end
        else:
            out.append("\\" + ch if ch in _REGEX_SPECIAL else ch)
        i += 1
    return "(?siu)" + "".join(out)


def matches_wildcard(c: Column, pattern: str) -> Column:
    """True when some substring of ``c`` matches the whole pattern, ignoring case."""
    return c.rlike(wildcard_to_regex(pattern))


def equals_ignore_case(c: Column, value: str) -> Column:
    return F.lower(c) == F.lower(F.lit(value))
