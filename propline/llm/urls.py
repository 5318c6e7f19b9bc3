"""URL keys that sort pages of a site, and sites of a domain, side by side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host without user and port; '' where there is none."""
    return F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def reversed_host(url: Column) -> Column:
    """``https://blog.example.com`` as ``com,example,blog``."""
    return F.array_join(F.reverse(F.split(host(url), r"\.")), ",")


def url_key(url: Column) -> Column:
    """The reversed host, ``)``, then path and query; '' for NULL."""
    rest = F.regexp_replace(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*|#.*$", "")
    return F.coalesce(F.concat(reversed_host(url), F.lit(")"), F.when(rest == "", "/").otherwise(rest)), F.lit(""))
