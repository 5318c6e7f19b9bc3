"""URL filters over time: was a page listed when it was fetched?

List entries are dated: from its day on, a key (a domain, or a path on a host) is
blocked, allowed, or off the list, until its next entry.  This makes validity
intervals.  Each capture is joined with the intervals of all keys above its URL
that held on the day it was fetched, and the most specific one decides.

Intervals are cut at the months they span and joined by key and month.  As a key
has one state a day, a capture meets at most 31 of them for each key, however
often a key was listed or a site captured.

Defined results: of several entries for one key and day, ``block`` goes before
``allow`` before ``remove``; entries without a key or day don't count; a capture
without URL or time has the decision ``none``; repeated captures are judged alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propline.llm.urls import reversed_host, url_key
from propline.sources.store import checkpoint_dir

ACTIONS = ("block", "allow", "remove")


def page_key(url) -> F.Column:
    """Key of a URL with its query; a slash at its end doesn't count."""
    return F.rtrim(F.regexp_replace(url_key(url), r"^([^)]*\))\?", "$1/?"), F.lit("/"))


def listed_key(pattern) -> F.Column:
    """Key of a list pattern: ``example.com`` (with its subdomains),
    ``example.com/path`` (with all below it) or ``example.com/path?id=3`` (with
    this query only)."""
    url = F.concat(F.lit("//"), pattern)
    return F.when(pattern.rlike("[/?]"), page_key(url)).otherwise(reversed_host(url))


def keys_above(url) -> F.Column:
    """All keys that could list a URL, from its top domain to its full path and query."""
    labels, path = F.split(reversed_host(url), ","), F.regexp_replace(url_key(url), r"^[^)]*\)|\?.*$", "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), ","))
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    paths = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.concat(
        reversed_host(url), F.lit(")"), F.array_join(F.transform(F.slice(parts, 1, n), lambda p: F.concat(F.lit("/"), p)), "")))
    return F.array_distinct(F.concat(domains, paths, F.array(page_key(url))))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``key``, ``action``, ``since``, ``until`` (exclusive, NULL while
    it lasts) of ``pattern``, ``action`` and ``listed_on``."""
    order = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))
    daily = (entries.select(listed_key(F.col("pattern")).alias("key"), F.col("listed_on").cast("date").alias("since"),
                            F.col("action"), order.alias("order"))
             .where("key != '' AND since IS NOT NULL AND order > 0")
             .groupBy("key", "since").agg(F.min_by("action", "order").alias("action")))
    return daily.withColumn("until", F.lead("since").over(Window.partitionBy("key").orderBy("since")))


def judge(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at",
          keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of all captures with ``decision`` (``block``,
    ``allow`` or ``none``), ``listed_key`` and ``listed_since``."""
    checkpoint_dir(captures.sparkSession)
    rows = captures.select(F.struct(*[F.col(f"`{c}`") for c in keep or captures.columns]).alias("row"),
                           F.col(f"`{url_col}`").alias("url"), F.col(f"`{time_col}`").cast("date").alias("day"))
    fetched = rows.select("url", "day").where("url IS NOT NULL AND day IS NOT NULL").distinct().checkpoint()
    last = fetched.agg(F.max("day")).first()[0]
    months = F.sequence(F.trunc("since", "month"),
                        F.greatest(F.trunc("since", "month"), F.trunc(F.least(F.coalesce(F.date_sub("until", 1), F.lit(last)),
                                                                              F.lit(last)), "month")),
                        F.expr("INTERVAL 1 MONTH"))
    active = validity(entries).where("action != 'remove'").where(F.col("since") <= F.lit(last)).select(
        "key", "action", "since", "until", F.explode(months).alias("month"))
    asked = fetched.select("url", "day", F.trunc("day", "month").alias("month"), F.explode(keys_above(F.col("url"))).alias("key"))
    decided = (asked.join(active, ["key", "month"]).where("since <= day AND (until IS NULL OR day < until)")
               .groupBy("url", "day").agg(F.max_by(F.struct("action", "key", "since"), F.struct(F.length("key"), "key")).alias("hit")))
    return rows.join(decided, ["url", "day"], "left").select(
        "row.*", F.coalesce("hit.action", F.lit("none")).alias("decision"), F.col("hit.key").alias("listed_key"),
        F.col("hit.since").alias("listed_since"))


def latest_listing(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """All columns of ``captures`` with ``entry``, the one that applied to the page that day, or NULL.

    Both have a ``host``, a ``path`` without a slash at its end, and a ``day``; that of
    ``entries`` is a struct column ``entry``.  An entry holds for its host with all
    subdomains and for its path with all below it, until a later one for the
    same host and path.  The longest host decides, then the longest path; of several
    entries on one day, the greatest ``entry``.  Pages without host, path or day have none.

    Each key is looked up once a day: its entries and the days on which it is asked for are
    sorted together, and the last entry is carried on.  So no task holds more than
    two rows a day of a key, however often a site was captured or listed."""
    checkpoint_dir(captures.sparkSession)
    place = ["host", "path", "day"]
    labels, parts = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    pages = captures.select(*place).dropna().distinct()
    asked = (pages.withColumn("above", F.explode(hosts)).withColumn("start", F.explode(paths)).checkpoint())
    key = ["above", "start", "day"]
    listed = entries.select(F.col("host").alias("above"), F.col("path").alias("start"), "day", "entry").dropna(subset=key)
    days = (listed.groupBy(*key).agg(F.max("entry").alias("entry"))
            .unionByName(asked.select(*key).distinct(), allowMissingColumns=True))
    until_now = Window.partitionBy("above", "start").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    state = (days.withColumn("entry", F.last("entry", ignorenulls=True).over(until_now))
             .where("entry IS NOT NULL").dropDuplicates(key))
    found = (asked.join(state, key).groupBy(*place)
             .agg(F.max_by("entry", F.struct(F.length("above"), F.length("start"))).alias("entry")))
    return captures.join(found, place, "left").select(*[captures[f"`{c}`"] for c in captures.columns], "entry")
