"""Cleaning and positional splitting of CSV feed lines.

Feed lines are cleaned in a fixed order: every apostrophe becomes a space,
trailing white space is removed, commas inside double-quoted spans are
deleted and then every double quote is dropped (an unclosed quote runs to the
end of the line), and the line is split on commas.  Fields bind by position;
the header names are never consulted.  All steps are built-in expressions
(``transform`` over the quote-split parts), so they stay on the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propline.functions.text import blank_apostrophes, trim_trailing_whitespace


@dataclass(frozen=True)
class FeedSpec:
    """A feed: its file-name prefix, declared field count and staging layout.

    ``positions`` maps a staging column to the 1-based feed field it takes;
    every other staging column is loaded as an empty string."""
    name: str
    prefix: str
    n_fields: int
    columns: tuple[str, ...]
    positions: dict[str, int] = field(default_factory=dict)


# Unit feed -> 13-column area staging table; fields 1-5 fill the first five columns.
UNITS = FeedSpec(
    "units", "CommUnits", 5,
    ("Property_Code", "Floor_code", "Unit_Code", "SQFT", "Exclude", "ExternalBuildingCode", "Floor",
     "ExternalFloorCode", "Suite", "ExternalSuiteCode", "buildingid", "areaid", "ErrorReason"),
    {"Property_Code": 1, "Floor_code": 2, "Unit_Code": 3, "SQFT": 4, "Exclude": 5})

# Contact feed -> 33-column contact staging table; fields 1-17 fill the first 17 columns.
CONTACTS = FeedSpec(
    "contacts", "CommContacts", 17,
    ("Record_code", "Role_Description", "Last_name", "Contact_Code", "First_Name", "Title", "Address_1",
     "Address_2", "Address_3", "Address_4", "City", "State", "Zip_Code", "Country", "PhoneNumber_1", "Email",
     "Alternate_Email", "externalLeaseCode", "ContactLastName", "ContactExternalCode", "ContactFirstName",
     "ContactTitle", "ContactPhoneNumber", "ContactEmailAddress", "AlternateEmailAddress", "errorReason",
     "contactid", "areaid", "buildingid", "propertyid", "tenantid", "leaseid", "full_address"),
    {c: i + 1 for i, c in enumerate(
        ("Record_code", "Role_Description", "Last_name", "Contact_Code", "First_Name", "Title", "Address_1",
         "Address_2", "Address_3", "Address_4", "City", "State", "Zip_Code", "Country", "PhoneNumber_1",
         "Email", "Alternate_Email"))})

# Lease feed -> 12-column lease staging table; field 1 is the property code and
# fields 2-5 fill columns 4-7.
LEASES = FeedSpec(
    "leases", "CommLeases", 5,
    ("Property_code", "Floor_code", "Level", "Lease_code", "Lease_Name", "Customer_Code", "Company_Name",
     "TenantName", "ExternalTenantCode", "buildingid", "propertyid", "tenantId"),
    {"Property_code": 1, "Lease_code": 2, "Lease_Name": 3, "Customer_Code": 4, "Company_Name": 5})

FEEDS = (UNITS, CONTACTS, LEASES)


def file_name(path: Column) -> Column:
    """Last segment of a path (either slash)."""
    return F.substring_index(F.substring_index(path, "/", -1), "\\", -1)


def feed_name(path: Column, feeds=FEEDS) -> Column:
    """Feed of a file by its name prefix; NULL for any other file."""
    name = file_name(path)
    expr = None
    for spec in feeds:
        hit = name.startswith(spec.prefix)
        expr = F.when(hit, F.lit(spec.name)) if expr is None else expr.when(hit, F.lit(spec.name))
    return expr


def declared_fields(feed: Column, feeds=FEEDS) -> Column:
    expr = None
    for spec in feeds:
        expr = (F.when(feed == spec.name, F.lit(spec.n_fields)) if expr is None
                else expr.when(feed == spec.name, F.lit(spec.n_fields)))
    return expr


def strip_quoted_commas(c: Column) -> Column:
    """Delete commas inside double-quoted spans, then every double quote:
    ``a,"1,200",b`` -> ``a,1200,b``.  Odd parts of a split on the quote are
    the quoted spans."""
    parts = F.split(c, '"', -1)
    cleaned = F.transform(parts, lambda p, i: F.when(i % 2 == 1, F.replace(p, F.lit(","), F.lit("")))
                          .otherwise(p))
    return F.array_join(cleaned, "")


def clean_line(line: Column) -> Column:
    return strip_quoted_commas(trim_trailing_whitespace(blank_apostrophes(line)))


def clean_cell(value: Column) -> Column:
    """A cell's text as a field: apostrophes and line breaks become spaces,
    commas and double quotes go, and so does trailing white space."""
    return trim_trailing_whitespace(F.translate(value, "'\n\r\t,\"", "    "))


def split_fields(cleaned: Column) -> Column:
    return F.split(cleaned, ",", -1)


def pad_or_cut(fields: Column, n: Column | int) -> Column:
    """Exactly ``n`` fields: missing ones become '', extra ones are dropped."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.slice(F.concat(fields, F.array_repeat(F.lit(""), n)), 1, n)


def is_blank_line(line: Column) -> Column:
    return trim_trailing_whitespace(line) == ""


def to_staging(df: DataFrame, spec: FeedSpec, fields: str = "fields") -> DataFrame:
    """Staging columns in table order: mapped feed fields (missing -> ''),
    reserved columns ''."""
    f = F.col(fields)
    cols = [F.coalesce(F.get(f, spec.positions[c] - 1), F.lit("")).alias(c) if c in spec.positions
            else F.lit("").alias(c) for c in spec.columns]
    return df.select(*cols)
