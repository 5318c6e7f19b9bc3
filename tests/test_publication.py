"""Publication of all companies' extracts, numbered extract lines, run audit."""

import glob
import gzip
import os

from pyspark.sql import functions as F

from propline.plans import extracts as X
from propline.plans import imports as IM
from propline.plans import workorders as W
from propline.plans.publication import publish_company_extracts


def test_companies_are_published_as_if_alone(spark, odd, tmp_path):
    got = {(r.CompanyId, r.extract): r.row_count for r in publish_company_extracts(spark, odd, str(tmp_path)).collect()}
    companies = sorted({c for c, _ in got})
    assert len(got) == 3 * len(companies) > 3
    for company in companies[:2] + companies[-1:]:
        assert got[company, "contact"] == X.contact_extract(spark, odd, company).count()
        assert got[company, "pm"] == W.pm_extract(spark, odd, company).count()
        assert got[company, "tr"] == X.tr_extract_typed_rows(spark, odd, company).count()
    for extract, first in ("contact", "FirstContactId,"), ("pm", "WorkOrderId,"), ("tr", "WorkOrderId,"):
        day = tmp_path / "export_date=2026-10-01" / extract
        for company in companies:
            files = glob.glob(f"{day}/v*/CompanyId={company}/*.gz")
            assert files and all(gzip.open(f, "rt").readline().startswith(first) for f in files)


def test_lines_are_numbered_in_order(spark, sf001, tmp_path):
    lines = [tuple(r) for r in X.pm_extract_lines(spark, sf001).orderBy("line_no").collect()]
    assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
    published = [r.value for r in X.pm_extract_file(spark, sf001, str(tmp_path)).collect()]
    assert [line for _, line in lines] == published


def test_missing_values_of_the_tr_extract(spark, odd):
    rows = X.tr_extract_typed_rows(spark, odd)
    assert dict(rows.dtypes) == dict(X.tr_extract(spark, odd).dtypes)
    assert rows.where("TimeTaken IS NULL OR TotalAmountBilled IS NULL OR LeaseIdBilled IS NULL "
                      "OR year(DateClosed) = 1900").isEmpty()


def test_audit_of_four_loads(spark, sf001):
    rows = IM.run_audit_rows(spark, sf001).collect()
    seen = {(r.run_no, r.level, r.event): (r.job, r.outcome) for r in rows}
    assert len(seen) == len(rows) == 3 * 3 + 4
    assert seen[1, "technical", "finished"] == ("import_units", "succeeded") and (1, "client", "finished") not in seen
    assert seen[4, "client", "finished"] == ("import_units", "failed")
    assert all(r.row_count == (0 if r.run_no == 4 else r.row_count) for r in rows if r.event == "finished")
    assert all(r.row_count is None and r.outcome is None for r in rows if r.event == "started")
