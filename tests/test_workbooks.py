"""Workbook cells as a spreadsheet shows them."""

import io
import zipfile

import pytest

from propline.sources.number_formats import shown
from propline.sources.workbooks import first_sheet_rows


@pytest.mark.parametrize("number, code, text", [
    ("1234.5", "yyyy-mm-dd", "1903-05-18"), ("1234.5", "0.00", "1234.50"), ("1234.5", "#,##0", "1,235"), ("1234.5", "0%", "123450%"),
    ("1234.5", "General", "1234.5"), ("0", "yyyy-mm-dd", "1900-01-00"), ("1", "yyyy-mm-dd", "1900-01-01"), ("59", "yyyy-mm-dd", "1900-02-28"),
    ("60", "yyyy-mm-dd", "1900-02-29"), ("61", "yyyy-mm-dd", "1900-03-01"), ("2958465.9999999", "yyyy-mm-dd", "9999-12-31"), ("2958466", "yyyy-mm-dd", "2958466"),
    ("-2.5", "0", "-3"), ("-0.4", "0", "0"), ("0.005", "0.00", "0.01"), ("1.005", "0.00", "1.01"), ("1E3", "General", "1000"), ("0.5", "#,##0.##", "0.5"), ("0.5", "#.##", ".5"),
    ("1234567.891", "#,##0.00", "1,234,567.89"), ("-5", "#,##0;(#,##0)", "(5)"), ("5", '"No. "0', "No. 5"), ("45000.75", "m/d/yyyy h:mm", "3/15/2023 18:00"),
    ("45000.75", "h:mm AM/PM", "6:00 PM"), ("45000", "dddd, mmmm d", "Wednesday, March 15"), ("1.5", "[h]:mm:ss", "36:00:00"), ("0.5", "# ?/?", "0.5"),
    ("0.000011574", "mm:ss", "00:01"), ("12", "[Red]0.0", "12.0"), ("0", "0.00", "0.00"), ("0", "#,##0", "0"), ("999.5", "#,##0", "1,000")])
def test_numbers_are_shown_by_their_format(number, code, text):
    assert shown(number, code) == text


def test_reading_guides_and_large_merged_ranges():
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    doc = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        file.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{doc}"><sheets><sheet r:id="a"/></sheets></workbook>')
        file.writestr("xl/_rels/workbook.xml.rels",
                      f'<Relationships xmlns="{package}"><Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        file.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>東京</t><rPh sb="0" eb="2"><t>トウキョウ</t></rPh></si>'
                                              "<si><r><t>a</t></r><r><t>b</t></r></si></sst>")
        file.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>'
                                       '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="9"/></cellXfs></styleSheet>')
        file.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c t="s"><v>0</v></c><c t="s"><v>1</v></c>'
                      '<c s="1"><v>61</v></c><c s="2"><v>0.5</v></c></row><row r="2"><c r="A2"><v>1</v></c><c r="B2"><v>2</v></c></row></sheetData>'
                      '<mergeCells><mergeCell ref="A2:XFD1048576"/></mergeCells></worksheet>')
    assert first_sheet_rows(data.getvalue()) == [["東京", "ab", "1900-03-01", "50%"], ["1", ""]]
