"""Numbers as a spreadsheet with US settings shows them.

A workbook stores dates, percentages and amounts as plain numbers; each cell names
a style, and the style a number format.  Formats of digits, grouping commas, percent
signs, dates and times are applied.  Others (fractions, exponents, conditions)
leave the number as it is stored.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext
from xml.etree import ElementTree as ET

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
# Formats that workbooks name by number only.
BUILT_IN = {
    1: "0", 2: "0.00", 3: "#,##0", 4: "#,##0.00", 9: "0%", 10: "0.00%", 14: "m/d/yyyy", 15: "d-mmm-yy", 16: "d-mmm",
    17: "mmm-yy", 18: "h:mm AM/PM", 19: "h:mm:ss AM/PM", 20: "h:mm", 21: "h:mm:ss", 22: "m/d/yyyy h:mm",
    37: "#,##0;(#,##0)", 38: "#,##0;(#,##0)", 39: "#,##0.00;(#,##0.00)", 40: "#,##0.00;(#,##0.00)",
    45: "mm:ss", 46: "[h]:mm:ss", 49: "@",
}
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
LAST_DAY = 2958465  # 9999-12-31
# Quoted and escaped text, elapsed hours, AM/PM, date letters, anything else.
PARTS = re.compile(r'"([^"]*)"|\\(.)|[_*].|\[(h+)\]|(AM/PM|A/P)|(y+|m+|d+|h+|s+(?:\.0+)?)|(.)', re.I | re.S)


def cell_formats(styles: ET.Element) -> list[str]:
    """The number format of each cell style, by its number."""
    own = {int(f.get("numFmtId")): f.get("formatCode") for f in styles.iter(f"{MAIN}numFmt")}
    listed = styles.find(f"{MAIN}cellXfs")
    ids = [int(x.get("numFmtId") or 0) for x in ([] if listed is None else listed)]
    return [own.get(i) or BUILT_IN.get(i, "General") for i in ids]


def plain(number: Decimal) -> str:
    """Without exponent and trailing zeros."""
    return format(number.normalize(), "f") if number else "0"


def shown(stored: str, code: str, late: bool = False) -> str:
    """The stored number in this format; ``late`` counts days from 1904."""
    with localcontext() as context:
        context.prec = 400
        number = Decimal(stored)
        sections = re.findall(r'(?:"[^"]*"|\\.|[^;"\\])+|(?<=;)(?=;|$)', code) or ["General"]
        section = sections[0]
        if number < 0 and len(sections) > 1:
            section, number = sections[1], -number
        elif not number and len(sections) > 2:
            section = sections[2]
        section = re.sub(r"\[(?!h+\])[^\]]*\]", "", section, flags=re.I)  # colours and languages
        bare = re.sub(r'"[^"]*"|\\.|[_*].', "", section)
        if bare.strip().lower() in ("general", "@"):
            return plain(number)
        if re.search("[ymdhs]", bare, re.I):
            return date_text(number, section, late) or plain(number)
        if re.search(r"[0#]", bare) and not re.search(r"[?/eE]", bare):
            return number_text(number, section)
        return plain(number)


def number_text(number: Decimal, section: str) -> str:
    digits = re.search(r"[0#][0#,]*(?:\.[0#]*)?", section)
    before, after = section[:digits.start()], section[digits.end():]
    whole, _, fraction = digits[0].partition(".")
    thousands = len(whole) - len(whole.rstrip(","))  # trailing commas scale down
    value = number.scaleb(2 * (before + after).count("%") - 3 * thousands)
    value = value.quantize(Decimal(1).scaleb(-len(fraction)), ROUND_HALF_UP)
    sign, (left, _, right) = "-" if value < 0 else "", f"{abs(value):f}".partition(".")
    left = left.lstrip("0").rjust(whole.count("0"), "0")
    if "," in whole.rstrip(","):
        left = re.sub(r"(?<=\d)(?=(\d{3})+$)", ",", left)
    while right and len(right) > len(fraction.rstrip("#")) and right.endswith("0"):
        right = right[:-1]
    literal = lambda text: re.sub(r'"([^"]*)"|\\(.)|[_*].', lambda m: m[1] or m[2] or "", text)
    return sign + literal(before) + left + (f".{right}" if right or digits[0].endswith(".") else "") + literal(after)


def date_text(number: Decimal, section: str, late: bool) -> str | None:
    """None for numbers that are no date."""
    if late:
        number += 1462
    if not 0 <= number < LAST_DAY + 1:
        return None
    parts = list(PARTS.finditer(section))
    least = max([len(p[5]) - 2 for p in parts if p[5] and "." in p[5]], default=0)
    # Seconds are rounded where they are shown, dates drop what is below a day.
    seconds = number * 86400
    timed = any(p[3] or p[5] and p[5][0] in "hHsS" for p in parts)
    seconds = seconds.quantize(Decimal(1).scaleb(-max(least - 1, 0)), ROUND_HALF_UP) if timed else seconds.to_integral_value(ROUND_DOWN)
    day, second = int(seconds // 86400), seconds % 86400
    # The calendar has a 29 February 1900, and a day 0 before 1 January.
    if day in (0, 60):
        year, month, date, weekday = 1900, 1 if day == 0 else 2, 0 if day == 0 else 29, (day + 5) % 7
    else:
        found = dt.date(1899, 12, 31 if day < 60 else 30) + dt.timedelta(day)
        year, month, date, weekday = found.year, found.month, found.day, (day + 5) % 7
    hour, minute = int(second // 3600), int(second // 60 % 60)
    half = any(p[4] for p in parts)
    out, before = [], ""
    for i, p in enumerate(parts):
        if p[3]:
            out.append(str(int(seconds // 3600)).rjust(len(p[3]), "0"))
            before = "h"
        elif p[4]:
            out.append(p[4][:len(p[4]) // 2] if hour < 12 else p[4][len(p[4]) // 2 + 1:])
        elif p[5]:
            letter, n = p[5][0].lower(), len(p[5])
            following = next((q[5][0].lower() for q in parts[i + 1:] if q[5]), "")
            if letter == "m" and n < 3 and (before == "h" or following == "s"):
                value = str(minute).rjust(n, "0")
            elif letter == "m":
                value = str(month).rjust(n, "0") if n < 3 else MONTHS[month - 1][:{3: 3, 5: 1}.get(n)]
            elif letter == "d":
                value = str(date).rjust(n, "0") if n < 3 else DAYS[weekday][:3 if n == 3 else None]
            elif letter == "y":
                value = str(year) if n > 2 else f"{year % 100:02d}"
            elif letter == "h":
                value = str((hour % 12 or 12) if half else hour).rjust(min(n, 2), "0")
            else:
                whole, _, rest = f"{second % 60:f}".partition(".")
                places = len(p[5].partition(".")[2])
                value = whole.rjust(min(len(p[5].partition(".")[0]), 2), "0") + (f".{rest.ljust(places, '0')[:places]}" if places else "")
            out.append(value)
            before = letter
        else:
            out.append(p[1] or p[2] or p[6] or "")
    return "".join(out)
