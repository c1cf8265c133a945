"""Brute-force, line-by-line reading of landed CSV files in plain Python.

An independent statement of the conversion rules, used to test the Spark
converters: header binding by name, NULL tokens, strict cell shapes and
whole-file rejection.
"""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime

from farebox.schemas import LAYOUTS

INT = re.compile(r"^[+-]?\d+$")
INT_POINT_ZERO = re.compile(r"^[+-]?\d+(\.0+)?$")
DOUBLE = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
ENCODINGS = {"US-ASCII": "ascii", "ISO-8859-1": "latin-1"}


def _decode(raw: bytes, encoding: str) -> str:
    text = raw.decode(ENCODINGS[encoding])
    if text.endswith("\r\n"):
        return text[:-2]
    if text.endswith("\n"):
        return text[:-1]
    return text


def _value(cell, spark_type, layout):
    """(valid, typed value) of one non-NULL cell."""
    if spark_type == "bigint":
        shape = INT_POINT_ZERO if layout.integer_trailing_zero else INT
        if not shape.match(cell):
            return False, None
        number = int(cell.split(".")[0])
        if not -(2**63) <= number < 2**63:
            return False, None
        return True, number
    if spark_type == "double":
        return (True, float(cell)) if DOUBLE.match(cell) else (False, None)
    if spark_type == "timestamp_ntz":
        if not TIME.match(cell):
            return False, None
        try:
            return True, datetime.strptime(cell, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    return True, cell


def read_files(line_rows, service: str):
    """Parse every file of one service.

    Returns ``(rows, problems)``: ``rows`` maps each accepted file to its
    typed rows (tuples in layout order); ``problems`` lists
    ``(file_name, line_no, column, text, problem)``.
    """
    layout = LAYOUTS[service]
    files = defaultdict(list)
    for r in line_rows:
        if r["file_name"].startswith(service + "/"):
            files[r["file_name"]].append((r["line_no"], bytes(r["line"])))
    rows, problems = {}, []
    for name, lines in files.items():
        lines.sort()
        texts = {no: _decode(raw, layout.encoding) for no, raw in lines}
        if 1 not in texts:
            continue
        header = texts[1].split(",")
        lower = [h.lower() for h in header]
        file_rows, file_problems = [], []
        for no, text in sorted(texts.items()):
            if no == 1 or text.strip(" ") == "":
                continue
            cells = text.split(",")
            if len(cells) != len(header):
                file_problems.append((name, no, None, text, "cell_count"))
                continue
            typed = []
            for col, spark_type in layout.columns:
                if col.lower() not in lower:
                    typed.append(None)
                    continue
                i = lower.index(col.lower())
                cell = cells[i]
                if cell in layout.null_tokens:
                    typed.append(None)
                    continue
                ok, value = _value(cell, spark_type, layout)
                if not ok:
                    file_problems.append((name, no, header[i], cell, "bad_value"))
                typed.append(value)
            file_rows.append(tuple(typed))
        if file_problems:
            problems.extend(file_problems)
        else:
            rows[name] = file_rows
    return rows, problems
