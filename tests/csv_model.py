"""Reference CSV parser that reads an export sequentially, one record at a time."""

from __future__ import annotations

import re

from docketry.schemas import SCRAPE_SCHEMAS

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_RECORD_PATTERN = re.compile(rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*)\n")


def export_text(records: list[dict], file_name: str) -> str:
    """Rebuild one file's CSV text from its stored records, excluding the header."""
    file_rows = [
        row for row in records if row["file_name"] == file_name and row["row_no"]
    ]
    texts = (
        row["csv_text"] for row in sorted(file_rows, key=lambda row: row["row_no"])
    )
    return "".join(f"{text}\n" for text in texts if text is not None)


def parse_sequentially(text: str, table: str) -> tuple[list[tuple], list[tuple]]:
    """Return the valid rows and rejected lines, each prefixed with its starting line number."""
    rows, rejected, offset, line_no = [], [], 0, 1
    while offset < len(text):
        record_match = _RECORD_PATTERN.match(text, offset)
        if record_match and (values := _parse_record(record_match[1], table)):
            rows.append((line_no, *values))
            end = record_match.end()
        else:
            end = text.index("\n", offset) + 1
            rejected.append((line_no, text[offset : end - 1]))
        offset, line_no = end, line_no + text.count("\n", offset, end)
    return rows, rejected


def _parse_record(record: str, table: str) -> list | None:
    columns = SCRAPE_SCHEMAS[table].names
    _, *values = map(_unquote, re.findall(f"({_FIELD_PATTERN}),", f"{record},"))
    if len(values) != len(columns):
        return None
    if columns[0] == "id":
        is_integer = re.fullmatch("[+-]?[0-9]+", values[0] or "")
        if not is_integer or not -(2**63) <= int(values[0]) < 2**63:
            return None
        values[0] = int(values[0])
    if columns[-1] == "striked":
        if values[-1] not in ("TRUE", "FALSE", None):
            return None
        values[-1] = values[-1] and values[-1] == "TRUE"
    return values


def _unquote(field: str) -> str | None:
    if field in ("", "NA", '"NA"'):
        return None
    return field[1:-1].replace('""', '"') if field.startswith('"') else field
