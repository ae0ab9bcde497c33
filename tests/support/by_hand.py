"""Naive in-memory reference implementation for parsing downloads with the standard library."""

import csv
import gzip
import io
import re
import zipfile
import zlib

from tallymill.schemas import (
    SALES_CSV_COLUMNS,
    SALES_ZIP_MEMBER,
    TRIP_COLUMNS,
    TRIP_TYPES,
)
from tests.support.tables import TRIP_HEADER, at, read_rows, write_tables

COLUMNS = {"sales_archives": SALES_CSV_COLUMNS, "trip_files": TRIP_COLUMNS}


def extract_data_lines(table, content):
    """Return a download's non-blank lines after the header, or None if it is unreadable."""
    try:
        if table == "sales_archives":
            content = zipfile.ZipFile(io.BytesIO(content)).read(SALES_ZIP_MEMBER)
        elif content[:2] == b"\x1f\x8b":
            content = gzip.decompress(content)
        text = content.decode("utf-8-sig")
    except (EOFError, KeyError, OSError, ValueError, zipfile.BadZipFile, zlib.error):
        return None
    lines = [line for line in re.split(r"\r?\n", text) if line.strip(" \t\r\v\f")]
    if table == "trip_files" and lines[:1] != [TRIP_HEADER]:
        return None
    return lines[1:]


def get_current_downloads(data_dir, table):
    """Map each file name to its latest readable download."""
    downloads = sorted(
        read_rows(data_dir, table), key=lambda d: (d["fetched_at"], d["file_id"])
    )
    return {
        d["file_name"]: d
        for d in downloads
        if extract_data_lines(table, d["content"]) is not None
    }


def expected_raw_rows(data_dir, table):
    """Return the file name and string fields of each data line in the current downloads."""
    num_columns = len(COLUMNS[table])
    return [
        (
            name,
            *[
                field or None
                for field in [*fields, *[None] * num_columns][:num_columns]
            ],
        )
        for name, download in get_current_downloads(data_dir, table).items()
        for fields in csv.reader(
            extract_data_lines(table, download["content"]), escapechar="\\"
        )
    ]


def unpack_to_row_tables(data_dir, output_dir):
    """Parse the downloads and write them as row-level tables for the reference SQL to query."""
    columns = [name.lower() for name in SALES_CSV_COLUMNS]
    sales_rows = [
        dict(zip(columns, [_cast_value(rank, "bigint"), *fields], strict=True))
        for _, rank, *fields in expected_raw_rows(data_dir, "sales_archives")
    ]
    trip_rows = [
        {
            "record_id": record_id,
            "received_at": at("2024-01-01"),
            **dict(
                zip(
                    TRIP_TYPES,
                    map(_cast_value, fields, TRIP_TYPES.values()),
                    strict=True,
                )
            ),
        }
        for record_id, (_, *fields) in enumerate(
            expected_raw_rows(data_dir, "trip_files")
        )
    ]
    return write_tables(output_dir, title_sales=sales_rows, taxi_trips=trip_rows)


def _cast_value(text, kind):
    if text is None or kind == "string":
        return text
    try:
        number = float(text) if kind == "double" else int(text)
    except ValueError:
        return None
    limit = {"int": 2**31, "bigint": 2**63}.get(kind)
    return number if limit is None or -limit <= number < limit else None
