"""Explicit schemas for the input tables, so that reads never rely on schema inference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Tables = Mapping[str, DataFrame]


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


ID = StructField("id", LongType())
CASE_CODE = StructField("case_code", StringType())
CASE_YEAR = StructField("case_year", IntegerType())
SNAPSHOT_DATE = StructField("snapshot_date", DateType())

# Fields extracted from the court's pages for each record type, excluding key columns.
RECORD_FIELDS = {
    "case_overviews": StructType(
        _string_fields("style", "case_type", "date", "url", "status", "location")
    ),
    "case_parties": StructType(
        _string_fields("name", "addr", "others", "party_side", "removed")
    ),
    "lawyers": StructType(
        [
            *_string_fields("party_name", "name", "status"),
            StructField("striked", BooleanType()),
        ]
    ),
    "judgments": StructType(_string_fields("case_type", "party", "decision", "date")),
    "case_events": StructType(
        _string_fields(
            "date",
            "title",
            "issued_date",
            "signed_date",
            "creation_date",
            "status_date",
            "status",
            "officer",
            "time",
            "result",
            "link",
            "canceled",
        )
    ),
    "case_files": StructType(_string_fields("url", "path")),
}
OVERVIEW_FIELDS = tuple(RECORD_FIELDS["case_overviews"].names)
EVENT_FIELDS = tuple(RECORD_FIELDS["case_events"].names)

STORED_TABLES = tuple(RECORD_FIELDS)
CHILD_TABLES = tuple(name for name in STORED_TABLES if name != "case_overviews")
CASE_TABLES = tuple(name for name in STORED_TABLES if name != "case_files")

# Table schemas for a single scrape. Overviews are keyed by case_code, child tables by id.
SCRAPE_SCHEMAS = {
    name: StructType(
        [ID, CASE_CODE, *fields] if name in CHILD_TABLES else [CASE_CODE, *fields]
    )
    for name, fields in RECORD_FIELDS.items()
}

# Target table for each record kind in the crawler feed.
TABLE_BY_KIND = {
    "overview": "case_overviews",
    "party": "case_parties",
    "lawyer": "lawyers",
    "judgment": "judgments",
    "event": "case_events",
    "file": "case_files",
}

SCHEMAS = {
    **{
        name: StructType([*schema, CASE_YEAR])
        for name, schema in SCRAPE_SCHEMAS.items()
    },
    "overview_history": StructType(
        [*SCRAPE_SCHEMAS["case_overviews"], CASE_YEAR, SNAPSHOT_DATE]
    ),
    "census": StructType(
        [
            *_string_fields("geoid", "nam"),
            StructField("allpov", DoubleType()),
            StructField("nhwhite", DoubleType()),
            StructField("rentruntsp", DoubleType()),
            StructField("rentrunts", LongType()),
            StructField("poc", DoubleType()),
        ]
    ),
    "last_export": StructType(
        [
            *_string_fields("file_name"),
            StructField("row_no", LongType()),
            *_string_fields("csv_text"),
        ]
    ),
    "scraped_records": StructType(
        [
            StructField("record_id", LongType()),
            StructField("scraped_at", TimestampType()),
            SNAPSHOT_DATE,
            *_string_fields("kind", "case_code"),
            *(
                StructField(kind, RECORD_FIELDS[table])
                for kind, table in TABLE_BY_KIND.items()
                if kind != "file"
            ),
            StructField("file_urls", ArrayType(StringType())),
            StructField("files", ArrayType(RECORD_FIELDS["case_files"])),
        ]
    ),
    "court_pages": StructType(
        [
            StructField("page_id", LongType()),
            *_string_fields("url", "kind", "location", "html"),
            StructField("fetched_at", TimestampType()),
        ]
    ),
    "court_documents": StructType(
        [*_string_fields("path"), StructField("content", BinaryType())]
    ),
}
