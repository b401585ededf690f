"""JDBC reads and writes for the six case tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from docketry.schemas import SCRAPE_SCHEMAS, Tables
from docketry.workspace import (
    new_scratch_dir,
    run_concurrently_by_key,
    is_local_session,
)

DB_TABLE_NAMES = {
    "case_overviews": "case-overviews",
    "case_parties": "case-parties",
    "lawyers": "lawyers",
    "judgments": "judgments",
    "case_events": "events",
    "case_files": "files",
}

URL_SETTING = "spark.docketry.jdbc.url"
LOGIN_SETTINGS = {
    "user": "spark.docketry.jdbc.user",
    "password": "spark.docketry.jdbc.password",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Derby database that stores one scrape.

    ``properties`` holds the JDBC connection properties, such as ``user`` and ``password``.
    ``max_connections`` limits the number of concurrent tasks that load or scan each table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    min_rows_per_scan: int = 25_000
    load_attempts: int = 3

    @classmethod
    def of_year(cls, spark: SparkSession, url: str, case_year: int) -> Database:
        """Return a year's database from a ``{year}`` URL template and Spark config credentials."""
        if "{year}" not in url:
            raise ValueError(
                "the JDBC URL needs {year} in it, since each year has its own tables"
            )
        credentials = {
            key: spark.conf.get(setting, None)
            for key, setting in LOGIN_SETTINGS.items()
        }
        properties = {
            key: value for key, value in credentials.items() if value is not None
        }
        return cls(spark, url.replace("{year}", str(case_year)), properties)

    def replace_tables(self, tables: Tables) -> None:
        """Drop and recreate the tables with their primary keys, then load them concurrently.

        Each task commits once. If its executor is lost just after the commit, the retried task
        fails with a primary key violation instead of inserting duplicates, and the table is
        recreated and reloaded.
        """
        pending = list(tables)
        for attempts_left in reversed(range(self.load_attempts)):
            for name in pending:
                self._recreate(name)
            load_table = partial(self._load, tables, attempts_left=attempts_left)
            succeeded = run_concurrently_by_key(self.spark, pending, load_table)
            pending = [name for name in pending if not succeeded[name]]

    def read_table(self, name: str) -> DataFrame:
        """Read a full table in parallel, partitioned into evenly sized primary key ranges."""
        key = f'"{_get_primary_key(name)}"'
        bounds = [_to_sql_literal(bound) for bound in self._range_bounds(name)]
        predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        if bounds:
            predicates += [f"{key} < {bounds[0]}", f"{key} >= {bounds[-1]}"]
        df = self._scan(_quote_table_name(name), predicates or None)
        return df.to(SCRAPE_SCHEMAS[name])

    def _load(self, tables: Tables, name: str, attempts_left: int) -> bool:
        df = tables[name].select(SCRAPE_SCHEMAS[name].names)
        writer = df.write.options(batchsize=10_000, numPartitions=self.max_connections)
        try:
            writer.jdbc(
                self.url, _quote_table_name(name), "append", dict(self.properties)
            )
        except Py4JJavaError as error:
            if not attempts_left or "SPARK_JOB_CANCELLED" in str(error):
                raise
            _log.warning(
                "loading %s failed; starting it again", _quote_table_name(name)
            )
            return False
        return True

    def _range_bounds(self, name: str) -> list[int | str]:
        """Return every n-th primary key as a partition bound, fewer than ``max_connections``."""
        key = f'"{_get_primary_key(name)}"'
        table = _quote_table_name(name)
        (n_rows,) = self._first_column(f"SELECT COUNT(*) FROM {table}")
        stride = max(self.min_rows_per_scan, n_rows // self.max_connections + 1)
        if n_rows <= stride:
            return []
        return self._first_column(
            f"SELECT k FROM (SELECT k, ROW_NUMBER() OVER () AS n"
            f" FROM (SELECT {key} AS k FROM {table} ORDER BY k) ordered) counted"
            f" WHERE MOD(n, {stride}) = 0 ORDER BY k"
        )

    def _scan(self, table: str, predicates: list[str] | None) -> DataFrame:
        # Disable predicate pushdown on Derby, which stores long text as CLOB and cannot compare it.
        options = {
            "fetchsize": "10000",
            "pushDownPredicate": str(not self._is_derby).lower(),
        }
        properties = {**options, **self.properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _recreate(self, name: str) -> None:
        sql_types = {"long": "BIGINT", "boolean": "BOOLEAN", "string": "TEXT"}
        key_types = dict(sql_types)
        if self._is_derby:
            sql_types["string"], key_types["string"] = "CLOB", "VARCHAR(32672)"
        key_field, *other_fields = SCRAPE_SCHEMAS[name]
        column_defs = [
            f'"{key_field.name}" {key_types[key_field.dataType.typeName()]} NOT NULL PRIMARY KEY',
            *(
                f'"{column.name}" {sql_types[column.dataType.typeName()]}'
                for column in other_fields
            ),
        ]
        with self._connect() as connection:
            statement = connection.createStatement()
            matching_tables = connection.getMetaData().getTables(
                None, connection.getSchema(), DB_TABLE_NAMES[name], None
            )
            exists = matching_tables.next()
            matching_tables.close()
            if exists:
                statement.execute(f"DROP TABLE {_quote_table_name(name)}")
            statement.execute(
                f"CREATE TABLE {_quote_table_name(name)} ({', '.join(column_defs)})"
            )

    def _first_column(self, query: str) -> list:
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return [result_set.getObject(1) for _ in iter(result_set.next, False)]

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")


def build_embedded_url(spark: SparkSession) -> str:
    """Build a ``{year}`` URL template for new embedded Derby databases in a local session."""
    scratch_uri = urlparse(new_scratch_dir(spark, "databases"))
    if not is_local_session(spark) or scratch_uri.scheme not in ("", "file"):
        raise ValueError(
            f"an embedded database needs one machine's disk; set {URL_SETTING}"
        )
    return f"jdbc:derby:{scratch_uri.path}/cases_{{year}};create=true"


def _quote_table_name(name: str) -> str:
    return f'"{DB_TABLE_NAMES[name]}"'


def _get_primary_key(name: str) -> str:
    return SCRAPE_SCHEMAS[name].names[0]


def _to_sql_literal(value: int | str) -> str:
    return (
        "'{}'".format(value.replace("'", "''"))
        if isinstance(value, str)
        else str(value)
    )
