"""Table definitions and executor-side upserts for the relational serving store.

Spark's JDBC writer can only append or overwrite, so each task opens a DB-API connection and runs
``INSERT ... ON CONFLICT``, which has the same syntax in PostgreSQL and SQLite.
"""

import sqlite3
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from firmlake.sources import tables

# Spark-to-SQL type mapping, for types whose names differ.
_SQL_TYPES = {
    "string": "TEXT",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}
_SQLITE_LOCK_TIMEOUT_S = 3600


@dataclass(frozen=True)
class ServingTable:
    """A serving table's schema and constraints, used for both its DDL and validation in Spark.

    ``stamps`` lists timestamp columns that default to the load time. ``json`` columns must contain valid JSON.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    max_length: Mapping[str, int]
    stamps: tuple[str, ...]
    defaults: Mapping[str, object] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    json: tuple[str, ...] = ()
    indexes: tuple[tuple[str, ...], ...] = ()


COMPANIES = ServingTable(
    "companies",
    f"{tables.COMPANIES}, company_name_normalized string",
    key=("company_id",),
    required=("company_name",),
    max_length={
        "corporate_number": 13,
        "company_name": 500,
        "company_name_normalized": 500,
        "prefecture_code": 2,
        "postal_code": 8,
        "industry_code": 10,
        "listing_status": 20,
        "website_url": 500,
        "salesforce_account_id": 18,
        "hubspot_company_id": 50,
    },
    stamps=("created_at", "updated_at"),
    unique=("corporate_number",),
    indexes=(("prefecture_code",), ("employee_count",), ("salesforce_account_id",)),
)
ACTIVITIES = ServingTable(
    "activities",
    tables.ACTIVITIES,
    key=("activity_id",),
    required=("company_id", "activity_type", "activity_date"),
    max_length={"activity_type": 50, "source_url": 1000},
    stamps=("created_at",),
    defaults={"signal_strength": 0.0},
    json=("raw_payload",),
    indexes=(("company_id", "activity_date"), ("activity_type",)),
)
INTENT_SCORES = ServingTable(
    "intent_scores",
    """company_id string, score_date date, hiring_intent double, growth_intent double, funding_intent double,
    composite_score double, model_version string, created_at timestamp""",
    key=("company_id", "score_date"),
    required=("company_id", "score_date"),
    max_length={"model_version": 20},
    stamps=("created_at",),
)
AI_SUMMARIES = ServingTable(
    "ai_summaries",
    tables.AI_SUMMARIES,
    key=("company_id",),
    required=("summary_text",),
    max_length={"source_hash": 64, "model_version": 20},
    stamps=("generated_at",),
)
# In load order: ``companies`` comes first because the other tables have a ``company_id`` foreign key to it.
SERVING_TABLES = {
    table.name: table for table in (COMPANIES, ACTIVITIES, INTENT_SCORES, AI_SUMMARIES)
}


@dataclass(frozen=True)
class ServingStore:
    """A serving database that executors open with ``connect``, using at most ``writers`` concurrent write tasks.

    ``placeholder`` is the DB-API driver's bind parameter marker.
    """

    connect: Callable[[], Any]
    placeholder: str = "%s"
    writers: int = 32

    @classmethod
    def sqlite(cls, location: str) -> "ServingStore":
        """Create a SQLite-backed store for development. The file's directory must be mounted on every executor."""
        parsed_url = urlsplit(location)
        if parsed_url.scheme not in ("", "file"):
            raise ValueError(
                f"SQLite cannot open {location}; name a database that the executors can reach"
            )
        Path(parsed_url.path).parent.mkdir(parents=True, exist_ok=True)
        return cls(partial(_open_sqlite, parsed_url.path), placeholder="?", writers=8)

    def create_tables(self) -> None:
        """Create any missing tables, including their keys and constraints."""
        self._execute(map(_build_table_ddl, SERVING_TABLES.values()))

    def create_indexes(self) -> None:
        """Create any missing secondary indexes. Indexing after the initial load is much cheaper than during it."""
        self._execute(
            f"CREATE INDEX IF NOT EXISTS {table.name}_by_{'_'.join(columns)} ON {table.name} ({', '.join(columns)})"
            for table in SERVING_TABLES.values()
            for columns in table.indexes
        )

    def count(self, table: ServingTable) -> int:
        """Return the table's row count."""
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(f"SELECT count(*) FROM {table.name}")
            return cursor.fetchone()[0]

    def upsert(self, df: DataFrame, table: ServingTable) -> DataFrame:
        """Upsert by primary key and return the rejected rows, with the database error in ``reject_reason``.

        The write is lazy and runs when the returned DataFrame is evaluated. Task retries are idempotent.
        """
        update_cols = [
            name for name in df.columns if name not in (*table.key, "created_at")
        ]
        statement = (
            f"INSERT INTO {table.name} ({', '.join(df.columns)}) "
            f"VALUES ({', '.join([self.placeholder] * len(df.columns))}) "
            f"ON CONFLICT ({', '.join(table.key)}) "
            f"DO UPDATE SET {', '.join(f'{name} = excluded.{name}' for name in update_cols)}"
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(self.connect()) as connection:
                for batch in batches:
                    yield from _write_batch(connection, statement, batch)

        # Range-partition and sort by key for index locality: each task writes one range of the primary key index.
        sorted_df = df.repartitionByRange(
            self.writers, *table.key
        ).sortWithinPartitions(*table.key)
        return sorted_df.mapInArrow(
            write_partition, f"{df.schema.toDDL()}, reject_reason string"
        )

    def _execute(self, statements: Iterable[str]) -> None:
        with closing(self.connect()) as connection:
            for statement in statements:
                connection.cursor().execute(statement)
            connection.commit()


def _write_batch(
    connection: Any, statement: str, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Write a batch in one transaction. On an integrity or data error, bisect and retry, yielding rejected rows."""
    try:
        connection.cursor().executemany(
            statement, list(zip(*map(_to_bind_parameters, batch.columns)))
        )
        connection.commit()
    except (connection.IntegrityError, connection.DataError) as error:
        connection.rollback()
        if len(batch) == 1:
            yield batch.append_column("reject_reason", pa.array([f"refused: {error}"]))
        else:
            yield from _write_batch(connection, statement, batch[: len(batch) // 2])
            yield from _write_batch(connection, statement, batch[len(batch) // 2 :])


def _to_bind_parameters(column: pa.Array) -> list:
    """Convert an Arrow column to bind parameters, with dates and UTC timestamps as ISO strings for portability."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us", "UTC"))
    return (
        column.cast(pa.string()) if pa.types.is_temporal(column.type) else column
    ).to_pylist()


def _build_table_ddl(table: ServingTable) -> str:
    clauses = [
        _build_column_ddl(table, column) for column in StructType.fromDDL(table.schema)
    ]
    clauses += [
        f"PRIMARY KEY ({', '.join(table.key)})",
        *(f"UNIQUE ({name})" for name in table.unique),
    ]
    if table is not COMPANIES:
        clauses.append(
            f"FOREIGN KEY (company_id) REFERENCES {COMPANIES.name} (company_id)"
        )
    return f"CREATE TABLE IF NOT EXISTS {table.name} ({', '.join(clauses)})"


def _build_column_ddl(table: ServingTable, column: StructField) -> str:
    name = column.name
    dtype = column.dataType.simpleString()
    parts = [
        name,
        (
            f"VARCHAR({table.max_length[name]})"
            if name in table.max_length
            else _SQL_TYPES.get(dtype, dtype)
        ),
    ]
    if name in (*table.key, *table.required, *table.stamps):
        parts.append("NOT NULL")
    if name in (*table.defaults, *table.stamps):
        parts.append(f"DEFAULT {table.defaults.get(name, 'CURRENT_TIMESTAMP')}")
    return " ".join(parts)


def _open_sqlite(path: str) -> sqlite3.Connection:
    connection = sqlite3.connect(
        path, timeout=_SQLITE_LOCK_TIMEOUT_S, isolation_level="IMMEDIATE"
    )
    connection.executescript(f"PRAGMA foreign_keys = ON; PRAGMA mmap_size = {2**30}")
    return connection
