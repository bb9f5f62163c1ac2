"""Register a store's picks and liquidity tables as views in the Spark catalog.

Each view reads the table's Parquet directories and is redefined whenever they change.
The catalog is shared by all sessions of an application, and across applications when a metastore is used.
"""

import hashlib
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pickrank.functions.months import MONTH_PATTERN
from pickrank.sources.files import Folder
from pickrank.sources.tables import LIQUIDITY, PICKS, UNDATED, Table

if TYPE_CHECKING:
    from pickrank.sources.store import Store, Version

# Number of consecutive rows in a file that share a `run` value. SQL uses it as a salt to distribute duplicate rows.
RUN_LENGTH = 50_000

FILE_VIEWS = {PICKS: "picks_by_run", LIQUIDITY: "liquidity_by_run"}


def list_attached_databases(store: "Store") -> list[str]:
    """Return the databases attached to this store, excluding any since reattached to another store."""
    databases = _database_markers_folder(store).names()
    return [
        name
        for name in databases
        if _get_view_comment(store.spark, name, FILE_VIEWS[PICKS]).endswith(
            f" {_absolute_store_path(store)}"
        )
    ]


def attach_store(store: "Store", database: str) -> None:
    """Define the store's views in `database`, and add a marker file so that later writers refresh them."""
    if database not in _database_markers_folder(store).names():
        _database_markers_folder(store).add_text(database, "")
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    point_catalog_at_version(database, store.latest())
    for table, file_view in FILE_VIEWS.items():
        define_view(
            store.spark,
            database,
            table.name,
            f"SELECT * EXCEPT (run) FROM {quote_identifier(database)}.{file_view}",
        )


def point_catalog_at_version(database: str, version: "Version") -> None:
    """Redefine the file views in `database` to read the given store version."""
    for table, file_view in FILE_VIEWS.items():
        query = " UNION ALL ".join(_build_select_statements(version, table))
        define_view(
            version.store.spark,
            database,
            file_view,
            query,
            owner=_absolute_store_path(version.store),
        )


def define_view(
    spark: SparkSession, database: str, name: str, query: str, owner: str = "pickrank"
) -> None:
    """Create or replace a view, unless the query hash and owner in its comment already match."""
    comment = f"Definition {hashlib.sha256(query.encode()).hexdigest()[:16]} of {owner}"
    if _get_view_comment(spark, database, name) != comment:
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{name} COMMENT {_quote_literal(comment)} AS {query}"
        )


def quote_identifier(name: str) -> str:
    """Quote a name or path as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _build_select_statements(version: "Version", table: Table) -> list[str]:
    """Build the SELECT statements whose union matches `Version.read`, with an extra `run` column."""
    fields = StructType.fromDDL(table.schema)
    table_root = f"{_absolute_store_path(version.store)}/{table.name}"
    statements = []

    def add_select(path: str, suffix: str = "", **column_exprs: str) -> None:
        columns = [
            f"CAST({column_exprs.get(f.name, f.name)} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in fields
        ]
        run_expr = f"xxhash64(_metadata.file_path, _metadata.row_index DIV {RUN_LENGTH}) AS run"
        statements.append(
            f"SELECT {', '.join(columns)}, {run_expr} FROM parquet.{quote_identifier(path)} {suffix}"
        )

    folders = [
        folder.removeprefix(f"{version.store.path}/{table.name}/")
        for folder in version.folders(table.name)
    ]
    if dated_folders := ",".join(folder for folder in folders if UNDATED not in folder):
        add_select(
            f"{table_root}/{{{dated_folders}}}",
            f"WITH (basePath = {_quote_literal(table_root)})",
            ref_month="left(part, 7)",
        )
    if undated_folders := ",".join(folder for folder in folders if UNDATED in folder):
        add_select(f"{table_root}/{{{undated_folders}}}")
    if adopted := version.adopted(table):
        month_expr = (
            f"IF(ref_month RLIKE r'\\A{MONTH_PATTERN}\\z', ref_month, NULL)"
            if table.by_month
            else "NULL"
        )
        replaced_months = ", ".join(map(_quote_literal, adopted["replaced"]))
        add_select(
            adopted["path"],
            (
                f"WHERE coalesce({month_expr}, '{UNDATED}') NOT IN ({replaced_months})"
                if replaced_months
                else ""
            ),
        )
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    ]
    return statements or [f"SELECT {', '.join(null_columns)}, 0L AS run WHERE false"]


def _get_view_comment(spark: SparkSession, database: str, name: str) -> str:
    view = f"{quote_identifier(database)}.{name}"
    return (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).description
        or ""
    )


def _database_markers_folder(store: "Store") -> Folder:
    return Folder(store.spark, f"{store.path}/_databases")


def _absolute_store_path(store: "Store") -> str:
    return Folder(store.spark, store.path).absolute_path()


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
