"""Shared query helpers: default months and temporary stores for trial runs of jobs."""

from pyspark.sql import SparkSession

from pickrank.plans.lineage import create_scratch_folder
from pickrank.sources.inputs import table_path
from pickrank.sources.tables import Table
from pickrank.sources.warehouse import Warehouse

# Queries never read the system clock. They take months as parameters, with these defaults.
CURRENT_MONTH = "2026-08"
LAST_TRAINING_MONTH = "2026-06"


def create_trial_store(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Create a store in the shared scratch directory, seeding `tables` from `data_dir` without copying data."""
    store = Warehouse(spark, f"{create_scratch_folder(spark).path}/store")
    with store.update() as update:
        for table in tables:
            update.adopt(table, table_path(data_dir, table.name))
    return store


def register_trial_store(warehouse: Warehouse) -> str:
    """Register a trial store's tables and views in the catalog and return the database name.

    A persistent metastore outlives the trial and may hold a real warehouse, so a separate database is used there.
    """
    is_in_memory_catalog = (
        warehouse.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    database = "default" if is_in_memory_catalog else "pickrank_trial"
    warehouse.open(database)
    return database
