"""A store whose tables and standard views analysts can query in SQL."""

from concurrent.futures import ThreadPoolExecutor

from pickrank.operators.views import VIEWS
from pickrank.plans.joins import get_shuffle_partitions
from pickrank.plans.spreading import estimate_partition_count
from pickrank.sources import catalog
from pickrank.sources.store import Store
from pickrank.sources.tables import LIQUIDITY, PICKS


class Warehouse(Store):
    """A store that can register picks, liquidity and four derived views under fixed names in the Spark catalog."""

    def open(self, database: str = "default") -> None:
        """Create `picks` and `liquidity` if they are missing, and register all six views in `database`.

        This is idempotent but only needed once: the views are visible to every session sharing the
        catalog and reflect later writes by any job. If a job stops between committing and refreshing
        the catalog, the next update or `open` resyncs it. View parallelism is based on the current
        size of `picks`, so call this again after substantial growth to keep tasks small.
        """
        with self.update() as update:
            update.create(PICKS)
            update.create(LIQUIDITY)
        catalog.attach_store(self, database)
        picks = self.read(PICKS)
        template_params = {
            "database": catalog.quote_identifier(database),
            "tasks": max(
                estimate_partition_count(picks), get_shuffle_partitions(picks)
            ),
        }

        def register_view(name: str, query_template: str) -> None:
            catalog.define_view(
                self.spark, database, name, query_template.format_map(template_params)
            )

        # Analyzing a view blocks on reading Parquet footers, so register the four views concurrently.
        with ThreadPoolExecutor() as pool:
            list(pool.map(register_view, VIEWS, VIEWS.values()))
