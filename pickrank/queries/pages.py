"""Queries over the archive of fetched portfolio pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.jobs import saving
from pickrank.operators import pages, sites
from pickrank.queries.trial import create_trial_store
from pickrank.sources.inputs import read_for_parsing, read_input


def _load_scanned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.scan_pages(read_for_parsing(spark, data_dir, "portfolio_pages"))


def _load_site_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.select_site_snapshots(
        pages.add_snapshot_keys(read_input(spark, data_dir, "portfolio_pages"))
    )


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful fetch with its site, month, encoding and length in characters."""
    scanned = pages.scan_pages(read_input(spark, data_dir, "portfolio_pages"))
    return scanned.withColumn("html_chars", F.length("html").cast("long")).drop(
        "fetched_at", "html"
    )


SCAN_PAGES_SQL = """
WITH fetches AS (
    SELECT *, rtrim(url, '/') AS address, contains(address, '/historico/') AS is_history, try(decode(body)) AS text,
           regexp_extract(address, '(?s)^(.*)/historico/([0-9]{1,2})/([0-9]{4})$', ['site', 'month', 'year']) AS part
    FROM portfolio_pages WHERE http_status NOT BETWEEN 400 AND 599 AND body IS NOT NULL
)
SELECT fetch_id, if(is_history, part.site, address) AS site,
       if(is_history, part.year || '-' || lpad(part.month, 2, '0'), strftime(fetched_at, '%Y-%m')) AS ref_month,
       is_history, if(text IS NULL, 'iso-8859-1', 'utf-8') AS encoding,
       coalesce(length(text), octet_length(body)) AS html_chars
FROM fetches WHERE NOT is_history OR try_cast(part.month AS INT) BETWEEN 1 AND 12
"""


def extract_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each broker's list of tickers from every fetched page."""
    return pages.extract_portfolios(_load_scanned_pages(spark, data_dir))


def site_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly top ten and unanimous picks per source site."""
    snapshots = _load_site_snapshots(spark, data_dir)
    return sites.site_consensus(snapshots, read_input(spark, data_dir, "liquidity"))


def reconcile_store_with_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored portfolios with the latest pages to find corrections that were never loaded."""
    snapshots = _load_site_snapshots(spark, data_dir)
    return sites.reconcile_store_with_pages(
        read_input(spark, data_dir, "picks"), snapshots
    )


def resolve_site_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where sites disagree, store and return one portfolio per broker and month instead of the union of all versions."""
    fetches = read_input(spark, data_dir, "portfolio_pages")
    return saving.resolve_site_conflicts(create_trial_store(spark, data_dir), fetches)


def page_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picks that a site added or removed between consecutive fetches of the same month."""
    return sites.detect_page_revisions(_load_scanned_pages(spark, data_dir))


def extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped or misparsed content per site to help detect layout drift."""
    return sites.audit_extraction(_load_scanned_pages(spark, data_dir))
