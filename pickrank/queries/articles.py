"""Queries that extract text, ticker mentions and portfolios from market news."""

from pyspark.sql import DataFrame, SparkSession

from pickrank.operators import articles, prose, story
from pickrank.sources.inputs import read_for_parsing, read_inputs


def ingest_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each fetched news page, excluding menus, adverts, images and reader comments."""
    return articles.extract_main_text(
        read_for_parsing(spark, data_dir, "article_pages").drop("fetched_at")
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each general web page, using the same rules as for news pages."""
    return articles.extract_main_text(read_for_parsing(spark, data_dir, "pages"))


def main_text_any_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all news and general web pages without relying on HTML tags or classes."""
    news_pages = read_for_parsing(spark, data_dir, "article_pages")
    web_pages = read_for_parsing(spark, data_dir, "pages")
    pages = news_pages.selectExpr(
        "'article_pages' AS source", "article_id AS page_id", "url", "html"
    ).union(web_pages.selectExpr("'pages' AS source", "page_id", "url", "html"))
    return story.find_main_text(pages, ["source", "page_id"])


def article_ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count article mentions per month and ticker, alongside broker votes."""
    latest_articles = articles.get_latest_articles(
        read_for_parsing(spark, data_dir, "article_pages")
    )
    return articles.article_ticker_mentions(
        latest_articles, *read_inputs(spark, data_dir, "liquidity", "picks")
    )


def article_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the portfolios reported in news text, with the month and tickers for each article and broker."""
    return prose.extract_article_portfolios(
        articles.get_latest_articles(read_for_parsing(spark, data_dir, "article_pages"))
    )
