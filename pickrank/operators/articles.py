"""Extract the main text and ticker mentions from fetched market news pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.functions import markup
from pickrank.functions.months import month_of
from pickrank.operators.consensus import count_ticker_votes
from pickrank.operators.parsing import parse_html


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with its main `text` and an `outcome`, for pages that use semantic markup.

    Text comes from the first `article`, falling back to `main` and then `body`, with one line per block.
    Menus, asides, footers, adverts, reader comments, scripts and images are removed; link text is kept.
    The outcome is `failed` if the page is missing, `empty` if it has no text, and `ok` otherwise.
    """
    parsed = parse_html(pages, markup.marked_lines, "lines ARRAY<STRING>")
    text = F.nullif(F.array_join(F.array_remove("lines", ""), "\n"), F.lit(""))
    outcome = (
        F.when(F.isnull("lines"), "failed")
        .when(F.isnull("text"), "empty")
        .otherwise("ok")
    )
    return parsed.withColumn("text", text).withColumn("outcome", outcome).drop("lines")


def get_latest_articles(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches by URL, keeping the latest non-null `text` and the month of the first fetch."""
    recency = F.when(F.isnotnull("text"), F.struct("fetched_at", "article_id"))
    return (
        extract_main_text(fetches)
        .groupBy("url")
        .agg(
            F.max(recency).article_id.alias("article_id"),
            month_of(F.min("fetched_at")).alias("ref_month"),
            F.max_by("text", recency).alias("text"),
        )
        .filter(F.isnotnull("text"))
    )


def article_ticker_mentions(
    articles: DataFrame, liquidity: DataFrame, picks: DataFrame
) -> DataFrame:
    """Count monthly mentions of each known ticker in the output of `get_latest_articles`, and join its votes.

    A mention must match a whole run of ASCII letters and digits. Words are aggregated before the join
    so that common ones cannot skew it. Each article's words are deduplicated within its row, so no task
    holds state per article-word pair.
    """
    stacked_words = F.stack(
        F.lit(2), "words", F.lit(False), F.array_distinct("words"), F.lit(True)
    )
    mentions = (
        articles.select(
            "ref_month",
            F.regexp_extract_all("text", F.lit("[A-Za-z0-9]+"), 0).alias("words"),
        )
        .select("ref_month", stacked_words.alias("words", "is_distinct"))
        .select("ref_month", "is_distinct", F.explode("words").alias("ticker"))
        .groupBy("ref_month", "ticker")
        .agg(
            F.count_if("is_distinct").alias("articles"),
            F.count_if(~F.col("is_distinct")).alias("mentions"),
        )
        .join(liquidity.select("ticker"), "ticker")
    )
    return mentions.join(
        count_ticker_votes(picks), ["ref_month", "ticker"], "left"
    ).fillna({"votes": 0})
