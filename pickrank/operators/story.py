"""Extract the main story text from pages without semantic markup.

Extraction uses three signals. Within a page, the story is the container (`box`) with the most non-link
prose, with a bonus for containing the headline. Across a site, lines shared by most pages are treated
as template boilerplate. Tags and classes that mark boilerplate are used when present, but are optional.

Reader comments are detected structurally: they follow the story, and each has its own wrapper
element.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions import markup
from pickrank.functions.urls import host_of
from pickrank.operators.parsing import parse_html
from pickrank.plans.joins import lookup_join
from pickrank.plans.lineage import materialize

_LINES_SCHEMA = "lines ARRAY<STRUCT<text: STRING, link_chars: INT, tag: STRING, box: INT, parent_box: INT, depth: INT>>"
_WRAPPED_LINES_SCHEMA = "lines ARRAY<STRUCT<text: STRING, is_prose: BOOLEAN, wraps: INT, is_like_lead: BOOLEAN, thread: INT, item: INT>>"

# Minimum count and share of a site's URLs that must contain a line for it to be template text.
MIN_TEMPLATE_URLS = 3
MIN_TEMPLATE_SHARE = 0.5

# Scores are measured in characters of prose. Sentence fragments and template text are down-weighted.
FRAGMENT_WEIGHT = 0.3
TEMPLATE_WEIGHT = 0.1
HEADLINE_BONUS = 300
MIN_STORY_SCORE = 40

# Minimum score and share of the top score for a neighbouring container to count as a story section.
MIN_SECTION_SCORE = 200
MIN_SECTION_SHARE = 0.2

# A non-prose line is treated as navigation if its link density exceeds this threshold.
MAX_LINK_SHARE = 0.5

# Minimum score for two or more prose lines to count as a story. Separately wrapped lines after it are replies.
MIN_SCORE_BEFORE_REPLIES = 100

# Minimum number of trailing single-paragraph containers needed to classify them as comments.
MIN_LOOSE_COMMENTS = 3


def find_main_text(pages: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return `key_cols`, `url` and the story `text` (null if none is found) for each page with `url` and `html`."""
    parsed = materialize(
        parse_html(
            pages.select(*key_cols, "url", "html"), markup.placed_lines, _LINES_SCHEMA
        )
    )
    lines = parsed.select(*key_cols, "url", F.posexplode("lines")).select(
        *key_cols, "url", "pos", "col.*"
    )
    lines = _with_template_flag(lines.filter(F.col("tag") != "title"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("pos", "text")))
    story_lines = _select_story_lines(
        _drop_replies(_score_lines(lines, key_cols), key_cols), key_cols
    )
    stories = story_lines.groupBy(*key_cols).agg(
        F.array_join(sorted_lines.text, "\n").alias("text")
    )
    return parsed.select(*key_cols, "url").join(stories, list(key_cols), "left")


def split_comments(pages: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Split the lines of `extract_main_text` into `story` and `comments`, with `key_cols` and a total `line_count`.

    A container after the story's lead is a comment thread if its items are individually wrapped, unless
    they look like multi-paragraph sections or the lead is one such item itself. A single item, or a run
    of items without their own container, must also follow all prose in the lead's container.
    Both arrays preserve document order and are empty when `html` is null.
    """
    parsed = parse_html(
        pages.select(*key_cols, "html"), markup.wrapped_lines, _WRAPPED_LINES_SCHEMA
    ).repartition(*key_cols)
    lines = parsed.select(*key_cols, F.posexplode_outer("lines")).select(
        *key_cols, "pos", "col.*"
    )
    page_window = Window.partitionBy(*key_cols)
    thread_window = Window.partitionBy(*key_cols, "thread")
    lines = lines.withColumns(
        {
            "items": F.size(
                F.collect_set(F.nullif("item", F.lit(0))).over(thread_window)
            ),
            "paragraphs": F.count_if("is_prose").over(thread_window),
            "has_own_prose": F.expr("bool_or(is_prose AND wraps = 1)").over(
                thread_window
            ),
            "is_last": F.col("pos")
            > F.expr("max(IF(wraps = 0 AND is_prose, pos, -1))").over(page_window),
            "lead_paragraphs": F.expr("count_if(wraps = 0 AND is_prose)").over(
                page_window
            ),
        }
    )
    is_thread_comment = F.expr(
        "items > 0 AND NOT has_own_prose AND (items > 1 OR is_last) AND (paragraphs < 2 * items OR lead_paragraphs > 1)"
        " AND NOT (is_like_lead AND (lead_paragraphs = 1 OR paragraphs >= 2 * items))"
    )
    is_standalone = F.expr(
        "wraps = 1 AND items = 0 AND paragraphs = 1 AND is_last AND lead_paragraphs > 1"
    )
    is_standalone_comment = is_standalone & (
        F.count_if(is_standalone & F.col("is_prose")).over(page_window)
        >= MIN_LOOSE_COMMENTS
    )

    def collect_lines(condition: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.expr(condition), F.struct("pos", "text")))
        ).text

    return (
        lines.withColumn("is_comment", is_thread_comment | is_standalone_comment)
        .groupBy(*key_cols)
        .agg(
            collect_lines("pos >= 0 AND NOT is_comment").alias("story"),
            collect_lines("is_comment").alias("comments"),
            F.count("pos").alias("line_count"),
        )
    )


def _with_template_flag(lines: DataFrame) -> DataFrame:
    lines = lines.withColumns(
        {
            "host": host_of(F.col("url")),
            "address": F.xxhash64(F.regexp_replace("url", "[?#].*", "")),
            "wording": F.xxhash64("text"),
        }
    ).drop("url")
    host_url_counts = lines.groupBy("host").agg(
        F.count_distinct("address").alias("addresses")
    )
    repeated_lines = (
        lines.groupBy("host", "wording")
        .agg(F.count_distinct("address").alias("showing"))
        .filter(F.col("showing") >= MIN_TEMPLATE_URLS)
    )
    template_lines = lookup_join(repeated_lines, host_url_counts, ["host"]).filter(
        F.col("showing") >= MIN_TEMPLATE_SHARE * F.col("addresses")
    )
    flagged_lines = lookup_join(
        lines, template_lines.drop("addresses"), ["host", "wording"]
    )
    return flagged_lines.withColumn("is_template", F.isnotnull("showing"))


def _score_lines(lines: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop navigation lines and add a `score` aggregated over lines with the same container and depth.

    Every window from here on is partitioned within a page, so they all share one shuffle.
    """
    box_window = Window.partitionBy(*key_cols, "box")
    depth_window = Window.partitionBy(*key_cols, "box", "depth")
    length = F.length("text")
    is_prose = F.col("is_prose")
    is_template = F.col("is_template")
    weighted_chars = (length - F.col("link_chars")) * F.when(is_prose, 1.0).otherwise(
        FRAGMENT_WEIGHT
    )
    content_chars = F.col("own_chars")
    template_chars = F.col("template_chars")
    bonus = F.col("bonus")
    return (
        lines.withColumn("is_prose", F.col("text").rlike(markup.SENTENCE_END))
        .withColumn("is_headline", (F.col("tag") == "h1") & ~is_template)
        .filter(is_prose | (F.col("link_chars") <= MAX_LINK_SHARE * length))
        .repartition(*key_cols)
        .withColumns(
            {
                "own_chars": F.sum(
                    F.when(is_template, 0).otherwise(weighted_chars)
                ).over(depth_window),
                "template_chars": F.sum(
                    F.when(is_template, weighted_chars).otherwise(0)
                ).over(depth_window),
                "bonus": F.when(
                    F.bool_or("is_headline").over(box_window), HEADLINE_BONUS
                ).otherwise(0),
            }
        )
        .withColumns(
            {
                "score": content_chars + TEMPLATE_WEIGHT * template_chars + bonus,
                "is_enough": content_chars + template_chars + bonus >= MIN_STORY_SCORE,
                "is_reprint": template_chars > content_chars,
            }
        )
    )


def _drop_replies(scored_lines: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop groups of separately wrapped lines that begin after the story starts, even if they outscore it."""
    page_window = Window.partitionBy(*key_cols)
    depth_window = Window.partitionBy(*key_cols, "box", "depth")
    lines = scored_lines.withColumns(
        {
            "start": F.min("pos").over(depth_window),
            "is_story": (F.count_if("is_prose").over(depth_window) > 1)
            & (F.col("own_chars") >= MIN_SCORE_BEFORE_REPLIES),
            "headline": F.expr("min(IF(is_headline, pos, NULL))").over(page_window),
        }
    )
    story_start = F.expr(
        "min(IF(is_story AND pos >= coalesce(headline, 0), start, NULL))"
    ).over(page_window)
    return lines.withColumn("story_start", story_start).filter(
        "(depth > 0 AND start > story_start) IS NOT TRUE"
    )


def _select_story_lines(scored_lines: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Select each page's top-scoring lines and the surrounding lines that belong to the same story."""
    page_window = Window.partitionBy(*key_cols)
    box_window = Window.partitionBy(*key_cols, "box")
    lines = scored_lines.withColumns(
        {
            "best": F.max(
                F.struct(
                    "score", "box", "depth", "parent_box", "is_enough", "is_reprint"
                )
            ).over(page_window),
            "opens_box": F.col("pos") == F.min("pos").over(box_window),
            "box_has_prose": F.bool_or("is_prose").over(box_window),
        }
    )
    # Lines nested deeper than the body text are excluded as insets, except for an unmarked headline at the top.
    is_body = F.expr("depth <= best.depth OR opens_box AND NOT is_prose AND bonus = 0")
    is_neighbour = F.expr(
        "parent_box IN (best.box, best.parent_box) AND box != best.parent_box AND depth = 0"
    )
    meets_section_threshold = F.col("score") >= F.greatest(
        F.lit(MIN_SECTION_SCORE), MIN_SECTION_SHARE * F.col("best.score")
    )
    # When paragraphs are individually wrapped, one containing a line break is parsed as a separate container.
    is_split_paragraph = F.expr(
        "parent_box = best.box AND best.depth > 0 AND box_has_prose"
    )
    is_story_line = F.when(F.expr("box = best.box"), is_body).otherwise(
        is_neighbour & meets_section_threshold | is_split_paragraph
    )
    return lines.filter(is_story_line | F.col("is_headline")).filter(
        "best.is_enough AND (best.is_reprint OR NOT is_template)"
    )
