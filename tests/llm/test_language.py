"""Test that language identification relies on the text, and on markup and URLs when the text is ambiguous."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickrank.llm import language
from pickrank.llm.queries import text_languages
from pickrank.llm.tables import read_table
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.made_up import SYLLABLES, generate_text, table, with_clashing_columns

# This word appears equally often in every language's training data.
NEUTRAL = "bjx"


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (0, f"{generate_text(0, 3000, lang)[:15_000]} {NEUTRAL}", f"{lang.upper()}-xx")
        for lang in SYLLABLES
    ]
    return language.fit_language_model(
        table(spark, "documents", [*docs, (1, "unlabelled", None), (2, None, "en")])
    )


def run_language_identification(spark, model, signals):
    signals_df = spark.createDataFrame(
        signals, "name STRING, text STRING, declared STRING, address STRING"
    )
    input_df = with_clashing_columns(
        signals_df.withColumn("given", F.struct("declared", "address"))
    )
    input_df = input_df.withColumns(
        {name: F.col(f"given.{name}") for name in ("declared", "address")}
    )
    result_df = language.identify_languages(input_df, model, carry=["name"]).filter(
        F.isnotnull("name")
    )
    return result_df.select("name", "language", "accepted")


def test_identifies_language_from_each_signal_type(spark, model):
    background_rows = [
        (None, generate_text(n, 30, "de"), "de", f"https://forum.alpha.com/{n}")
        for n in range(40)
    ]
    background_rows += [
        (None, generate_text(n, 30, "pt"), None, f"https://shop{n}.beta.com/")
        for n in range(40)
    ]
    background_rows += [
        (None, generate_text(n, 30, "en"), "en", f"https://site{n}.org/")
        for n in range(60)
    ]
    cases = {
        ("host", NEUTRAL, None, "http://user@FORUM.alpha.com:80/new"): ("de", True),
        ("domain", NEUTRAL, None, "new.beta.com"): ("pt", True),
        ("learned suffix", NEUTRAL, None, "https://new.org"): ("en", True),
        ("country suffix", NEUTRAL, None, "https://novo.com.br/a.de"): ("pt", True),
        ("markup", NEUTRAL, "de-AT", "https://one.example"): ("de", True),
        ("nothing", NEUTRAL, "klingon", None): ("en", False),
        (
            "text over all else",
            generate_text(99, 12, "pt"),
            "de",
            "https://forum.alpha.com/x",
        ): ("pt", True),
        ("no text", None, "de", "https://forum.alpha.com/y"): ("de", False),
        ("no letters", "12 + 34", None, "https://forum.alpha.com/z"): ("de", False),
        (
            "unknown script",
            "совсем другой язык и алфавит " * 3,
            None,
            "https://site1.org",
        ): ("und", False),
        ("very long", generate_text(5, 200_000, "en"), None, "long.test"): ("en", True),
    }
    duplicate_case = next(iter(cases))
    expected = [(case[0], *cases[case]) for case in [*cases, duplicate_case]]
    assert_same_rows(
        run_language_identification(
            spark, model, [*background_rows, *cases, duplicate_case]
        ),
        expected,
    )


def test_empty_model_accepts_no_predictions(spark):
    model = language.fit_language_model(table(spark, "documents", []))
    assert collect_rows(
        run_language_identification(spark, model, [("a", "some text", "en", "a.uk")])
    ) == [("a", "und", False)]


def test_extracts_text_and_declared_language_from_pages(spark):
    pages = [
        (
            1,
            "u",
            "<HTML dir=ltr LANG='pt-BR'><script>a<b</script><nav>menu</nav><p>olá<!-- x -->&amp;fim",
        ),
        (2, None, '<meta content="de" http-equiv="Content-Language">Text<style>open'),
        (3, "u", None),
    ]
    actual = collect_rows(
        language.extract_page_signals(table(spark, "pages", pages))
        .orderBy("page_id")
        .select("text", "declared")
    )
    expected = [(["olá", "fim"], "pt-BR"), (["Text"], "de"), (None, None)]
    assert [(text and text.split(), tag) for text, tag in actual] == expected


def test_accuracy_on_held_out_documents(spark, folders):
    docs_df = read_table(spark, folders["sf0.01"], "documents")
    is_held_out = F.crc32(F.col("text").cast("binary")) % 2 == 0
    model = language.fit_language_model(docs_df.filter(~is_held_out))
    result_df = language.identify_languages(
        language.extract_document_signals(docs_df.filter(is_held_out)),
        model,
        carry=["lang"],
    )
    assert (
        np.mean(collect_rows(result_df.selectExpr("accepted AND language = lang")))
        > 0.98
    )


def test_query_returns_all_documents_and_pages(spark, folders):
    docs, pages = (
        read_table_rows(folders["sf0.001"], name) for name in ("documents", "pages")
    )
    expected = [(row[0], None) for row in docs] + [(None, row[0]) for row in pages]
    assert_same_rows(
        text_languages(spark, folders["sf0.001"]).select("doc_id", "page_id"), expected
    )
