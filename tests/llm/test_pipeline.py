"""Test that each pipeline stage drops the expected rows and that clean documents pass through intact."""

import corpus_pipeline
from pickrank.llm import bpe
from pickrank.llm.tables import read_table
from pickrank.plans.lineage import materialize
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.made_up import generate_text, with_clashing_columns, write_tables

NOTICE = generate_text("notice", 8)
ITEM = generate_text("item", 20)
CLEAN_DOCS = [
    (n, generate_text(n, 80, lang), lang, f"site {n}")
    for n, lang in enumerate(["en", "pt", "de"] * 5)
]


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    docs_with_notice = [
        (doc_id, f"{text}\n{NOTICE}", *rest) for doc_id, text, *rest in CLEAN_DOCS
    ]
    unlabelled = [
        (None, generate_text("nameless"), None, None),
        (20, generate_text("long", 30_000, "pt"), None, "site 1"),
    ]
    dropped_by_stage = {
        "language_id": [
            (30, None),
            (31, ""),
            (32, "12 34"),
            (33, "совсем другой язык и алфавит"),
        ],
        "line_dedup": [(40, NOTICE, "en", "site 1")],
        "near_dedup": [
            docs_with_notice[1],
            (50, CLEAN_DOCS[2][1]),
            (51, f"{CLEAN_DOCS[3][1]} thething"),
        ],
        "decontamination": [(60, f"{generate_text('host')} {ITEM}", "en", "site 1")],
    }
    input_rows = (
        docs_with_notice
        + unlabelled
        + [row for dropped in dropped_by_stage.values() for row in dropped]
    )
    folder = write_tables(
        tmp_path, documents=input_rows, benchmark=[(1, ITEM), (2, None)]
    )
    docs_df, expected_ids = read_table(spark, folder, "documents"), [
        row[:1] for row in input_rows
    ]
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, with_clashing_columns(docs_df), folder))
        for row in dropped_by_stage.get(name, []):
            expected_ids.remove(row[:1])
        assert_same_rows(docs_df.select("doc_id"), expected_ids)

    tokenizer = bpe.Tokenizer(bpe.read_ranks())
    actual = [
        (doc_id, tokenizer.decode(token_ids).decode(), lang, source)
        for doc_id, lang, source, token_ids, _ in collect_rows(docs_df)
    ]
    identified = [
        (*row[:2], lang, row[3])
        for row, lang in zip(unlabelled, ["en", "pt"], strict=True)
    ]
    assert_same_rows(actual, docs_with_notice[:1] + CLEAN_DOCS[1:] + identified)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_tables(tmp_path))) == []
