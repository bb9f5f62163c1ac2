"""Tests for extracting main text, ticker mentions and portfolios from news pages. All sample text is synthetic."""

import re
from collections import Counter

import pytest

from pickrank.operators.prose import extract_article_portfolios
from pickrank.operators.story import find_main_text, split_comments
from pickrank.queries import articles
from tests.brute_force import main_text
from tests.helpers import assert_same_rows, make_input_df, collect_rows, read_table_rows

STORY = [
    "A bolsa fechou em alta nesta terça-feira, puxada pelos bancos e pelas mineradoras.",
    "Os analistas esperam que o movimento continue até a próxima reunião sobre os juros.",
    "O volume negociado ficou acima da média do ano, segundo os dados da própria bolsa.",
]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, folders):
    return folders[request.param]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (articles.ingest_article_text, "article_pages"),
        (articles.extract_main_text, "pages"),
    ],
)
def test_main_text_matches_reference(spark, folder, query, table):
    expected = [
        (
            page_id,
            url,
            main_text(html),
            "failed" if html is None else "ok" if main_text(html) else "empty",
        )
        for page_id, url, *_, html in read_table_rows(folder, table)
    ]
    assert_same_rows(query(spark, folder), expected)


def test_ticker_mentions_match_reference(spark, folder):
    month_by_url = {}
    text_by_url = {}
    known_tickers = dict(read_table_rows(folder, "liquidity"))
    for _, url, fetched_at, html in sorted(
        read_table_rows(folder, "article_pages"), key=lambda row: (row[2], row[0])
    ):
        month_by_url.setdefault(url, f"{fetched_at:%Y-%m}")
        text_by_url[url] = main_text(html) or text_by_url.get(url, "")
    tokens = [
        (month_by_url[url], word, url)
        for url in text_by_url
        for word in re.findall("[A-Za-z0-9]+", text_by_url[url])
    ]
    mention_counts, article_counts = (
        Counter(row[:2] for row in rows if row[1] in known_tickers)
        for rows in (tokens, set(tokens))
    )
    picks = set(read_table_rows(folder, "picks"))
    vote_counts = Counter(
        (month, ticker) for broker, ticker, month in picks if broker is not None
    )
    expected = [
        (*key, article_counts[key], mention_counts[key], vote_counts[key])
        for key in mention_counts
    ]
    assert_same_rows(articles.article_ticker_mentions(spark, folder), expected)


def test_main_text_any_layout_returns_one_row_per_page(spark, folder):
    pages = [
        (table, *row[:2])
        for table in ("article_pages", "pages")
        for row in read_table_rows(folder, table)
    ]
    assert_same_rows(articles.main_text_any_layout(spark, folder).drop("text"), pages)


def extract_stories(spark, pages):
    return {
        page_id: text
        for page_id, _, text in collect_rows(
            find_main_text(make_input_df(spark, "pages", pages), ["page_id"])
        )
    }


@pytest.mark.parametrize("table", ["article_pages", "pages"])
def test_extracts_main_text_after_stripping_semantic_markup(spark, folders, table):
    def strip_semantic_markup(html):
        generic_html = re.sub(
            r"(?i)<(/?)(article|main|nav|aside|footer|section)\b", r"<\1div", html or ""
        )
        return re.sub(r' (class|id)="[^"]*"', "", generic_html)

    pages = read_table_rows(folders["sf0.01"], table)
    actual = extract_stories(
        spark,
        [
            (page_id, url, strip_semantic_markup(html))
            for page_id, url, *_, html in pages
        ],
    )
    assert sum(
        actual[page_id] == main_text(html) for page_id, *_, html in pages
    ) >= 0.98 * len(pages)


def test_extracts_main_text_from_non_semantic_layouts(spark):
    menu = "".join(f"<a href='/{n}'>Seção número {n}</a> " for n in range(30))
    paragraphs = "".join(f"<p>{line}</p>" for line in STORY)
    comments = "<div><div><p>Discordo de tudo o que está escrito aqui.</p></div><div><p>Ótimo.</p></div></div>"
    layouts = [
        f"<div>{menu}</div><div>{paragraphs}</div>{comments}",
        f"<div>{menu}</div><div>{paragraphs.replace('p>', 'div>')}</div>{comments}<div>Todos os direitos</div>",
        f"<table><tr><td>{menu}</td><td>{'<br>'.join(STORY)}</td><td>Assine já o jornal.</td></tr></table>",
        f"<div>Assine já o jornal.</div><div>{'<br>'.join(STORY)}</div><div>Todos os direitos</div>",
        f"<div><p>{STORY[0]}<div><p>Assine já o jornal.</div><p>{STORY[1]}<p>{menu}<p>{STORY[2]}",
        "<div>"
        + "".join(f"<div><div><p>{line}</p></div></div>" for line in STORY)
        + f"</div><p>{menu}",
    ]
    actual = extract_stories(
        spark,
        [
            (n, f"https://{n}.example/a", html)
            for n, html in enumerate([*layouts, menu])
        ],
    )
    assert actual == {
        **dict.fromkeys(range(len(layouts)), "\n".join(STORY)),
        len(layouts): None,
    }


def make_pages_with_comments():
    """Yield `(html, story, comments)` for several layouts and comment counts. Comments have no semantic markup."""
    long_story = STORY + [f"Além disso: {line}" for line in STORY]
    first_half, second_half = (
        "".join(f"<p>{line}</p>" for line in half)
        for half in (long_story[:3], long_story[3:])
    )
    for count in (0, 1, 3, 8, 50):
        comments = [
            f"Sou o leitor {n} e discordo de tudo o que esta matéria afirma sobre a bolsa."
            for n in range(count)
        ]
        comments_html = "".join(f"<div><p>{line}</p></div>" for line in comments)
        yield f"<div>{first_half}</div><div>{comments_html}</div>", STORY, comments
        yield f"<article>{first_half}<div>{comments_html}</div></article>", STORY, comments
        yield f"<div><div>{first_half}</div><div>{second_half}</div><div>{comments_html}</div></div>", long_story, comments
        nested_html = (
            f"<div>{first_half}</div><div>{second_half}<div>{comments_html}</div></div>"
        )
        yield f"<main><h1>Bolsa</h1>{nested_html}</main>", [
            "Bolsa",
            *long_story,
        ], comments
        if count != 1:
            yield f"<div><h1>Bolsa</h1>{first_half}{comments_html}</div>", [
                "Bolsa",
                *STORY,
            ], comments


def test_main_text_excludes_unlabeled_comments(spark):
    cases = list(make_pages_with_comments())
    actual = extract_stories(
        spark,
        [(n, f"https://{n}.example/a", html) for n, (html, _, _) in enumerate(cases)],
    )
    assert actual == {n: "\n".join(story) for n, (_, story, _) in enumerate(cases)}


def test_splits_unlabeled_comments_from_main_text(spark):
    wrapped_html = "".join(f"<div><p>{line}</p></div>" for line in STORY)
    cases = [
        *make_pages_with_comments(),
        (
            f"<div class=a>{wrapped_html}</div><div class=a>{wrapped_html}</div><div>{wrapped_html}</div>",
            STORY * 2,
            STORY,
        ),
        (f"<p>{STORY[0]}<div><div><p>{STORY[1]}</div></div><p>{STORY[2]}", STORY, []),
        ("<div>" * 5000 + "a", ["a"], []),
        ("", [], []),
        (None, [], []),
    ]
    result_df = split_comments(
        make_input_df(
            spark, "pages", [(n, None, case[0]) for n, case in enumerate(cases)]
        ),
        ["page_id"],
    )
    assert_same_rows(
        result_df,
        [
            (n, story, comments, len(story + comments))
            for n, (_, story, comments) in enumerate(cases)
        ],
    )


def test_removes_site_boilerplate_unless_it_is_the_only_text(spark):
    disclaimer = (
        "Este conteúdo não é uma recomendação de investimento e pode mudar sem aviso. "
        * 5
    )
    template = f"<div><p>{disclaimer}</p></div><div><p>%s</p><p>Receba nosso boletim todos os dias.</p></div>"
    pages = [
        (n, f"https://a.example/{n}", template % line) for n, line in enumerate(STORY)
    ]
    pages += [
        (n, f"https://b.example/{n}", f"<div><p>{STORY[0]}</p></div>")
        for n in (3, 4, 5)
    ]
    assert extract_stories(spark, pages) == dict(enumerate(STORY + STORY[:1] * 3))


def test_preserves_full_text_of_article_republished_with_update(spark):
    versions = [[*STORY, f"Atualizado às {hour} horas."] for hour in range(3)]
    pages = [
        (n, f"https://a.example/{n}", "<div><p>" + "</p><p>".join(lines))
        for n, lines in enumerate(versions)
    ]
    assert extract_stories(spark, pages) == {
        n: "\n".join(lines) for n, lines in enumerate(versions)
    }


PROSE_CASES = {
    'Alfa & Beta Capital indica AAAA3, "BBBBB11" e (B3SA3). Hoje CCCC3 subiu.': {
        "Alfa & Beta Capital": "AAAA3 BBBBB11 B3SA3"
    },
    "Alfa deixou de lado AAAA3 e BBBB3.\nBeta não recomenda CCCC3.\nGama recomenda vender DDDD3.": {},
    "A Alfa incluiu AAAA3 no lugar de BBBB3, mas retirou CCCC3 e manteve DDDD3F.": {
        "Alfa": "AAAA3 DDDD3"
    },
    "A gestora Alfa S.A. revisou as apostas. As ações escolhidas são AAAA3 e AAAA3.": {
        "Alfa S.A.": "AAAA3"
    },
    "Para março, a Alfa escolheu AAAA3 e o Banco d'Ouro aposta em BBBB3.": {
        "Alfa": "AAAA3",
        "Banco d'Ouro": "BBBB3",
    },
    "Já o Beta segue com AAAA3.\nA casa também recomenda BBBB3.": {
        "Beta": "AAAA3",
        "Desconhecida": "BBBB3",
    },
    "Casa Verde Capital indica AAAA3.": {"Casa Verde Capital": "AAAA3"},
    "O indicador de AAAA3 caiu.": {},
    "O gráfico indica queda de AAAA3.\nPesquisa indica BBBB3 como líder.\nO índice inclui CCCC3 e mantém DDDD3.": {},
    "A Alfa mantém recomendação de venda para AAAA3.\nA Beta mantém BBBB3 com recomendação neutra.": {},
    "A Alfa, que revisou a carteira, recomenda AAAA3.": {"Alfa": "AAAA3"},
    "A Alfa recomenda AAAA3 e Beta recomenda BBBB4.": {
        "Alfa": "AAAA3",
        "Beta": "BBBB4",
    },
    "AAAA3 foi recomendada pela Alfa.": {"Alfa": "AAAA3"},
    "A Alfa recomenda:\nAAAA3\nBBBB4\nO mercado caiu.\nCCCC3": {"Alfa": "AAAA3 BBBB4"},
    "O Banco do Norte sugere:\n1. Mina (AAAA3);\n2. Loja (BBBB4).\nA Beta indica CCCC3.": {
        "Banco do Norte": "AAAA3 BBBB4",
        "Beta": "CCCC3",
    },
    "AAAA3 e BBBB4 foram incluídas na carteira pelo Banco Beta, mas CCCC3 não foi indicada pela Alfa.": {
        "Banco Beta": "AAAA3 BBBB4"
    },
    "As ações escolhidas pela Alfa são AAAA3 e BBBB4.": {"Alfa": "AAAA3 BBBB4"},
    "Os analistas da Alfa recomendam a venda de AAAA3 e a compra de BBBB4.": {
        "Alfa": "BBBB4"
    },
    "A Alfa, por sua vez, trocou AAAA3 por BBBB4, e a gestora Beta também prefere CCCC3.": {
        "Alfa": "BBBB4",
        "Beta": "CCCC3",
    },
    "O jornal apurou que a Alfa reiterou AAAA3.\nQuem recomenda BBBB4 se engana.": {
        "Alfa": "AAAA3"
    },
    "alfa & beta asset aposta em AAAA3.\nA Gama não mais recomenda BBBB4.": {
        "alfa & beta asset": "AAAA3"
    },
}


def test_extracts_portfolios_from_article_text(spark):
    rows = [
        (article_id, f"https://a.example/{article_id}", "2024-01", text)
        for article_id, text in enumerate(PROSE_CASES)
    ]
    schema = "article_id BIGINT, url STRING, ref_month STRING, text STRING"
    actual = {text: {} for text in PROSE_CASES}
    for article_id, _, _, broker, tickers in collect_rows(
        extract_article_portfolios(spark.createDataFrame(rows, schema))
    ):
        actual[rows[article_id][3]][broker] = " ".join(tickers)
    assert actual == PROSE_CASES


def test_article_portfolios_precision_against_published_picks(spark, folders):
    published_picks = {pick[:2] for pick in read_table_rows(folders["sf0.01"], "picks")}
    portfolios = collect_rows(articles.article_portfolios(spark, folders["sf0.01"]))
    extracted_picks = [
        (broker, ticker) for *_, broker, tickers in portfolios for ticker in tickers
    ]
    assert len(portfolios) > 100
    assert sum(pick in published_picks for pick in extracted_picks) > 0.95 * len(
        extracted_picks
    )


def test_extracts_recommendations_and_months_with_high_precision_and_recall(
    spark, folders
):
    month_by_url = {}
    text_by_url = {}
    fetches = read_table_rows(folders["sf0.1"], "article_pages")
    for _, url, fetched_at, html in sorted(fetches, key=lambda row: (row[2], row[0])):
        month_by_url.setdefault(url, f"{fetched_at:%Y-%m}")
        text_by_url[url] = main_text(html) or text_by_url.get(url, "")
    expected = {
        (url, month_by_url[url], broker, ticker)
        for url, text in text_by_url.items()
        for broker, tickers_text in re.findall(
            r"(?m)^(.+?) (?:indica|aposta em|segue com|montou a lista com) ([^.]*)",
            text,
        )
        for ticker in re.findall("[A-Z]{4,5}[0-9]{1,2}", tickers_text)
    }
    portfolios = collect_rows(articles.article_portfolios(spark, folders["sf0.1"]))
    actual = {
        (*portfolio_key, ticker)
        for _, *portfolio_key, tickers in portfolios
        for ticker in tickers
    }
    assert len(expected & actual) > 0.98 * max(len(expected), len(actual))
