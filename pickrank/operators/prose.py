"""Extract recommendations from Portuguese news text, such as "Alfa Capital indica ABCD3 e WXYZ4".

Paragraphs are split into subject-verb-object clauses. A clause yields picks only if it has a
recommendation verb, its subject is a broker, and its object is not negative about the tickers.
Extracted picks are persisted, so ambiguous clauses are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions.labels import UNKNOWN_BROKER

# Verbs that add the following tickers to the subject's portfolio.
RECOMMENDATION_VERBS = (
    "recomenda",
    "recomendam",
    "recomendou",
    "recomendaram",
    "indica",
    "indicam",
    "indicou",
    "indicaram",
    "sugere",
    "sugerem",
    "sugeriu",
    "aposta em",
    "apostam em",
    "apostou em",
    "escolhe",
    "escolheu",
    "escolheram",
    "seleciona",
    "selecionou",
    "prefere",
    "preferem",
    "elegeu",
    "inclui",
    "incluiu",
    "incluíram",
    "adiciona",
    "adicionou",
    "acrescentou",
    "mantém",
    "mantêm",
    "manteve",
    "mantiveram",
    "reitera",
    "reiterou",
    "segue com",
    "continua com",
    "passou a recomendar",
    "voltou a recomendar",
    "tem recomendação",
    "montou a lista com",
    "montou a carteira com",
    "preferidos são",
    "preferidas são",
    "escolhidos são",
    "escolhidas são",
    "recomendados são",
    "recomendadas são",
)

# Verbs that exclude the following tickers from the subject's portfolio.
REJECTION_VERBS = (
    "deixou de lado",
    "deixou de recomendar",
    "deixou de indicar",
    "retira",
    "retirou",
    "tirou",
    "removeu",
    "excluiu",
    "vendeu",
    "descartou",
    "rebaixou",
    "cortou",
    "evita",
    "saiu de",
    "no lugar de",
    "em vez de",
)

# Verbs that only introduce a broker, whose tickers may follow in the next sentence.
ANNOUNCEMENT_VERBS = (
    "divulgou",
    "publicou",
    "anunciou",
    "atualizou",
    "revisou",
    "apresentou",
)

# Participle stems that mark the preceding tickers as recommended, as in "foi indicada pela Alfa".
RECOMMENDATION_PARTICIPLE_STEMS = (
    "recomendad",
    "indicad",
    "sugerid",
    "escolhid",
    "selecionad",
    "incluíd",
    "adicionad",
    "mantid",
)

# Sentiment terms: negative terms exclude nearby tickers, and positive terms end that exclusion.
NEGATIVE_TERMS = (
    "venda",
    "vender",
    "evitar",
    "reduzir",
    "zerar",
    "sair",
    "saída",
    "retirada",
    "exclusão",
    "distância",
    "longe",
    "cautela",
    "queda",
    "baixa",
    "neutra",
    "neutro",
    "underperform",
    "underweight",
    "exceto",
    "não",
)
POSITIVE_TERMS = (
    "compra",
    "comprar",
    "entrada",
    "inclusão",
    "outperform",
    "overweight",
)

# Nouns that refer to a previously named broker, firm name suffixes, and subjects that are not firms.
COREFERENCE_NOUNS = (
    "corretora",
    "gestora",
    "casa",
    "banco",
    "equipe",
    "analistas",
    "estrategistas",
    "carteira",
    "relatório",
    "papéis",
    "ações",
    "ativos",
)
FIRM_SUFFIXES = (
    "análises",
    "asset",
    "capital",
    "corretora",
    "gestão",
    "investimentos",
    "patrimônio",
    "research",
    "títulos",
)
NON_FIRM_NOUNS = (
    "análise",
    "balanço",
    "dados",
    "estudo",
    "gráfico",
    "indicador",
    "índice",
    "investidores",
    "isso",
    "levantamento",
    "mercado",
    "nada",
    "ninguém",
    "pesquisa",
    "quem",
    "resultado",
    "tudo",
)


def _any_of(phrases: Sequence[str]) -> str:
    longest_first = "|".join(sorted(phrases, key=len, reverse=True))
    return rf"(?<!\p{{L}})(?:{longest_first})(?!\p{{L}})"


_TICKER_CODE = "[A-Z][A-Z0-9]{2,3}[A-Z][0-9]{1,2}"
_TICKER = rf"(?<![\p{{L}}\p{{N}}]){_TICKER_CODE}(?=F?(?![\p{{L}}\p{{N}}]))"
_NEGATION = r"(?:já )?(?:não|nem|nunca) (?:mais )?"
_FILLERS = r"(?iu:(?:já|e|mas|também|ainda|agora|hoje|ontem) )*+"
_VERB = rf"(?:{_NEGATION})?{_any_of(RECOMMENDATION_VERBS + REJECTION_VERBS + ANNOUNCEMENT_VERBS)}"
_NAME = r"\p{Lu}[^\s,;:]*+(?: (?:(?:&|d[aeo]s?) |d')?\p{Lu}[^\s,;:]*+){0,8}+"
_SUBJECT_PREFIX = rf"{_FILLERS}(?:[OoAa]s? |[Ee]l[ea]s? )?(?:(?:{_any_of(COREFERENCE_NOUNS)}|Analistas)(?: d[ao]s?)? )*+"

_PARTICIPLE = rf"(?:{'|'.join(RECOMMENDATION_PARTICIPLE_STEMS)})[ao]s?"
_AGENT = rf"(?:pel[ao]s?|por) {_SUBJECT_PREFIX}({_NAME})"
_PASSIVE = (
    rf"\A(.*?){_PARTICIPLE} ((?:\p{{Ll}}++ ){{0,4}}?){_AGENT}(?:(?::| são| foram)(.*))?"
)
_CLAUSE_END = (
    rf"(?<=[.!?]) (?=\p{{Lu}})|; |,? (?:mas|porém|enquanto) |(?:,| e) (?={_VERB})| (?=no lugar de|em vez de)"
    rf"""|(?<=[0-9]F?[)"”]?)(?:,? e|,) (?=(?!{_TICKER_CODE}){_SUBJECT_PREFIX}{_NAME} {_FILLERS}{_VERB})"""
    rf"|(?<=\p{{Ll}})(?:,? e|,) (?={_TICKER_CODE} (?:foi|é|segue) )"
)

# Normalization rules applied before splitting: inline a list into its lead-in line, strip its item numbers,
# rewrite a ticker swap as an addition, and remove an aside between a subject and its verb.
_REWRITE_RULES = (
    (
        rf"(?:(:)|\G(?!\A))\n(?=[^\n]{{0,40}}{_TICKER})(?![^\n]{{0,80}}{_VERB})([^\n]{{1,80}}?)[.;]?(?=\n|\z)",
        "$1 ($2)",
    ),
    (r"(?<=\()[0-9]{1,2}\. ", ""),
    (r"(?<!\p{L})(?:trocou|substituiu) [^.\n]{1,80}? (?:por|pel[ao]s?) ", "incluiu "),
    (
        rf"(?<=[\p{{L}}.]), \p{{Ll}}(?![^,\n]{{0,200}}{_TICKER_CODE})[^,\n]{{1,200}}+,(?= {_FILLERS}{_VERB})",
        "",
    ),
)

# Sentinel for a subject that is not a broker.
_NON_BROKER_SUBJECT = ""


def extract_article_portfolios(articles: DataFrame) -> DataFrame:
    """Extract portfolios from `get_latest_articles` output: one row per article and broker, with its `tickers`.

    A clause without its own subject inherits the previous subject in the paragraph, falling back to
    `UNKNOWN_BROKER`. Tickers that are only mentioned, or that the broker rejects, are excluded.
    """
    text = F.col("text")
    for pattern, replacement in _REWRITE_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    lines = F.posexplode(F.split(text, "\n")).alias("line", "paragraph")
    paragraphs = articles.select("article_id", "url", "ref_month", lines).filter(
        F.col("paragraph").rlike(_TICKER)
    )
    clauses = paragraphs.select(
        "*", F.posexplode(F.split("paragraph", _CLAUSE_END)).alias("pos", "clause")
    )
    clauses = clauses.select(
        "*", F.inline(F.array(_parse_clause(F.col("clause"))))
    ).drop("paragraph", "clause")

    last_subject = F.last("subject", ignorenulls=True).over(
        Window.partitionBy("url", "line").orderBy("pos")
    )
    sorted_clauses = F.sort_array(F.collect_list(F.struct("line", "pos", "tickers")))
    return (
        clauses.withColumn("broker", F.coalesce(last_subject, F.lit(UNKNOWN_BROKER)))
        .filter(
            (F.col("broker") != _NON_BROKER_SUBJECT) & (F.array_size("tickers") > 0)
        )
        .groupBy("article_id", "url", "ref_month", "broker")
        .agg(F.array_distinct(F.flatten(sorted_clauses.tickers)).alias("tickers"))
    )


def _parse_clause(clause: Column) -> Column:
    """Parse a clause into a struct of its `subject` and any recommended `tickers`, or null if it has no known verb."""

    def build_clause_struct(
        subject: Column, is_recommendation: Column, object_text: Column
    ) -> Column:
        return F.struct(
            _extract_broker_name(subject).alias("subject"),
            F.when(is_recommendation, _extract_recommended_tickers(object_text)).alias(
                "tickers"
            ),
        )

    prefix, modifiers, agent, suffix = (
        F.regexp_extract(clause, _PASSIVE, group) for group in range(1, 5)
    )
    is_negated = prefix.rlike(rf"{_NEGATION}|deix(?:ou|aram) de")
    agent_name = F.regexp_replace(agent, r"(?<!\.\p{Lu})[.!?]+\z", "")
    passive = build_clause_struct(
        agent_name, ~is_negated, F.concat(prefix, modifiers, suffix)
    )

    verb = F.regexp_extract(clause, _VERB, 0)
    clause_parts = F.split(clause, _VERB, 2)
    active = build_clause_struct(
        F.get(clause_parts, 0), verb.isin(*RECOMMENDATION_VERBS), F.get(clause_parts, 1)
    )
    return F.when((agent != "") & ~prefix.rlike(_VERB), passive).when(
        verb != "", active
    )


def _extract_broker_name(subject: Column) -> Column:
    """Return the broker name, null for a reference to an earlier subject, or `_NON_BROKER_SUBJECT` otherwise."""
    cleaned_subject = F.regexp_replace(subject, rf"(?:,? que|,)? {_FILLERS}\z", " ")
    name = F.trim(
        F.regexp_replace(
            cleaned_subject, rf"\A(?:.*(?:[,:]| que) )?{_SUBJECT_PREFIX}", ""
        )
    )
    is_name = name.rlike(rf"\A{_NAME}(?: [-–—(].*)?\z") | name.rlike(
        rf"(?iu)\S {_any_of(FIRM_SUFFIXES)}\z"
    )
    is_non_broker = name.rlike(
        rf"\A(?iu:{_any_of(NON_FIRM_NOUNS)})(?! \p{{Lu}})|{_TICKER}"
    )
    is_coreference = name.rlike(rf"(?iu)\A(?:{_any_of(COREFERENCE_NOUNS)})?\z")
    return (
        F.when(is_coreference, None)
        .when(is_name & ~is_non_broker, name)
        .otherwise(_NON_BROKER_SUBJECT)
    )


def _extract_recommended_tickers(object_text: Column) -> Column:
    """Extract an object's tickers, excluding those after a negative term or before a trailing negative rating."""
    negative_pattern = _any_of(NEGATIVE_TERMS)
    positive_pattern = _any_of(POSITIVE_TERMS)
    rating_pattern = rf"\A.*[0-9]\W*+(?:\p{{Ll}}++ ){{0,4}}?(?:para|como|em|recomendação|recomendação de) {negative_pattern}(?!.*{_TICKER_CODE})"
    filtered_text = F.regexp_replace(
        object_text,
        rf"{rating_pattern}|{negative_pattern}(?: (?:de |a )?{positive_pattern})?.*?(?={positive_pattern}|\z)",
        " ",
    )
    return F.regexp_extract_all(filtered_text, F.lit(_TICKER), 0)
