"""Bayesian language identification for documents and web pages.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | address)

The text likelihood comes from a naive Bayes model of byte trigrams. The reliability of the language
declared in the markup and the address prior are both estimated from the corpus. The prior uses
hierarchical smoothing: a host's other texts are smoothed towards the other hosts in its domain, those
towards the other domains with its suffix, and those towards the whole corpus and the language of the
suffix's country. The text likelihood dominates for long texts; short texts rely more on the other signals.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickrank.llm.batches import map_texts, split_batches, text_bytes
from pickrank.llm.columns import let, or_empty
from pickrank.plans.joins import lookup_join
from pickrank.plans.lineage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 128
MIN_CONFIDENCE = 0.65

# Country-code TLDs of the countries where each language is dominant.
COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "ao br mz pt",
    "ru": "ru",
    "zh": "cn tw",
}

_BUCKETS = 2**16
_NGRAM_BYTES = 3
_UNSEEN_SHARE = 0.1
_PRIOR_TEXTS = 5.0
_COUNTRY_SHARE = 0.7
_DECLARED_SHARE = 0.9
# Lets a few words of text override the host prior or declared language, however consistent those are.
_PROBABILITY_FLOOR = 0.001
_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)\z"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against random bytes for each trigram bucket and language.

    The first language is `UNDETERMINED`, the random-byte baseline, which is predicted when no other fits.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def evidence(self, text: bytes) -> tuple[bool, np.ndarray]:
        """Return `(has_letters, log_likelihoods)`, scaled so each byte counts once across its three trigrams."""
        buckets, counts = np.unique(_trigram_buckets(text), return_counts=True)
        return len(buckets) > 0, counts @ self.weights[buckets] / _NGRAM_BYTES


_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def _trigram_buckets(text: bytes) -> np.ndarray:
    words = (
        text.decode(errors="ignore").lower().encode().translate(_LETTERS_ONLY).split()
    )
    byte_values = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(
        np.uint32
    )
    trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    return trigrams * np.uint32(0x9E3779B1) >> 16


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as `pt-BR`, or null if there is none."""
    return F.nullif(
        F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]{2,8})(?![A-Za-z])", 1)), F.lit("")
    )


def fit_language_model(
    labelled_docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model from the trigram counts of `text`, grouped by `lang`. Unlabelled rows are ignored.

    Only the `max_languages` most frequent labels are kept, which bounds the model size (256 KB per language).
    """
    texts = labelled_docs.select(
        language_code(F.col("lang")).alias("lang"), text_bytes()
    )
    label_counts = texts.filter(F.col("lang") != UNDETERMINED).groupBy("lang").count()
    languages = sorted(
        row.lang
        for row in label_counts.orderBy(F.desc("count"), "lang").take(max_languages)
    )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
        for batch in split_batches(batches):
            for lang, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                np.add.at(counts_by_lang[lang], _trigram_buckets(text), 1)
        for lang, totals in counts_by_lang.items():
            buckets = np.flatnonzero(totals)
            yield pa.record_batch(
                {
                    "cell": buckets * len(languages) + languages.index(lang),
                    "n": totals[buckets],
                }
            )

    partial_counts = texts.filter(F.col("lang").isin(languages)).mapInArrow(
        count_trigrams, "cell BIGINT, n BIGINT"
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((_BUCKETS, len(languages)))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    ratios = (1 - _UNSEEN_SHARE) * _BUCKETS * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + _UNSEEN_SHARE
    return LanguageModel(
        (UNDETERMINED, *languages),
        np.log(np.c_[np.ones(_BUCKETS), ratios]).astype(np.float32),
    )


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Replace `html` with its visible `text` and `declared` language, and rename `url` to `address`."""
    non_content_pattern = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
    lang_pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
    meta_pattern = (
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
    )
    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
            for pattern in (lang_pattern, meta_pattern)
        )
    )
    signals = {
        "text": F.regexp_replace("html", non_content_pattern, " "),
        "declared": declared,
        "address": F.col("url"),
    }
    return pages.withColumns(signals).drop("html", "url")


def extract_document_signals(docs: DataFrame) -> DataFrame:
    """Add `address` (from `source`) and a null `declared` to plain documents. Any existing `lang` is ignored."""
    return docs.withColumns(
        {"declared": F.lit(None).cast("string"), "address": F.col("source")}
    )


def identify_languages(
    signals: DataFrame,
    model: LanguageModel,
    carry: Sequence[str] = ("doc_id",),
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the `carry` columns and `(language, confidence, text_language, accepted)` for every row.

    `signals` requires `text`, a `declared` language tag and an `address` (a URL or hostname).
    `confidence` is the posterior probability of `language`, and `text_language` is the text-only prediction.
    A row is accepted if it contains letters and is assigned a known language with at least `min_confidence`.

    Null text is treated as empty: its language is predicted from the other signals, but it is never
    accepted. Null or unknown declared languages are ignored, and rows without an address count as one host.
    Ties resolve to `UNDETERMINED`, then to the first language code. Duplicate rows are each counted and
    returned, empty input produces empty output, and other columns are ignored.
    """
    spark = signals.sparkSession
    languages = F.lit(list(model.languages))
    host = F.regexp_extract(
        or_empty("address"), r"^(?:[\w+.-]*+://)?(?:[^/?#@]*+@)?([^/?#:]{0,255})", 1
    )
    features = signals.select(
        F.struct(*carry).alias("carried"),
        F.rtrim(F.lower(host), F.lit(".")).alias("host"),
        F.greatest(
            F.array_position(languages, language_code(F.col("declared"))) - 1, F.lit(0)
        ).alias("declared"),
        text_bytes(),
    )
    scored = map_texts(
        features, model.evidence, "has_letters BOOLEAN, logs ARRAY<DOUBLE>"
    )
    likelihood = let(
        F.array_max("logs"),
        lambda max_log: _normalize(F.transform("logs", lambda x: F.exp(x - max_log))),
    )
    scored = materialize(scored.withColumn("likelihood", likelihood).drop("logs"))
    scored = scored.withColumn(
        "votes",
        F.transform("likelihood", lambda p: p * F.col("has_letters").cast("int")),
    )

    confusion = np.zeros((len(model.languages),) * 2)
    for declared, votes in _sum_votes_by(scored, ["declared"], model).collect():
        confusion[declared] = votes
    declared_likelihoods = spark.createDataFrame(
        pa.table(
            {
                "declared": range(len(confusion)),
                "trust": list(_estimate_declared_likelihoods(confusion)),
            }
        )
    )
    host_priors = _compute_host_priors(scored, confusion.sum(axis=0), model)

    joined = lookup_join(scored, host_priors, ["host"]).join(
        F.broadcast(declared_likelihoods), "declared"
    )
    prior = _smooth_vote_shares(F.col("host_votes"), F.col("votes"), F.col("prior"))
    metadata_weights = F.zip_with(
        prior,
        "trust",
        lambda p_host, p_declared: (p_host + _PROBABILITY_FLOOR)
        * (p_declared + _PROBABILITY_FLOOR),
    )
    joined = joined.withColumn(
        "posterior",
        _normalize(F.zip_with("likelihood", metadata_weights, lambda a, b: a * b)),
    )

    def argmax_language(probs_col: str) -> Column:
        return F.element_at(
            languages, F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        )

    language = argmax_language("posterior")
    confidence = F.array_max("posterior")
    return joined.select(
        "carried.*",
        language.alias("language"),
        confidence.alias("confidence"),
        argmax_language("likelihood").alias("text_language"),
        (
            F.col("has_letters")
            & (language != UNDETERMINED)
            & (confidence >= min_confidence)
        ).alias("accepted"),
    )


def _estimate_declared_likelihoods(confusion: np.ndarray) -> np.ndarray:
    """Estimate P(declared | language) from text votes per declared language. Row 0 (undeclared) is uninformative."""
    n_languages = len(confusion)
    prior = (
        _DECLARED_SHARE * np.eye(n_languages)[1:] + (1 - _DECLARED_SHARE) / n_languages
    )
    counts = confusion[1:] + _PRIOR_TEXTS * prior
    return np.vstack([np.ones(n_languages), counts / counts.sum(axis=0)])


def _compute_host_priors(
    scored: DataFrame, corpus_votes: np.ndarray, model: LanguageModel
) -> DataFrame:
    """Return `(host, host_votes, prior)`, with `prior` estimated from the domain, suffix and corpus levels."""
    hosts = materialize(_sum_votes_by(scored, ["host"], model)).withColumnRenamed(
        "votes", "host_votes"
    )
    hosts = hosts.withColumns(
        {
            "domain": F.regexp_extract(
                "host", rf"(?<![^.])(?:[^.]++\.)?{_DOMAIN_SUFFIX_PATTERN}", 0
            ),
            "suffix": F.regexp_extract(
                "host", rf"(?<![^.]){_DOMAIN_SUFFIX_PATTERN}", 0
            ),
            "votes": _dampen_votes(F.col("host_votes")),
        }
    )
    domains = _sum_votes_by(hosts, ["suffix", "domain"], model).withColumnRenamed(
        "votes", "domain_votes"
    )
    domains = domains.withColumn("votes", _dampen_votes(F.col("domain_votes")))
    suffixes = _sum_votes_by(domains, ["suffix"], model).withColumnRenamed(
        "votes", "suffix_votes"
    )

    tld = F.substring_index("suffix", ".", -1)
    corpus_prior = (corpus_votes + 1) / (corpus_votes + 1).sum()
    base_weights = [
        tld.isin(COUNTRY_SUFFIXES.get(code, "").split()).cast("int") * _COUNTRY_SHARE
        + p * (1 - _COUNTRY_SHARE)
        for code, p in zip(model.languages, corpus_prior.tolist(), strict=True)
    ]
    domain_prior = _smooth_vote_shares(
        F.col("suffix_votes"), F.col("votes"), _normalize(F.array(*base_weights))
    )
    domains = lookup_join(domains, suffixes, ["suffix"]).select(
        "suffix", "domain", "domain_votes", domain_prior.alias("prior")
    )
    host_prior = _smooth_vote_shares(
        F.col("domain_votes"), F.col("votes"), F.col("prior")
    )
    return lookup_join(hosts, domains, ["suffix", "domain"]).select(
        "host", "host_votes", host_prior.alias("prior")
    )


def _sum_votes_by(
    df: DataFrame, group_cols: Sequence[str], model: LanguageModel
) -> DataFrame:
    sums = [F.sum(F.col("votes")[i]) for i in range(len(model.languages))]
    return df.groupBy(*group_cols).agg(F.array(*sums).alias("votes"))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize(values: Column) -> Column:
    return let(
        values,
        lambda arr: let(
            _array_sum(arr), lambda total: F.transform(arr, lambda x: x / total)
        ),
    )


def _dampen_votes(votes: Column) -> Column:
    """Downweight votes before rolling them up a level, so that one large host cannot dominate its suffix."""
    return let(
        1 + _array_sum(votes) / _PRIOR_TEXTS,
        lambda damping: F.transform(votes, lambda vote: vote / damping),
    )


def _smooth_vote_shares(votes: Column, own_votes: Column, prior: Column) -> Column:
    """Return leave-one-out vote shares (excluding `own_votes`), smoothed by a Dirichlet prior with mean `prior`."""
    other_votes = F.zip_with(
        votes, own_votes, lambda vote, own_vote: F.greatest(vote - own_vote, F.lit(0.0))
    )
    return _normalize(
        F.zip_with(other_votes, prior, lambda vote, p: vote + _PRIOR_TEXTS * p)
    )
