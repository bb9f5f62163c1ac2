"""Queries taking `(spark, data_dir)` that run each corpus operator on its full table with default settings.

A `<QUERY>_SQL` constant holds the equivalent DuckDB reference query. The tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.llm import (
    bpe,
    decontamination,
    language,
    line_dedup,
    lm_scoring,
    near_dedup,
    pii,
    quality,
    top_k,
)
from pickrank.llm.tables import read_table
from pickrank.plans.joins import broadcast_if_small, lookup_join
from pickrank.plans.lineage import materialize

QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3
QUERY_ID_STEP = 100


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources and count the lines removed per document."""
    cleaned = line_dedup.remove_boilerplate(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


BOILERPLATE_REMOVAL_SQL = """
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160)) AS key FROM lines
), boilerplate AS (
    SELECT key FROM (SELECT DISTINCT key, source FROM keyed WHERE key <> '') GROUP BY key HAVING count(*) >= 10
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(b.key) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (b.key IS NULL), '') AS text
    FROM keyed k LEFT JOIN boilerplate b ON k.key = b.key GROUP BY doc_id
)
SELECT doc_id, c.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned c USING (doc_id)
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of the four base PII types, a digest of their spans, and all detected spans."""
    detections = pii.detect_pii(read_table(spark, data_dir, "documents"))
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = bpe.Tokenizer(bpe.read_ranks())
    return bpe.encode_texts(docs, tokenizer, outputs=["packed_ids", "decoded"]).select(
        "doc_id",
        F.expr("length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page with a model trained on the documents' `lang`.

    A row has either a `doc_id` or a `page_id`.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    signals = language.extract_document_signals(docs).unionByName(
        language.extract_page_signals(pages), allowMissingColumns=True
    )
    return language.identify_languages(
        signals, language.fit_language_model(docs), carry=["doc_id", "page_id"]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. One fifth of the documents, marked `held_out`, are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % QUALITY_FOLDS == 0
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "key_passage",
        "key_attention",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and count the matching items."""
    return decontamination.flag_contaminated(
        *(read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    )


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT side, id, hash(text) AS wording, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS w FROM texts
), shingles AS (
    SELECT DISTINCT side, id, wording,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS shingle
    FROM words
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, wording) AS size FROM shingles WHERE side = 'item'
), leaks AS (
    SELECT doc_id, item_id, max(containment) AS containment
    FROM (
        SELECT d.id AS doc_id, i.id AS item_id, count(*) / size AS containment
        FROM shingles d JOIN items i USING (shingle) WHERE d.side = 'document'
        GROUP BY d.id, i.id, i.wording, size HAVING 2 * count(*) >= size
    ) GROUP BY doc_id, item_id
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).drop("n_rows")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose id is a multiple of 100."""
    vectors = top_k.quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


NEAREST_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the high-quality, non-toxic subset and the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_target = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    target_ids = (
        read_table(spark, data_dir, "labels")
        .filter(is_target)
        .select("doc_id", F.lit(True).alias("is_good"))
    )
    labelled = lookup_join(
        docs, broadcast_if_small(materialize(target_ids.distinct())), ["doc_id"]
    )
    return lm_scoring.cross_entropy_difference(labelled, F.col("is_good"))
