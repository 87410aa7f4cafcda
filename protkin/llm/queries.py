"""Named corpus queries: each takes a SparkSession and a data directory and returns a DataFrame.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from protkin.llm.language_id import fit_language_identifier, with_language
from protkin.llm.language_model import attention_scores
from protkin.llm.licenses import fit_license_model, with_licenses
from protkin.llm.main_text import with_main_text
from protkin.llm.packing import pack_documents
from protkin.llm.personal_data import fit_personal_data_model, with_personal_data
from protkin.llm.personal_data_kinds import RULE_BASED_ENTITY_TYPES
from protkin.llm.pieces import with_pieces
from protkin.llm.quality import assess_quality
from protkin.llm.simhash import near_duplicate_components
from protkin.llm.tables import (
    BYTE_BPE,
    PIECE_BPE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from protkin.llm.texts import in_fold
from protkin.llm.unigrams import unigram_scores


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families and its top-ranked notice with offsets."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rank_expr = "transform(notices, n -> struct(n.confirmed, n.probability, -n.start, n AS notice))"
    return (
        with_licenses(docs, fit_license_model(docs))
        .withColumn("best", expr(f"array_max({rank_expr}).notice"))
        .selectExpr(
            "doc_id",
            "if(best.confirmed, best.family, 'unknown') AS license",
            "array_join(licenses, ',') AS licenses",
            "bigint(size(notices)) AS n_notices",
            "best.family AS predicted_family",
            "best.probability",
            "best.template_share",
            "best.start",
            "best.end",
        )
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate component."""
    components = near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and quality verdict."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdict_cols = ("base_failed", "kept", "anomaly_score")
    return assess_quality(docs, labels).select("doc_id", *count_cols, *verdict_cols)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def filter_spans(*entity_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*entity_types))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    rule_types = [t.name for t in RULE_BASED_ENTITY_TYPES]
    return with_personal_data(docs, fit_personal_data_model(docs)).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in rule_types
        ),
        sha2(format_spans(filter_spans(*rule_types)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the unigram and attention models.

    Both models are trained on six of seven folds; the remaining fold is marked ``held_out``.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        in_fold("doc_id", 7, 2).alias("held_out"),
        struct("doc_id", xxhash64("text")).alias("identity"),
    )
    is_training = ~col("held_out")
    scores = (
        attention_scores(
            docs, is_training, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
        )
        .groupBy("identity")
        .agg(F.max("score").alias("score"), F.max("n_subwords").alias("n_subwords"))
    )
    return unigram_scores(docs, is_training).join(scores, "identity").drop("identity")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    predictions = with_language(docs, fit_language_identifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        docs, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text, and source bytes spanned."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_pieces(
        docs, resolve_tokenizer_path(PIECE_BPE, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "nvl(try_element_at(ends, -1) - get(starts, 0), 0L) AS spanned_bytes",
        "xxhash64(starts, ends) AS spans_hash",
    )
