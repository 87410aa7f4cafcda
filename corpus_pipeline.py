"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, including extra ones. Empty input produces empty output.

Run as a script to write the padded sequences: ``python corpus_pipeline.py --help``.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from protkin import filesystem
from protkin.llm.language_id import fit_language_identifier, filter_identified_languages
from protkin.llm.packing import assemble_sequences, pack_documents
from protkin.llm.personal_data import fit_personal_data_model, redact_personal_data
from protkin.llm.quality import filter_quality_documents
from protkin.llm.simhash import drop_near_duplicates
from protkin.llm.tables import (
    BYTE_BPE,
    repartition_small_input,
    read_corpus_table,
    resolve_tokenizer_path,
)
from protkin.scratch import save
from protkin.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents. Null or empty text counts as short."""
    return filter_quality_documents(
        repartition_small_input(docs), read_corpus_table(spark, sf_dir, "labels")
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    Documents with a null ``lang`` are excluded from training but still classified by their text.
    """
    return filter_identified_languages(
        repartition_small_input(docs), fit_language_identifier(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each group."""
    return drop_near_duplicates(repartition_small_input(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars``. Null text stays null."""
    docs = repartition_small_input(docs)
    redacted = redact_personal_data(docs, fit_personal_data_model(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequence segments. Null text yields only the end token."""
    return pack_documents(
        repartition_small_input(docs), resolve_tokenizer_path(BYTE_BPE)
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, report: Callable[[str, int], None] | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage is checkpointed as Parquet in the cluster's shared directory, so losing an executor
    recomputes at most part of one stage. A checkpoint is deleted once the next one is written.
    ``report`` is called with the name and output row count of each completed stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = save(stage(spark, docs, sf_dir))
        if report:
            report(name, checkpoint.rows)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.frame
        previous_checkpoint = checkpoint
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Write a corpus's training sequences as Parquet and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(arguments)
    spark = build_session()
    fs, output_path = filesystem.resolve(spark, args.output)
    if fs.exists(output_path):
        parser.error(f"{args.output} exists already")
    assemble_sequences(run(spark, args.data, report=print)).write.parquet(args.output)


if __name__ == "__main__":
    main()
