"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from protkin import filesystem

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long",
    "pages": "page_id long, url string, html string",
}
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

_SMALL_INPUT_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, partitioned for expensive per-row processing."""
    return repartition_small_input(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores; leave larger inputs unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    has_few_files = filesystem.count_input_files(df) < parallelism
    if has_few_files and filesystem.is_small_input(df, _SMALL_INPUT_BYTES):
        return df.repartition(parallelism)
    return df


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
