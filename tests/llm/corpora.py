"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import Record

_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "pages": pa.schema({"page_id": "int64", "url": "str", "html": "str"}),
}

# Two families of two synthetic languages each. Languages in a family share most syllables.
SYLLABLES = {
    "ka": "ka ri to mu sa ne ko hi ya tsu".split(),
    "ki": "ka ri to mu sa ne ko zu ge byo".split(),
    "vo": "vol dre sch ung ber gen ach lit ür ß".split(),
    "vu": "vol dre sch ung ber gen ach ijk oo aa".split(),
}


def prose(rng: Random, num_words: int, lang: str = "ka") -> str:
    """Generate random sentences and paragraphs in a synthetic language."""
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 14))
        syllables = (
            rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(length)
        )
        words = map("".join, syllables)
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).rstrip()


def make_edge_case_documents() -> list[Record]:
    """Build normal documents plus nulls, blanks, duplicate texts, rows and IDs, and a long text."""
    rng, languages = Random(1), list(SYLLABLES) * 15
    texts = [(prose(rng, rng.randint(60, 400), lang), lang) for lang in languages]
    texts += [
        (text, "ka") for text in (None, "", " \t\r\n", "Kari", "kari TO", "12 345", "…")
    ]
    texts += [
        texts[0],
        (texts[1][0].replace(" ", "  "), None),
        (prose(rng, 30_000), "ka"),
    ]
    texts += [
        ("a b c " * 40 + "\n\nsame\nsame\n \n \nsame ", None),
        (prose(rng, 90).replace(" ", " | "), "ka"),
        (f"🫠 é\x00 {prose(rng, 80)} jo@example.org 10.0.0.1 +44 20 7946 0958", "ka"),
        (f"{prose(rng, 70)} it's <|endoftext|>\nReleased under the MIT License.", "ka"),
    ]
    rows = [
        dict(doc_id=3 * n - 20, text=text, lang=lang)
        for n, (text, lang) in enumerate(texts)
    ]
    rows += [
        rows[2],
        rows[3] | {"text": prose(rng, 99, "vu")},
        {"text": prose(rng, 77)},
    ]
    return [dict.fromkeys(_SCHEMAS["documents"].names) | row for row in rows]


def write_corpus(folder: Path, **tables: Iterable[Record]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, ())), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
