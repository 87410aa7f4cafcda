"""Test that each pipeline stage is applied and clean documents reach the packed output."""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from protkin.llm.tables import BYTE_BPE, resolve_tokenizer_path
from tests.llm.corpora import SYLLABLES, prose, write_corpus
from tests.support import collect_rows, tuples

CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "family",
    "fingerprint",
    "identity",
    "row",
    "spans",
    "shard",
    "count",
)


def test_drops_bad_documents_redacts_pii_and_preserves_clean_text(spark, tmp_path):
    rng, languages = Random(0), list(SYLLABLES) * 20
    clean = [prose(rng, rng.randint(80, 900), lang) for lang in languages]
    clean[0] = prose(rng, 8000)
    # The email address and phone number are synthetic.
    pii_template = f"{prose(rng, 300)} {{}} ka {{}} to."
    dirty = [
        pii_template.format("jo@example.org", "+44 20 7946 0958"),
        None,
        "too short",
        "kari to mu " * 50,
        prose(rng, 200).replace(" ", "### "),
        prose(rng, 200).translate({code: code + 0x3D0 for code in range(65, 123)}),
        clean[4],
        clean[0] + " ne",
    ]
    documents = [
        {"doc_id": n, "text": text, "lang": lang}
        for n, (text, lang) in enumerate(
            zip(clean + dirty, languages + [None] * len(dirty))
        )
    ]
    labels = [{"doc_id": n, "quality": int(n < 60)} for n in (*range(60), 84)]
    data_dir = write_corpus(
        tmp_path, documents=documents + documents[:3], labels=labels
    )

    token_ids = {}
    for doc_id, _, chunk in tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "ids"
    ):
        token_ids.setdefault(doc_id, []).extend(np.frombuffer(chunk, "<u4"))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    }
    assert texts == dict(enumerate([*clean, pii_template.format("[EMAIL]", "[PHONE]")]))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_column_name_collisions(spark, corpora, name):
    docs_df = spark.read.parquet(f"{corpora['odd']}/documents.parquet")
    docs_df = docs_df.selectExpr(
        "*", *(f"'mine' AS {column}" for column in CONFLICTING_COLUMNS)
    )
    rows = collect_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpora["odd"])
    )
    assert {row["doc_id"] for row in rows} >= set(range(-20, 160, 3))
    if name != "packing":
        assert list(rows[0]) == docs_df.columns
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "mine"
        }


def test_empty_corpus_produces_empty_output(spark, corpora):
    assert corpus_pipeline.run(spark, corpora["empty"]).isEmpty()


def test_cli_writes_sequences_and_refuses_to_overwrite(
    spark, corpora, tmp_path, capsys
):
    args = ["--data", corpora["odd"], "--output", str(tmp_path / "sequences")]
    corpus_pipeline.main(args)
    stage_counts = dict(line.split() for line in capsys.readouterr().out.splitlines())
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)

    sequences = collect_rows(spark.read.parquet(args[-1]))
    assert list(stage_counts) == [name for name, _ in corpus_pipeline.STAGES]
    assert (
        sum(len(row["doc_ids"]) for row in sequences)
        == int(stage_counts["packing"])
        > 0
    )
