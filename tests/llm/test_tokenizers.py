"""Tests that token IDs, spans and decoded text match the reference tokenizer libraries."""

from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from protkin.llm.pieces import SentencePieceModel, with_decoded_text, with_pieces
from protkin.llm.queries import sentencepiece_round_trip
from protkin.llm.ragged import Ragged, lengths_to_offsets
from protkin.llm.subwords import SubwordTokenizer
from protkin.llm.tables import BYTE_BPE, PIECE_BPE, resolve_tokenizer_path
from tests.llm.corpora import collect_by_doc_id, create_documents_df
from tests.support import tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t'sltdve1!é▁ 　中🫠\x00\x1cﬁ①㈱",
    "é",
    "'ll",
    "ab" * 40,
    " " * 70,
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join),
    min_size=1,
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_subword_ids_match_reference(name):
    tokenizer = SubwordTokenizer(resolve_tokenizer_path(name))
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))

    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_lists().to_pylist()
            == expected
        )

    assert_matches_reference(["a <|endoftext|> b", "it'", "s", "x" * 50_000])
    hypothesis_settings(given(TEXTS)(assert_matches_reference))()


def model_with_normalizer(output_dir, rule_name, remove_extra_spaces):
    """Copy the BPE model with a new normalizer appended; later protobuf fields take precedence."""
    spec = SentencePieceNormalizer(
        rule_name=rule_name,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=remove_extra_spaces,
    ).serialized_normalizer_spec()
    length_varint = bytes(
        [len(spec) & 127 | 128, len(spec) >> 7 & 127 | 128, len(spec) >> 14]
    )
    path = output_dir / "normalising.model"
    path.write_bytes(
        Path(resolve_tokenizer_path(PIECE_BPE)).read_bytes()
        + b"\x1a"
        + length_varint
        + spec
    )
    return str(path)


@pytest.mark.parametrize(
    "rules", [None, ("nmt_nfkc", True), ("nfkc_cf", False)], ids=str
)
def test_pieces_and_source_spans_match_reference(tmp_path, rules):
    path = (
        model_with_normalizer(tmp_path, *rules)
        if rules
        else resolve_tokenizer_path(PIECE_BPE)
    )
    model = SentencePieceModel(path)
    reference = SentencePieceProcessor(model_file=path)

    @hypothesis_settings
    @given(TEXTS)
    def assert_matches_reference(texts):
        encoded = model.encode(pa.array(texts))
        for text, *actual in zip(
            texts, *(part.to_lists().to_pylist() for part in encoded)
        ):
            expected = reference.encode(text, out_type="proto").pieces
            assert list(zip(*actual)) == [
                (piece.id, piece.begin, piece.end) for piece in expected
            ]
        assert model.decode(encoded[0]) == [
            reference.decode(reference.encode(text)) for text in texts
        ]

    assert_matches_reference()


def test_decoding_arbitrary_ids_matches_reference():
    path = resolve_tokenizer_path(PIECE_BPE)
    model = SentencePieceModel(path)
    reference = SentencePieceProcessor(model_file=path)

    @hypothesis_settings
    @given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1))
    def assert_matches_reference(sequences):
        ids = Ragged(
            np.array(sum(sequences, []), int),
            lengths_to_offsets(list(map(len, sequences))),
        )
        assert model.decode(ids) == [
            reference.decode(sequence) for sequence in sequences
        ]

    assert_matches_reference()


def test_round_trip_digests_match_reference(spark, corpus, documents):
    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_BPE))
    expected = []
    for row in documents:
        ids = reference.encode(text := row["text"] or "")
        hash_inputs = ",".join(map(str, ids)), reference.decode(ids)
        digests = (sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((row["doc_id"], len(ids), *digests, len(text.encode())))
    actual_df = sentencepiece_round_trip(spark, corpus).drop("spans_hash")
    assert Counter(tuples(actual_df)) == Counter(expected)


def test_ids_can_be_stored_and_decoded_later(spark):
    path = resolve_tokenizer_path(PIECE_BPE)
    texts = ["  Héllo\n🫠", None]
    encoded = with_pieces(
        create_documents_df(spark, texts).selectExpr("*", "1 AS IDS"), path
    )
    assert encoded.columns == ["doc_id", "text", "ids", "starts", "ends", "decoded"]
    invalid_ids_df = spark.sql("VALUES (2L, NULL), (3L, array(NULL, 99999))")
    decoded = with_decoded_text(
        encoded.select("doc_id", "ids").union(invalid_ids_df), path
    )
    assert collect_by_doc_id(decoded, "decoded") == [texts[0], "", "", " ⁇ "]


def test_rejects_non_bpe_models(tmp_path):
    unigram_model = (
        Path(resolve_tokenizer_path(PIECE_BPE)).read_bytes() + b"\x12\x02\x18\x01"
    )
    (path := tmp_path / "unigram.model").write_bytes(unigram_model)
    with pytest.raises(ValueError, match="BPE"):
        SentencePieceModel(str(path))
