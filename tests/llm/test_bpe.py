"""Tests comparing BPE with the tokenizers library and the transducer with a dictionary lookup."""

import hashlib
import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorewright.llm import bpe, queries
from scorewright.llm.byte_vocabulary import ByteVocabulary
from scorewright.llm.pretokens import byte_level_words
from scorewright.llm.ragged import string_bytes
from scorewright.llm.transducer import Transducer, compile_transducer
from tests.llm import corpora

TEXT_FRAGMENTS = [
    *" \n\t \x1c'aaeé1²!.<漢😀",
    "  ",
    "the",
    "'s",
    "'ll",
    "re",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return queries.load_bpe_vocabulary(tokenizer_dir)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / queries.BPE_VOCABULARY))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_words(cells, words):
    is_known, ids, word_indices = Transducer(cells).translate(
        *string_bytes(pa.array(words, pa.binary()))
    )
    return [
        ids[word_indices == i].tolist() if known else None
        for i, known in enumerate(is_known)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_with_and_without_lexicon(vocabulary, library, texts):
    expected = [reference_token_ids(library, text) for text in texts]
    for words in ([], [" the", "the", " ", "a", "aa", " aaaa", "é", "'s"]):
        lexicon = Transducer(bpe.compile_lexicon(words, vocabulary))
        ids = bpe.encode_texts(pa.array(texts), vocabulary, lexicon)
        assert ids.to_pylist() == expected
        assert vocabulary.decode(ids).to_pylist() == texts


@pytest.mark.parametrize(
    "letters", ["abcdefghijklmnopqrstuvwxyz", "ACGT", "的一是不了人我在"]
)
def test_very_long_word_encoding_matches_reference(vocabulary, library, letters):
    word = "".join(np.random.default_rng(0).choice(list(letters), 200_000))
    lexicon = Transducer(bpe.compile_lexicon([], vocabulary))
    (ids,) = bpe.encode_texts(pa.array([word]), vocabulary, lexicon).to_pylist()
    assert ids == reference_token_ids(library, word)


def test_pretokenizer_character_classes_match_reference(library):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x20000)])
    text = "".join(f"a{character}1{character}!{character}" for character in characters)
    words = byte_level_words(pa.array([text]))
    lengths = [len(word) for word in words.distinct.take(words.codes).to_pylist()]
    expected_pretokens = library.pre_tokenizer.pre_tokenize_str(text)
    assert lengths == [end - start for _, (start, end) in expected_pretokens]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", max_size=4).map(str.encode), st.lists(st.integers(0, 2))
    )
)
def test_transducer_matches_dictionary_lookup(outputs):
    words = [
        bytes(word)
        for size in range(6)
        for word in itertools.product(b"ab", repeat=size)
    ]
    assert encode_words(compile_transducer(outputs), words) == list(
        map(outputs.get, words)
    )


def test_transducer_shares_common_suffixes():
    prefixes = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alking": [7, 8], b"alked": [7, 9]}
    outputs = {
        p + s: [first, *rest]
        for p, first in prefixes.items()
        for s, rest in suffixes.items()
    }
    # Three initial letters, "alk", "ing", "ed" and one end-of-word marker.
    assert len(Transducer(compile_transducer(outputs)).keys) == 3 + 3 + 3 + 2 + 1


def test_decode_replaces_invalid_bytes_and_skips_unknown_ids(
    spark, vocabulary, library
):
    rng = np.random.default_rng(0)
    id_lists = [rng.integers(0, 300, size).tolist() for size in range(40)] + [
        [50256, 99_999, 64]
    ]
    ids_df = spark.createDataFrame(
        zip([*id_lists, [None, -1, 64], None]), "ids array<int>"
    )
    decoded = [text for (text,) in ids_df.select(bpe.decode(vocabulary)).collect()]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "a",
        None,
    ]


@pytest.mark.parametrize("rows", [corpora.EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip(spark, vocabulary, library, rows):
    docs_df = corpora.table(spark, rows)
    encoded_df = docs_df.withColumn(
        "ids", bpe.build_encoder(docs_df, vocabulary, lexicon_words=5).encode()
    )
    actual = encoded_df.select("doc_id", "ids", bpe.decode(vocabulary)).collect()
    assert actual == [
        (doc_id, reference_token_ids(library, text), text or "")
        for doc_id, text, _ in rows
    ]


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, vocabulary, library):
    docs_df = spark.sql("select string(x'61ff62') as text")
    (ids,) = docs_df.select(bpe.build_encoder(docs_df, vocabulary).encode()).first()
    assert ids == reference_token_ids(library, "a�b")


def test_lexicon_loads_with_artifact_isolation_enabled(spark, vocabulary, library):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.artifact.isolation.enabled", "true")
    docs_df = isolated_session.sql("select 'to be or not to be' as text")
    (ids,) = docs_df.select(bpe.build_encoder(docs_df, vocabulary).encode()).first()
    assert ids == reference_token_ids(library, "to be or not to be")


def test_digests_match_reference_for_all_documents(
    spark, medium_dir, documents, library
):
    def build_expected_row(doc_id, text):
        ids = np.array(reference_token_ids(library, text), "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
        )

    actual = queries.bpe_digests(spark, medium_dir).collect()
    assert sorted(actual) == sorted(
        itertools.starmap(build_expected_row, documents.items())
    )


def test_rejects_unsupported_tokenizer_type(tokenizer_dir):
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteVocabulary.from_file(tokenizer_dir / "word_bpe_49k.json")
