"""BPE with word ends: equal to a merging encoder, at forced boundaries and without them."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wagewise.llm import word_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY_FILE)
REFERENCE = Tokenizer.from_file(PATH)
CODER = word_bpe.WordBpe(word_bpe.read_vocabulary(PATH))

# Made up for the test: specials, long words, marks that compose, and letters whose lower case depends on the place.
ODD_TEXTS = ["", " ", "Hello World's  end.\n", "<|endoftext|>a B<|startoftext|>", "x <|endoftext|> <|endoftext|>",
             "ab" * 3000, "zq" * 40, "ΑΣ ΣΑΣ", "é é e ́", "İstanbul", "東京タワー12345", "👍🏽👍🏽!!??", "a\tb\r\nc d"]


def same(text: str) -> None:
    expected = REFERENCE.encode(text, add_special_tokens=False).ids
    found = CODER.encode(text).tolist()
    assert found == expected
    assert CODER.decode(found) == REFERENCE.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts_equal_the_reference_encoder(text):
    same(text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abcdehinorstz'ñß. 1\n<|>"), max_size=120))
def test_any_text_equals_the_reference_encoder(text):
    same(text)


def test_parts_between_forced_boundaries_are_encoded_apart():
    vocabulary = CODER.vocabulary
    left, right = next((a, b) for a in range(97, 123) for b in range(97, 123) if not CODER.together[a, b] and CODER.together[a].any())
    word = f"th{chr(left)}{chr(right)}ing"
    tokens = [vocabulary.strings[t] for t in CODER.encode(word)]
    ends = [len("".join(tokens[:k])) for k in range(1, len(tokens))]
    assert 3 in ends
    same(word)


def test_a_forgetful_coder_gives_the_same_tokens(monkeypatch):
    monkeypatch.setattr(word_bpe, "_CACHED_STRETCHES", 1)
    coder = word_bpe.WordBpe(CODER.vocabulary)
    for text in ODD_TEXTS:
        assert coder.encode(text).tolist() == CODER.encode(text).tolist()


def test_documents_keep_their_columns_and_null_has_no_tokens(spark):
    vocabulary = word_bpe.share_vocabulary(spark)
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "Hello<|endoftext|>", "z"), (3, "Hello<|endoftext|>", "z")], "doc_id int, text string, kind string")
    found = word_bpe.encode_documents(rows, vocabulary).withColumn("back", word_bpe.decode_column(vocabulary, "token_ids")).orderBy("doc_id").collect()
    assert [(r.kind, r.n_tokens) for r in found] == [("x", 0), ("y", 0), ("z", 2), ("z", 2)]
    assert found[2].back == "hello</w> <|endoftext|>"
    assert word_bpe.encode_documents(rows.limit(0), vocabulary).count() == 0
