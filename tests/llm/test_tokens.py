"""Token encoding against a reference encoder, n-gram scores, and chat formatting round trips."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, WORD, documents
from wagewise.llm import byte_bpe, cells, chat_format, ngram_lm

PARTS = ["'", "re", " ", "  ", "\n", "a", "the", "é", "日本", "9", "!!", "<|endoftext|>", "\t", "ll", "s", "🙂", "\x00"]


def _ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))


def _reference(ranks):
    return tiktoken.Encoding("reference", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_edits_give_the_encoding_of_the_whole_text():
    ranks, rnd = _ranks(), random.Random(4)
    coder, reference = byte_bpe.ByteBpe(ranks), _reference(ranks)
    for _ in range(60):
        text = byte_bpe.EditableEncoding(coder, "".join(rnd.choices(PARTS, k=20)))
        for _ in range(8):
            start = rnd.randint(0, len(text.text))
            text.replace(start, rnd.randint(start, len(text.text)), "".join(rnd.choices(PARTS, k=rnd.randint(0, 3))))
            text.append(rnd.choice(PARTS))
            assert text.ids == reference.encode_ordinary(text.text) == coder.encode(text.text).tolist()


def test_documents_encode_as_the_reference_does_and_decode_to_themselves(spark):
    ranks, rows = byte_bpe.share_ranks(spark), documents()
    reference = _reference(_ranks())
    out = byte_bpe.encode_documents(spark.createDataFrame(rows, SCHEMA), ranks)
    texts = {r[0]: r[1] or "" for r in rows}
    for row in out.withColumn("back", byte_bpe.decode_column(ranks, F.col("token_ids"))).collect():
        assert row.token_ids == reference.encode_ordinary(texts[row.doc_id]) and row.n_tokens == len(row.token_ids)
        assert bytes(row.back).decode() == texts[row.doc_id]


def test_elias_fano_finds_its_numbers_and_no_others():
    rnd = np.random.default_rng(1)
    for top in (1, 300, 1 << 20, 1 << 50, (1 << 64) - 1):
        values = np.unique(rnd.integers(0, top, 3000, dtype=np.uint64, endpoint=True))
        asked = np.concatenate([values, values + np.uint64(1), rnd.integers(0, (1 << 64) - 1, 500, dtype=np.uint64, endpoint=True)])
        level, place = ngram_lm.EliasFano(values), {int(v): i for i, v in enumerate(values)}
        assert (level.at(np.arange(len(values))) == values).all()
        assert level.find(asked).tolist() == [place.get(int(v), -1) for v in asked]
    assert ngram_lm.EliasFano(np.zeros(0, np.uint64)).find(np.array([0, 5], np.uint64)).tolist() == [-1, -1]


def test_the_trie_knows_its_pairs_only():
    contexts, words = np.repeat(np.array([1, 2, 1 << 63], np.uint64), 5), np.tile(np.array([0, 1, 7, 1 << 20, (1 << 32) - 1], np.uint32), 3)
    trie = ngram_lm.NgramTrie(contexts, words, np.arange(1, 16, dtype=np.uint16))
    assert trie.look_up(contexts, words).tolist() == list(range(1, 16))
    assert trie.look_up(np.array([2, 3, 0], np.uint64), np.array([77, 1, 0], np.uint32)).tolist() == [0, 0, 0]
    assert trie.followers(np.array([2, 3], np.uint64)).tolist() == [5, 0]
    shares = np.array([1, 0.3, 1e-9])
    assert ngram_lm.shares_of(ngram_lm.codes_of(shares)) == pytest.approx(shares, rel=3e-4)


def test_scores_equal_a_count_by_hand(spark):
    rows = documents(5)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {r[0]: [*WORD.findall((r[1] or "").translate(lower)), None] for r in rows}
    count = Counter(t for i, words in tokens.items() if i % 4 for t in words)
    after = Counter(pair for i, words in tokens.items() if i % 4 for pair in zip([None, *words], words))
    total, vocabulary = sum(count.values()), len(count)

    def single(word):
        return (count[word] + 0.1) / (total + 0.1 * (vocabulary + 1))

    def following(context, word):
        others = 2 * count[context] ** 0.8
        return (after[context, word] + others * single(word)) / (count[context] + others) if count[context] else single(word)
    out = ngram_lm.score_texts(spark.createDataFrame(rows, SCHEMA).withColumn("train", F.col("doc_id") % 4 != 0), "train").collect()
    assert len(out) == len(rows)
    for row in out:
        words = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert math.isclose(row.base_score, sum(math.log10(single(w)) for w in words), rel_tol=1e-9)
        assert abs(row.score - sum(math.log10(following(c, w)) for c, w in zip([None, *words], words))) <= 1.3e-4 * len(words)


def test_an_empty_table_has_no_scores(spark):
    assert ngram_lm.score_texts(spark.createDataFrame([], f"{SCHEMA}, train boolean"), "train").count() == 0


def test_scores_do_not_depend_on_how_contexts_are_dealt_out(spark, monkeypatch):
    rows = [*documents(6), (2000, "again and " * 300, "s", "", ""), (2001, "again unseen again new", "s", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("train", F.col("doc_id") != 2001)
    whole = {r.doc_id: r.score for r in ngram_lm.score_texts(docs, "train").collect()}
    monkeypatch.setattr(ngram_lm, "PART_TOKENS", 40)
    monkeypatch.setattr(ngram_lm, "deal_into_cells", lambda df, i, t: cells.deal_into_cells(df, i, t, 20_000))
    dealt = {r.doc_id: r.score for r in ngram_lm.score_texts(docs, "train").collect()}
    assert dealt == pytest.approx(whole, rel=1e-9)


def test_conversations_read_back_and_shared_turns_stand_once(spark):
    # Made-up turns; some texts look like the format's own marks or another template's.
    rows = [(1, 0, "user", "hi <|end|> <\\|x"), (1, 1, "assistant", "</s>[INST] ok"), (2, 0, "user", "hi <|end|> <\\|x"), (2, 1, "assistant", "no<"),
            (2, 2, None, None), (3, 0, "user", "hi <|end|> <\\|x"), (3, 1, "assistant", "</s>[INST] ok"), (4, 0, "system", ""), (4, 0, "system", "")]
    ranks = byte_bpe.share_ranks(spark)
    packed = chat_format.pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ranks)
    read = {r.conv_id: [(t.role, t.text, t.learnt) for t in r.turns] for r in chat_format.read_conversations(packed, ranks).collect()}
    expected: dict = {}
    for conv, _, role, text in rows:
        expected.setdefault(conv, []).append((role or "", text or "", text if role == "assistant" else ""))
    assert read == expected
    nodes = packed.nodes.orderBy("start").collect()
    assert len(nodes) == 6
    assert [n.start for n in nodes] == [0, *[n.end for n in nodes[:-1]]]
    assert all(n.position == sum(a.end - a.start for a in n.attends) for n in nodes)
