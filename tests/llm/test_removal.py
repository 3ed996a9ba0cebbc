"""Repeated passages, earlier strings and near-duplicates against brute force."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.texts import SCHEMA, WORD, documents
from wagewise.llm import cells, near_dedup, substring_dedup, suffix_dedup


@pytest.fixture(params=[cells.CELL_BYTES, 20_000], ids=["one cell", "many cells"])
def cell_bytes(request, monkeypatch):
    for module in (substring_dedup, suffix_dedup):
        monkeypatch.setattr(module, "deal_into_cells", lambda df, i, t: cells.deal_into_cells(df, i, t, request.param))


def test_words_of_repeated_windows_go(spark, cell_bytes):
    rows = documents()
    split = {r[0]: WORD.findall(r[1] or "") for r in rows}
    windows = Counter(tuple(w[i:i + 35]) for w in split.values() for i in range(len(w) - 34))
    out = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), keep_layout=False)
    assert out.columns == ["doc_id", "text", "source", "cell", "n_words", "n_removed", "kept_text"]
    for row in out.collect():
        words, gone = split[row.doc_id], set()
        for i in range(len(words) - 34):
            if windows[tuple(words[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_layout_stays_around_removed_words(spark):
    rows = documents()
    joined, laid_out = ({r.doc_id: r for r in substring_dedup.remove_repeated_passages(
        spark.createDataFrame(rows, SCHEMA), keep_layout=k).collect()} for k in (False, True))
    for doc_id, text, *_ in rows:
        assert WORD.findall(laid_out[doc_id].kept_text) == WORD.findall(joined[doc_id].kept_text)
        if not joined[doc_id].n_removed:
            assert laid_out[doc_id].kept_text == (text or "")


def test_bytes_of_earlier_strings_go(spark, cell_bytes):
    rows = documents(2)
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            part = data[i:i + 100]
            if part in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(part)
        expected[doc_id] = (len(data), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), bytes(b for b, g in zip(data, gone) if not g))
    out = suffix_dedup.remove_earlier_strings(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in out.collect()} == expected


def test_near_duplicate_groups_are_the_components_of_all_links(spark):
    rows = documents(3)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate(lower))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        before = dict(component)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if component == before:
            break
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}


def test_a_large_group_is_dealt_out_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 5)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(40)]
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("operator", [substring_dedup.remove_repeated_passages, suffix_dedup.remove_earlier_strings, near_dedup.near_duplicate_groups])
def test_an_empty_table_gives_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
