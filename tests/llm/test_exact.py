"""Exact duplicates against a plain grouping of texts, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from taxilens.llm import exact

LONG = "word " * 30_000


@pytest.fixture(params=["broadcast", "hash all"])
def both_ways(request, monkeypatch):
    if request.param == "hash all":
        monkeypatch.setattr(exact, "MAX_BROADCAST_GROUPS", -1)


def single_spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_match_a_plain_grouping(spark, both_ways):
    same_start = "x" * 300
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\vb", "b a", "a b ", "é b", same_start + "1", same_start + "2", same_start + "1",
             LONG, LONG + "x", LONG.replace(" ", "\n"), "a b", "a b"]
    rows = [(40 - i, text, i) for i, text in enumerate(texts)]
    found = exact.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, kept int"))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept"]
    groups: dict[str, list[int]] = {}
    for doc_id, text, _ in rows:
        groups.setdefault(single_spaced(text), []).append(doc_id)
    assert sorted(map(tuple, found.collect())) == sorted(
        (doc_id, min(groups[single_spaced(text)]), len(groups[single_spaced(text)]), doc_id == min(groups[single_spaced(text)]))
        for doc_id, text, _ in rows)


def test_repeated_rows_null_ids_and_no_rows(spark, both_ways):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b"), (4, "c")], "doc_id long, text string")
    found = exact.exact_duplicates(docs)
    assert sorted(map(tuple, found.where("kept").collect()), key=str) == [(3, 3, 3, True), (4, 4, 1, True), (None, None, 2, True)]
    assert found.count() == 6
    assert exact.exact_duplicates(docs.where("false")).count() == 0


def test_document_copies_of_a_stored_table(spark, tmp_path):
    texts = ["a  b", "a b", None, "", "c"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {row["doc_id"]: tuple(row)[1:] for row in exact.document_copies(spark, str(tmp_path)).collect()}
    digest = [hashlib.sha256(single_spaced(text).encode()).hexdigest() for text in texts]
    assert found == {0: (0, 2, True, digest[0]), 1: (0, 2, False, digest[1]), 2: (2, 2, True, digest[2]),
                     3: (2, 2, False, digest[3]), 4: (4, 1, True, digest[4])}
