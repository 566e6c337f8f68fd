"""Periodic runs, compared with a plain search over every period. All texts are made up for the test."""

import random

import numpy as np
import pytest

from lookalike.llm import repeats


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(pick):
    words = []
    while len(words) < pick.randint(0, 150):
        block = [pick.randint(0, pick.choice([1, 2, 9])) for _ in range(pick.randint(1, 12))]
        words += (block * pick.randint(1, 9))[: pick.randint(1, 200)]
    return words


def test_runs_equal_a_plain_search():
    pick = random.Random(1)
    for _ in range(400):
        texts = [repetitive_words(pick) for _ in range(pick.randint(1, 4))]
        bounds = np.concatenate([[0], np.cumsum([len(words) for words in texts])])
        codes = np.array([code for words in texts for code in words], dtype=np.int32)
        found = [(start, end - start, period) for start, end, period in repeats.find_runs(codes, bounds).tolist()]
        assert found == [(start + int(first), *run) for words, first in zip(texts, bounds, strict=False) for start, *run in plain_runs(words)]


@pytest.mark.parametrize("period", [1, 7, 1000, 40_000])
def test_long_texts(period):
    words = np.resize(np.arange(period), 200_000).astype(np.int32)
    assert repeats.find_runs(words, np.array([0, len(words)])).tolist() == [[0, len(words), period]]


def test_collapsed_texts_and_odd_rows(spark):
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, "so\tla la la la la la  la end", "x"),
        (3, "so\tla la la la la la  la end", "x"),
        (None, "a b " * 4, None),
        (5, "é\xa0é é\xa0é é\xa0é é\xa0é é\xa0é é\xa0é", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string")
    found = repeats.collapse_repeats(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    found = sorted((row.doc_id or 0, row.collapsed, [tuple(run) for run in row.runs]) for row in found.collect())
    so_la = (3, "so la end", [(1, 7, 1)])
    assert found == [(0, "a b", [(0, 8, 2)]), (1, "", []), (2, "", []), so_la, so_la, (5, "é\xa0é", [(0, 6, 1)])]


def test_report_names_the_run_of_most_periods(spark):
    text = "a b a b a b a b a c c c c c c d d d d d d"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = sorted(repeats.repetition_report(docs).collect())
    assert first[1:6] == (3, 9, 6, 1, 6000)
    assert second[1:6] == (0, None, None, None, None) and second.runs_sha256 == second.collapsed_sha256
    assert repeats.repetition_report(docs.limit(0)).collect() == []
