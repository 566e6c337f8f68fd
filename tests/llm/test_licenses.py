"""License notices, compared with a plain search. All texts are made up for the test."""

import random

from lookalike.llm import licenses


def test_automaton_finds_the_longest_known_stretch_at_every_word():
    pick = random.Random(2)
    for _ in range(300):
        known = [[pick.randint(0, 3) for _ in range(pick.randint(1, 12))] for _ in range(3)]
        text = [pick.randint(0, 4) for _ in range(30)]
        automaton = licenses.NoticeAutomaton(known)
        for end, (state, size) in enumerate(automaton.walk(text), 1):
            ends = {
                length: {(n, at + length - 1) for n, words in enumerate(known) for at in range(len(words)) if words[at : at + length] == text[end - length : end]}
                for length in range(1, end + 1)
            }
            assert size == max((length for length, places in ends.items() if places), default=0)
            assert size == 0 or automaton.places[state] == ends[size]


def labels(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {row.doc_id: row.license_spans for row in licenses.find_licenses(docs).collect()}
    return [sorted({s.label for s in spans[i] if s.coverage >= licenses.LEAST_COVERAGE}) for i in range(len(texts))]


def test_changed_notices_are_still_recognised(spark):
    mit = licenses.NOTICES["mit"]
    changed = mit.replace("Software", "Program").replace("free of charge", "free of any charge")
    half = " ".join(licenses.NOTICES["bsd"].split()[:45])
    found = labels(spark, f"some words {changed} and more", half, "permission is hereby granted to leave", "the file is free software")
    assert found == [["mit"], ["bsd"], [], []]


def test_counted_phrases_equal_a_plain_search(spark, tmp_path):
    pick = random.Random(4)
    parts = ["cc", "by", "nc", "general", "public", "license", "all", "rights", "reserved", "RESERVED", "é", "-", ".", "\n"]
    texts = [" ".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(300)] + [None, "", "CC-BY", "all rights\xa0reserved"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row for row in licenses.document_licenses(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        words = licenses._words(text or "")
        places = [
            (at, label)
            for phrase, label in licenses.BASE_PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert found[i][1:6] == (*expected, ",".join(sorted({label for _, label in places})))
        assert 0 <= found[i].score <= 1 and (found[i].score == 1 or not places)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, N_Words string")
    found = licenses.find_licenses(docs)
    assert found.columns == ["doc_id", "text", "n_words", "license_spans"] and found.collect() == []
