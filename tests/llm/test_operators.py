"""Small rows made up for the tests, compared with plain versions of each operator."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken

from lookalike.llm import bpe, contamination, language, main_text, merkle, quality, secrets, similar, token_counts, toxicity
from lookalike.llm import texts as tx

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [None, "", " ", "\n\n", "a", "I'll say: it's 'tis", "é日本 12½", "x " * 5000, "same", "same", "tab\tand　wide"]


def texts_of(values):
    return tx.from_column(pa.array(values, pa.string()))


def test_pre_tokens_follow_the_split_pattern():
    pattern = regex.compile(bpe.SPLIT_PATTERN)
    pick = random.Random(3)
    parts = ["a", "s", "re", "'", "'s", "'ll", " ", "  ", "\n", "1", "½", "é", "!", "\xa0", "日"]
    made = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(2000)] + ODD_TEXTS
    pieces = bpe.split_texts(texts_of(made))
    words = [word.decode() for word in pieces.distinct.to_pylist()]
    for text, low, high in zip(made, pieces.bounds, pieces.bounds[1:], strict=False):
        assert [words[code] for code in pieces.codes[low:high]] == pattern.findall(text or "")


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_ranks(path), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    found = {row.doc_id: row for row in bpe.encode_corpus(docs, path).collect()}
    assert len(found) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert bpe.unpack_ids(bytes(found[i].ids)).tolist() == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded).decode() == (text or "")


def test_token_counts_equal_the_library(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    found = {row.doc_id: row for row in token_counts.count_tokens(docs, path).collect()}
    for i, text in enumerate(ODD_TEXTS):
        count = len(library.encode(text or ""))
        assert (found[i].n_tokens, found[i].over_limit, found[i].n_bytes) == (count, count > 4096, len((text or "").encode()))


def test_without_labelled_languages_every_text_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        found = language.identify_languages(rows, rows).collect()
        assert [(row.lang_pred, row.lang_score) for row in found] == [("und", 0.0)] * rows.count()


def test_language_model_separates_held_out_texts():
    def text(seed, letters):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(letters, k=4)) for _ in range(30))

    alphabets = {"aa": "abcde", "bb": "vwxyz", "cc": "éèàçd"}
    rows = [(text(i, letters), name) for name, letters in alphabets.items() for i in range(20)]
    model = language.fit_language_model(language.gram_sets(texts_of([t for t, _ in rows])), [name for _, name in rows])
    scores = model.scores(texts_of([text(99, letters) for letters in alphabets.values()]))
    assert [model.languages[i] for i in scores.argmax(axis=1)] == list(alphabets)


def test_statistics_of_odd_texts_are_finite_and_isotonic_fit_rises():
    assert np.isfinite(quality.text_statistics(texts_of(ODD_TEXTS))).all()
    assert quality.isotonic(np.array([0.0, 1.0, 0.0, 1.0]), np.ones(4)).tolist() == [0.0, 0.5, 0.5, 1.0]


def test_secrets_by_pattern_and_by_randomness(spark):
    # Credentials made up for the test.
    hidden = "Qz7Xk2Vb9Rt4Wm6Yp1Ls8Nd3"
    text = f"token: abcdefghijkl AKIA{'A1' * 8} {'0f' * 10} plain {hidden} end"
    kinds = [kind for _, _, kind in secrets.base_spans(text)]
    assert kinds == ["assign", "access", "hex"]
    pick = random.Random(1)
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    strings = [("".join(pick.choices(signs, k=30)), 1) for _ in range(300)] 
    parts = "ing tion able con fig set ter nal pro ver quick jump box lazy dog hex why mark zero inter isation of_".split()
    strings += [("".join(pick.choices(parts, k=5)), 0) for _ in range(600)]
    scanner = secrets.Scanner(secrets.fit_ratio(spark.createDataFrame(strings, "value string, is_random int")))
    found = scanner.scan(texts_of([text, "internationalisation_of_configuration", None]))
    assert [text[a:b] for a, b, kind in found[0] if kind == "random"] == [hidden]
    assert found[1:] == [[], []]
    assert hidden not in secrets.redact(text, found[0])


def test_every_similar_pair_shares_a_signature():
    pick = np.random.default_rng(4)
    for size in (12, 40, 200, 900):
        for similarity in (80, 90):
            base = np.unique(pick.integers(0, 1 << 63, size, dtype=np.uint64))
            swaps = size * (100 - similarity) // (100 + similarity)
            other = np.unique(np.concatenate([base[swaps:], pick.integers(0, 1 << 63, swaps, dtype=np.uint64)]))
            common = len(np.intersect1d(base, other))
            assert 100 * common >= similarity * (len(base) + len(other) - common)
            if swaps:
                assert set(similar.signatures(base, similarity)) & set(similar.signatures(other, similarity))


def test_similar_groups_follow_links(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(5, " ".join(words)), (3, " ".join([*words, "new"])), (9, " ".join(words).upper()), (7, "other text"), (1, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar.similar_groups(docs).collect()}
    assert found == {5: (58, 3), 3: (59, 3), 9: (58, 3), 7: (1, 7), 1: (0, 1), 2: (0, 2)}


def test_fingerprints_of_equal_and_edited_texts(spark):
    docs = spark.createDataFrame([(1, "One, two.\n\nThree, four."), (2, "One, two.\n\nThree, five."), (3, None)], "doc_id long, text string")
    a, b, c = (row[0] for row in docs.orderBy("doc_id").select(merkle.fingerprint(docs.text)).collect())
    pairs = spark.createDataFrame([(a, a), (a, b), (a, c)], "a string, b string")
    found = pairs.select(merkle.likeness(pairs.a, pairs.b), merkle.changed_sections(pairs.a, pairs.b)).collect()
    assert [tuple(row) for row in found][:2] == [(1.0, []), (0.75, [1])] and found[2][0] == 0


def test_main_text_without_article_leaves_shared_lines_out(spark):
    rows = [(i, f"http://a.example/x/{i}", f"<div>Shop</div><p>Story  {i} &amp; more</p><div>Legal</div>") for i in range(4)]
    rows += [(8, None, None), (9, "http://a.example/y", "<nav>Menu</nav><article><h1>T</h1><p>A<b>b</b></article><footer>F</footer>")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {**{i: f"Story {i} & more" for i in range(4)}, 8: "", 9: "T\nAb"}


def test_main_text_keeps_sentences_repeated_inside_neighbouring_articles(spark):
    def page(*lines):
        return "<nav>Menu</nav><article>" + "".join(f"<p>{line}</p>" for line in lines) + "<p class=notice>Sign up.</p></article>"

    rows = [(i, f"http://a.example/x/{i}", page(f"Headline {i}", "So it goes.", f"The whole long story number {i}.")) for i in range(3)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {i: f"Headline {i}\nSo it goes.\nThe whole long story number {i}." for i in range(3)}
    assert {row.page_id: row.text for row in found} == expected


def test_main_text_beside_an_article_is_compared_with_neighbours(spark):
    html = "<div>Shop</div><h1>Headline {0}</h1><article><p>Story {0}.</p><p>So it goes.</p></article><div>Legal</div>"
    rows = [(i, f"http://a.example/x/{i}", html.format(i)) for i in range(3)]
    rows += [(i, f"http://b.example/x/{i}", f"<div>Shop</div><article>Story {i}.</article><div>Legal</div>") for i in (3, 4)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {i: f"Headline {i}\nStory {i}.\nSo it goes." for i in range(3)} | {i: f"Story {i}." for i in (3, 4)}
    assert {row.page_id: row.text for row in found} == expected


def test_template_lines_of_long_equal_tables():
    cells = [1] * 50_000
    assert main_text.template_lines([0, *cells, 2], [5, *cells, 3]) == (list(range(1, 50_001)),) * 2
    pick = random.Random(8)
    for _ in range(200):
        left, right = ([pick.randint(0, 4) for _ in range(pick.randint(0, 9))] for _ in range(2))
        longest = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, a in enumerate(left):
            for j, b in enumerate(right):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        pairs = main_text.common_lines(left, right)
        assert len(pairs) == longest[-1][-1] and all(left[i] == right[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:], strict=False))


def test_field_marginals_equal_a_sum_over_all_state_sequences():
    field = toxicity.ToxicField({"bad": 1}, np.array([-2.0, 1.5]), np.array([[0.2, -0.3], [-0.1, 0.6]]))
    codes = np.array([0, 1, 0, 0, 1, 0])
    total, toxic = 0.0, np.zeros(len(codes))
    for number in range(1 << len(codes)):
        states = np.array([number >> i & 1 for i in range(len(codes))])
        weight = np.exp((field.emission[codes] * states).sum() + field.transition[states[:-1], states[1:]].sum())
        total, toxic = total + weight, toxic + weight * states
    at = np.flatnonzero(codes)
    assert field.marginals(at, codes[at], len(codes)) == pytest.approx((toxic / total)[at])


def test_sketches_never_part_similar_sets():
    numbers = np.random.default_rng(3)
    for size in (4, 60, 700):
        whole = numbers.integers(0, 1 << 62, size, dtype=np.int64).astype(np.uint64)
        shorter = whole[: size - size // 5]
        other = numbers.integers(0, 1 << 62, size, dtype=np.int64).astype(np.uint64)
        sets = [np.sort(whole), np.sort(shorter), np.sort(other)]
        pairs = similar.close_pairs(np.array(list(map(len, sets))), list(map(similar.sketch, sets)), 80)
        assert (0, 1) in pairs
        assert size < 60 or len(pairs) == 1


def test_leaks_are_copied_items_not_common_words(spark):
    pick = random.Random(9)
    rare = ["".join(pick.choices("abcdefghik", k=7)) for _ in range(400)]
    common = ["the", "of", "and", "is"]

    def prose(n):
        return [pick.choice(common if pick.random() < 0.5 else rare[200:]) for _ in range(n)]

    items = {i: [w for word in rare[20 * i : 20 * i + 12] for w in (word, pick.choice(common))] for i in range(8)}
    docs = [(i, " ".join(prose(150) + (items[i] if i < 8 else []) + prose(90))) for i in range(40)]
    docs += [(100, " ".join(items[3]).upper()), (101, None), (102, "")]
    benchmark = [(i, " ".join(words)) for i, words in items.items()] + [(8, None), (9, "")]
    found = contamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")
    )
    assert {(row.doc_id, row.item_id) for row in found.collect()} == {(i, i) for i in range(8)} | {(100, 3)}


def test_leak_space_is_computed_from_every_text(spark, monkeypatch):
    seen, summed = [], contamination._summed
    monkeypatch.setattr(contamination, "_summed", lambda found, function, size: seen.append(found.count()) or summed(found, function, size))
    docs = spark.range(20_500).selectExpr("id as doc_id", "concat('the river bends near mill ', id) as text")
    contamination.find_leaks(docs, spark.createDataFrame([(1, "a river bends slowly near the old mill")], "item_id long, text string"))
    assert seen == [20_500] * 3


def test_sums_of_short_and_long_runs():
    matrix, pick = np.random.default_rng(1).normal(size=(50, 4)), np.random.default_rng(2)
    sizes = np.array([1, 5, 32, 33, 3000, 1, 64])
    rows, starts = pick.integers(0, 50, sizes.sum()), np.cumsum(sizes) - sizes
    assert np.allclose(contamination.run_sums(matrix, rows, starts), np.add.reduceat(matrix[rows], starts, axis=0))


def test_leaks_of_long_items_are_found(spark):
    pick = random.Random(12)
    words = ["".join(pick.choices("abcdefghik", k=6)) for _ in range(3000)]
    items = [(i, " ".join(pick.choices(words, k=length))) for i, length in enumerate([40, 240, 500, 1500])]
    docs = [(i, " ".join([*pick.choices(words, k=200), text, *pick.choices(words, k=300)])) for i, text in items]
    docs += [(10 + i, " ".join(pick.choices(words, k=2000))) for i in range(10)]
    found = contamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((row.doc_id, row.item_id, round(row.covered, 6)) for row in found.collect()) == [(i, i, 1.0) for i in range(4)]


def test_rest_of_a_random_string_beside_a_key_is_a_secret():
    # Credentials made up for the test.
    key, rest = "AKIA" + "Q7" * 8, "/zX9kV2bR4tW6mY1pL8sN3dQ5"
    ratio = np.full((secrets._SIGNS, secrets._SIGNS), 3.0)
    ratio[1:27, 1:27] = -1.0  # letters beside letters are ordinary
    text = f"see {key}{rest} end"
    found = secrets.Scanner(ratio).scan(texts_of([text]))[0]
    assert [(text[a:b], kind) for a, b, kind in found] == [(key, "access"), (rest, "random")]


def test_short_texts_teach_toxicity(spark):
    # Comments made up for the test.
    plain = [f"a{i} b{i % 7} fine c{i}" for i in range(60)]
    rows = [(i, text, 0) for i, text in enumerate(plain)] + [(100 + i, f"{text} vile", 1) for i, text in enumerate(plain)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    field = toxicity.learn_field(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = toxicity.tag_toxic_spans(spark.createDataFrame([(1, "so vile"), (2, "so fine")], "doc_id long, text string"), field)
    assert {row.doc_id: row.score >= toxicity.THRESHOLD for row in found.collect()} == {1: True, 2: False}


def test_copies_of_a_text_are_one_language_sample(spark):
    texts = ["aaa first"] * 50 + [f"b{i:02} other words" for i in range(30)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    grams, labels = language.labelled_grams(docs)
    plain = [own.tobytes() for own in language.gram_sets(texts_of(sorted(set(texts))))]
    found = [own.tobytes() for own in grams]
    assert labels == ["en"] * 31 and sorted(found) == sorted(plain) and found != plain


def test_rare_languages_and_long_texts_are_learned(spark):
    pick = random.Random(5)

    def text(letters, words):
        return " ".join("".join(pick.choices(letters, k=4)) for _ in range(words))

    rows = [(text("abcde", 20), "common") for _ in range(3000)] + [(text("vwxyz", 20), "rare") for _ in range(3)]
    rows += [(text("klmno", 30_000), "long")] * 2
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    labels = language.labelled_grams(docs, sample_rows=300)[1]
    assert labels.count("rare") == 3 and labels.count("long") == 1 and 50 < labels.count("common") < 200
    asked = spark.createDataFrame([(i, text(letters, 20)) for i, letters in enumerate(("abcde", "vwxyz", "klmno"))], "doc_id long, text string")
    found = language.identify_languages(asked, docs, sample_rows=300).orderBy("doc_id").collect()
    assert [row.lang_pred for row in found] == ["common", "rare", "long"]


def test_similarity_is_the_share_of_common_n_grams():
    def grams(value):
        return {value[i : i + n] for n in (1, 2, 3) for i in range(len(value) - n + 1)}

    pick = random.Random(6)
    made = ["".join(pick.choices("abc ", k=pick.randint(1, 30))) for _ in range(40)]
    model = language.fit_language_model(language.gram_sets(texts_of(made[:20])), ["x", "y"] * 10)
    marks = made[:20:2] + made[1:20:2]
    known = set().union(*map(grams, marks))
    for value, found in zip(made, model.similarities(texts_of(made)), strict=True):
        own = grams(value) & known
        expected = [len(own & grams(mark)) / (max(len(own), 1) * len(grams(mark))) ** 0.5 for mark in marks]
        assert found == pytest.approx(expected, abs=1e-5)


def test_secret_model_counts_apart_from_the_function_that_finds_strings(spark, monkeypatch):
    # Made up for the test: none of these is a real credential.
    docs = spark.createDataFrame([(i, f"token = {'q7Zk2Xv9Lm4T' * 2} and ordinary words") for i in range(8)], "doc_id long, text string")
    samples, plans = secrets.sample_strings(docs), []
    kind = type(samples)
    monkeypatch.setattr(kind, "mapInArrow", lambda self, *a, f=kind.mapInArrow: plans.append(self._jdf.queryExecution().executedPlan().toString()) or f(self, *a))
    once = secrets.fit_ratio(samples)
    # Each Python function of a stage keeps a process of its own on every core.
    assert "Exchange" in plans[0].split("MapInArrow")[0]
    rows = samples.collect()
    assert len(rows) > len(set(rows))
    plain = np.full((2, secrets._SIGNS, secrets._SIGNS), 0.5)
    for value, is_random in rows:
        sign = secrets._SIGN[np.frombuffer(value.encode(), dtype=np.uint8)]
        np.add.at(plain[is_random], (sign[:-1], sign[1:]), 1)
    chance = plain / plain.sum(axis=2, keepdims=True)
    assert np.allclose(once, np.log(chance[1] / chance[0]))
