import pytest
from pyspark.sql import functions as F

from lookalike.functions import ingredients as ING
from lookalike.functions.prices import parse_price

GOLDEN = [
    ("Ingredients: Water, Glycerin, Urea.", ["AQUA", "GLYCERIN", "UREA"]),
    ("Ingredients/INCI: Aqua (Water) • Urea · Mica", ["AQUA", "UREA", "MICA"]),
    ("Aqua/Water/Eau, Purified Water, Urea, urea", ["AQUA", "UREA"]),
    ("1,2-Hexanediol, Mica", ["1,2-HEXANEDIOL", "MICA"]),
    ("1,2,3-Propanetriol", ["1,2", "3-PROPANETRIOL"]),
    ("Caprylic/Capric Triglyceride", ["CAPRYLIC"]),
    ("Butyrospermum Parkii (Shea) Butter", ["BUTYROSPERMUM PARKII BUTTER"]),
    ("Parfum (Fragrance/Duft)", ["PARFUM (FRAGRANCE"]),
    ("Niacinamide 5%, Retinol 0.5%", ["NIACINAMIDE", "RETINOL 0,5%"]),
    ("Alcohol Denat., Limonene*, Mica", ["ALCOHOL DENAT", "LIMONENE", "MICA"]),
    ("CI 77891, Mica, AB, Talc", ["MICA", "TALC"]),
    ("Centella 100ppm, Urea (100 ppm)", ["UREA"]),
    ("Mica, *hergestellt in Bayern", ["MICA"]),
    ("Mica, *aus ätherischen Ölen", ["MICA", "AUS ÄTHERISCHEN ÖLEN"]),
    ("Mica; Talc", ["MICA; TALC"]),
    ("Inhaltsstoffe: Mica", ["INHALTSSTOFFE: MICA"]),
    ("***", []),
    ("  ", []),
    (None, []),
    # Odd inputs made up for the test: leading whitespace before a doubled label,
    # a no-break space, and a token that is only a percentage.
    ("  Ingredients, INCI: X, Mica", ["INGREDIENTS", "INCI: X", "MICA"]),
    ("Ingredients: Ingredients: Talc , Mica", ["TALC", "MICA"]),
    ("Mica, 5%, Talc", ["MICA", "TALC"]),
]


def test_golden_token_lists(spark):
    df = spark.createDataFrame([(t,) for t, _ in GOLDEN], "t string")
    got = df.select(ING.ingredient_list("t").alias("fast"), ING.ingredient_list_by_token("t").alias("slow")).collect()
    for (text, expected), row in zip(GOLDEN, got):
        assert list(row.fast) == expected, text
        assert list(row.slow) == expected, text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokens_of_all_texts_are_canonical(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    texts = (
        spark.read.parquet(f"{base}/premium_detail.parquet").select("ingredients")
        .unionByName(spark.read.parquet(f"{base}/budget_detail.parquet").select("ingredients"))
        .distinct()
    )
    rows = texts.select(ING.ingredient_list("ingredients").alias("fast"), ING.ingredient_list_by_token("ingredients").alias("slow")).collect()
    assert rows
    for row in rows:
        assert row.fast == row.slow
        assert len(set(row.fast)) == len(row.fast)
        for token in row.fast:
            assert len(token) >= 3 and token == token.strip() == token.upper() and not token.startswith("CI 7")


def test_strip_labels_is_sequential(spark):
    df = spark.createDataFrame([("Ingredients: Ingredients: X",), ("Inhaltsstoffe: X",), ("INCI: y",)], "t string")
    got = [r[0] for r in df.select(ING.strip_list_labels("t")).collect()]
    assert got == ["X", "Inhaltsstoffe: X", "y"]


def test_prices(spark):
    cases = [
        ("4,45 €", 4.45), ("ab 22.00 € statt 30,00 €", 22.0), ("15 €", None), ("", None), (None, None),
        ("1.299,00 €", 1.299), ("0,05 l (89,00 € je 1 l)", 0.05),
    ]
    df = spark.createDataFrame([(p,) for p, _ in cases], "p string")
    got = [r[0] for r in df.select(parse_price("p")).collect()]
    assert got == [e for _, e in cases]
