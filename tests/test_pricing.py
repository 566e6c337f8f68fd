"""Prices over time and per volume, with rows worked out by hand and made up for the test."""

from lookalike.functions import prices


def test_base_prices(spark):
    texts = {
        "50 ml (105,60 € / 100 ml)": (50.0, 105.6),
        "0,050 l (1.314,00 € je 1 l)": (50.0, 131.4),
        "\xa030\xa0ML(\xa09 €/100ml ) ": (30.0, 9.0),
        "1.000 ml (2,5 € JE 0,5 L)": (1000.0, 0.5),
        "0,07 l (0 € / 10 ml)": (70.0, 0.0),
        "0 ml (5 € / 100 ml)": (None, None),
        "5 ml (5 € / 0,0 ml)": (None, None),
        "0.050 l (5 € / 1 l)": (None, None),
        "10.00 ml (5 € / 100 ml)": (None, None),
        "5 g (5 € / 100 g)": (None, None),
        "ca. 5 ml (5 € / 100 ml)": (None, None),
        "": (None, None),
        None: (None, None),
    }
    rows = spark.createDataFrame([(text,) for text in texts], "t string")
    found = {row.t: (row.pack, row.price) for row in rows.select("t", prices.pack_ml("t").alias("pack"), prices.eur_per_100ml("t").alias("price")).collect()}
    assert found == texts
