"""The two-catalog worked example: seven products with hand-derived scores."""

from pyspark.sql import SparkSession

PRODUCTS = [
    # id, source, brand, price, ingredients in order
    ("P1", "premium", "Luxa", 80.0, ["AQUA", "GLYCERIN", "SQUALANE"]),
    ("P2", "premium", "Verde", 10.0, ["AQUA", "RETINOL"]),
    ("B1", "budget", "Basis", 3.0, ["AQUA", "GLYCERIN", "SQUALANE"]),
    ("B2", "budget", "LUXA", 9.0, ["AQUA", "SQUALANE", "GLYCERIN"]),
    ("B3", "budget", "Mild", 4.5, ["AQUA", "GLYCERIN", "UREA"]),
    ("B4", "budget", "Pur", 12.0, ["AQUA", "SQUALANE"]),
    ("B5", "budget", "Klar", None, ["AQUA"]),
]


def silver(spark: SparkSession, same_name: bool = False):
    rows = []
    for pid, source, brand, price, ings in PRODUCTS:
        name = "Shared" if same_name and source == "premium" else f"Name {pid}"
        for pos, ing in enumerate(ings, start=1):
            rows.append((pid, source, brand, name, price, f"https://shop.example/{pid.lower()}", ing, pos))
    return spark.createDataFrame(
        rows,
        "product_id string, source string, brand string, product_name string, price_eur double, url string, "
        "ingredient string, position int",
    )
