"""Euro amounts from free price text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lookalike.functions.text import WS, col_

# First run of digits, one comma or dot, and more digits.
_AMOUNT = r"(?U)\d+[,.]\d+"


def parse_price(c: Column | str) -> Column:
    """First decimal number in the text, the comma read as a decimal point.

    Whole numbers give null (``15 €``); a thousands separator is misread
    (``1.299,00 €`` gives 1.299). Null text gives null.
    """
    found = F.regexp_extract(col_(c), _AMOUNT, 0)
    return F.when(found != "", F.translate(found, ",", ".")).try_cast("double")


def price_label(c: Column | str, fallback: str) -> Column:
    """'€' and the amount to two decimals, or ``fallback`` for a null or zero price."""
    value = col_(c)
    return F.when(value.isNull() | (value == 0), F.lit(fallback)).otherwise(
        F.concat(F.lit("€"), F.format_string("%.2f", value))
    )


# A German number: dots may group the digits before the comma in threes.
_NUMBER = r"([1-9][0-9]{0,2}(?:\.[0-9]{3})+(?:,[0-9]+)?|[0-9]+(?:,[0-9]+)?)"
# Pack volume, then the price of a reference volume: "50 ml (105,60 € / 100 ml)", "0,050 l (177,80 € je 1 l)".
_BASE_PRICE = rf"(?iU)^{WS}*" + rf"{WS}*".join([_NUMBER, "(ml|l)", r"\(", _NUMBER, "€", "(?:/|je)", _NUMBER, "(ml|l)", r"\)"]) + rf"{WS}*$"


def _base_price_part(c: Column | str, group: int) -> Column:
    number = F.regexp_extract(col_(c), _BASE_PRICE, group)
    return F.translate(F.translate(number, ".", ""), ",", ".").try_cast("decimal(28,8)")


def _millilitres(c: Column | str, number: int, unit: int) -> Column:
    factor = F.when(F.lower(F.regexp_extract(col_(c), _BASE_PRICE, unit)) == "l", 1000).otherwise(1)
    volume = (_base_price_part(c, number) * factor).cast("double")
    return F.when(volume > 0, volume)


def pack_ml(c: Column | str) -> Column:
    """Pack volume in millilitres of a base-price text; null for other text and where a volume is 0."""
    return F.when(_millilitres(c, 4, 5).isNotNull(), _millilitres(c, 1, 2))


def eur_per_100ml(c: Column | str) -> Column:
    """Price of 100 ml of a base-price text; null for other text and where a volume is 0."""
    price = (_base_price_part(c, 3) * 100).cast("double") / _millilitres(c, 4, 5)
    return F.when(_millilitres(c, 1, 2).isNotNull(), price)
