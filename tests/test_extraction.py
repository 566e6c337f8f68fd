"""Fields of stored pages. The pages are made up for the test."""

from lookalike.operators import extract

TILE = """<div data-dmid="product-tile" data-gtin="{gtin}" data-dan="7">{links}
<div data-dmid="product-image-container"><img data-src="/i.png"></div>
<span data-dmid="product-brand">Basis</span>
<div data-dmid="product-description">Basis<br>Creme &amp; Öl<br>(480)</div>
<div data-dmid="price-localized"> 2,95&nbsp;€ </div><div data-dmid="price-infos">0,050 l (59,00 € je 1 l)</div>
<div data-dmid="product-tile-rating" aria-label="4,7 von 5 Sternen bei 480 Bewertungen"></div></div>"""


def test_listing_cards_come_from_the_product_section_only():
    card = '<a data-nc="card" href="/{0}"><b data-qa-block="product_brand"> Luxa </b><i data-qa-block="product_series">R&uuml;be {0}</i></a>'
    page = f'{card.format(0)}<div data-qa-block="product-section">{card.format(1)}<a href="/x">no card</a>{card.format(2)}</div>'
    found = extract.listing_cards(5, page, "https://p.example")
    assert [(r["card_no"], r["brand"], r["series"], r["price"], r["url"]) for r in found] == [
        (1, "Luxa", "Rübe 1", "", "https://p.example/1"), (2, "Luxa", "Rübe 2", "", "https://p.example/2"),
    ]
    assert extract.listing_cards(5, card.format(0)) == extract.listing_cards(5, "") == []


def test_premium_detail_reads_any_heading_if_the_marked_one_is_missing():
    heading = '<h1{}><a data-qa-block="product_brand_name">{}</a><span data-qa-block="product_name">Silk</span></h1>'
    listed = '<div id="product-ingredients"><span class="big pdp-product-info-details">Aqua,\nUrea</span></div>'
    marked = extract.premium_detail(1, "u", heading.format("", "Other") + heading.format(' data-nc="typography-next"', "Luxa") + listed)
    assert (marked["brand"], marked["product_name"], marked["ingredients"]) == ("Luxa", "Silk", "Aqua,\nUrea")
    assert extract.premium_detail(1, "u", heading.format("", "Other"))["brand"] == "Other"
    for broken in ("", "<div><h1", None):
        assert extract.premium_detail(1, "u", broken) == {"page_id": 1, "url": "u", "brand": "", "product_name": "", "ingredients": ""}


def test_budget_detail_falls_back_to_other_elements():
    full = """<a data-dmid="product-brand">Basis</a><h1 data-dmid="detail-page-headline-product-title">x <span>Creme</span></h1>
    <p data-dmid="price-localized">2,95 €</p><div data-dmid="buybox">9,99 €</div>
    <div data-dmid="Inhaltsstoffe-content"><h3>Inhalt</h3><div class="a whitespace-pre-line b">Aqua, Urea</div></div>"""
    found = extract.budget_detail(1, "u", full)
    assert [found[name] for name in ("brand", "product_name", "price", "ingredients")] == ["Basis", "Creme", "2,95 €", "Aqua, Urea"]
    sparse = """<h1 data-dmid="detail-page-headline-product-title">Creme</h1><div data-dmid="buybox">nur 3 Stück, <b>1.9</b>5 € statt 4,00 €</div>
    <div data-dmid="Inhaltsstoffe-content"><h3>Inhalt</h3><p>Aqua</p></div>"""
    found = extract.budget_detail(1, "u", sparse)
    assert [found[name] for name in ("brand", "product_name", "price", "ingredients")] == ["", "Creme", "1.95 €", "Inhalt Aqua"]


def test_search_tiles(spark):
    links = '<a href="/cart/add">+</a><a href="">.</a><a href="/creme-p1.html">Creme</a>'
    html = TILE.format(gtin="4001", links=links) + TILE.format(gtin="", links='<a href="/wishlist">w</a>') + TILE.format(gtin="", links='<a href="https://b.example/2">2</a>')
    pages = spark.createDataFrame(
        [(1, "budget_search", "s", "Pflege", html), (2, "budget_search", "s", "Pflege", ""), (3, "premium_detail", "s", None, html)],
        "page_id long, page_kind string, url string, subcategory string, html string",
    )
    found = sorted(map(tuple, extract.extract_search_tiles(pages, "https://root.example").collect()))
    own = ("Pflege", "Basis", "Creme & Öl", "2,95\xa0€", "0,050 l (59,00 € je 1 l)", "4.7", "480", None)
    assert found == [
        (1, 1, *own, "4001", "7", "https://root.example/creme-p1.html", "/i.png"),
        (1, 3, *own, None, "7", "https://b.example/2", "/i.png"),  # the second tile has neither GTIN nor link
    ]
    detail = extract.extract_premium_detail(pages).collect()
    assert [(row.page_id, row.brand, row.ingredients) for row in detail] == [(3, "", "")]


def test_names_ratings_and_flat_text(spark):
    names = {("Basis\nCreme\n(480)", "Basis"): "Creme", ("basis Creme", "Basis"): "basis Creme", ("Creme (2)", None): "Creme (2)", ("Basis", "Basis"): None, (None, "Basis"): None}
    rows = spark.createDataFrame(list(names), "raw string, brand string")
    assert {(r.raw, r.brand): r.name for r in rows.withColumn("name", extract.clean_product_names("raw", "brand")).collect()} == names
    labels = {"4,7 von 5 Sternen bei 480 Bewertungen": ("4.7", "480"), "bei 1 Bewertung": (None, "1"), "3.0 von 5": ("3.0", None), "": (None, None)}
    rows = spark.createDataFrame([(label,) for label in labels], "label string")
    found = rows.select("label", extract.parse_rating("label").alias("stars"), extract.parse_review_count("label").alias("n")).collect()
    assert {r.label: (r.stars, r.n) for r in found} == labels
    flat = extract.flatten_columns(spark.createDataFrame([(" a\nb \n", " a\nb ")], "x string, y string"), ["x"]).first()
    assert tuple(flat) == ("a b", " a\nb ")


def test_attribute_census_counts_pages(spark):
    pages = spark.createDataFrame([(1, '<a data-x="k"><b data-x="k"><i data-x=\'m\'>'), (2, '<a data-x="k" data-y="n">'), (3, "")], "page_id long, html string")
    assert {tuple(row) for row in extract.attribute_census(pages, "data-x").collect()} == {("k", 2), ("m", 1)}
