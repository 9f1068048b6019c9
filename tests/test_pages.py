from sentinela.operators.geo import extract_page_fields, registry_addresses_from_pages

# A made-up registry page: a stale copy of the street, an escaped value, an empty number, no district.
PAGE = (
    '<html lang="pt-BR"><head><title>Ficha &amp; Unidade</title></head><body><h1>Posto A</h1><h1>Posto &lt;B&gt;</h1>'
    '<input type="text" id="logradouro" value="Rua Velha">'
    '<input type="text" id="logradouro" class="form-control" readonly value="Rua &quot;Nova&quot; &amp; Cia">'
    '<input type="text" id="numero" class="form-control" readonly value="">'
    '</body></html>'
)
EMPTY = "<p>sem campos</p>"


def _pages(spark):
    return spark.createDataFrame(
        [(1, "https://registry.example.invalid/units/sheet?code=5218802000001", PAGE),
         (2, "https://registry.example.invalid/units/sheet?code=5218801000000", EMPTY)],
        "page_id long, url string, html string",
    )


def test_registry_fields_last_copy_wins(spark):
    rows = {r.page_id: r for r in registry_addresses_from_pages(_pages(spark)).collect()}
    a = rows[1]
    assert (a.municipality_id, a.unit_id) == (521880, 2000001)
    assert (a.street, a.number, a.district) == ('Rua "Nova" & Cia', "", None)
    assert a.address == 'Rua "Nova" & Cia, , '
    b = rows[2]
    assert (b.street, b.number, b.district, b.address) == (None, None, None, None)


def test_page_title_heading_lang(spark):
    rows = {r.page_id: r for r in extract_page_fields(_pages(spark)).collect()}
    assert (rows[1].title, rows[1].heading, rows[1].lang) == ("Ficha & Unidade", "Posto <B>", "pt-BR")
    assert rows[1].joined == "Ficha & Unidade, Posto <B>, pt-BR"
    assert rows[2].joined is None and rows[2].title is None
