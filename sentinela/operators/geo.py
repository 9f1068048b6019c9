"""Addresses and points for units and municipalities, from stored lookups.

The registry and the geocoder answers are tables the caller supplies.  Both
are first reduced to one row per key with a partial aggregation, so joining
them never multiplies panel rows, whatever duplicates they hold.  Joins are
left joins whose strategy Spark picks from the sizes it sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.html import extract_input_value, extract_tag_text, extract_attribute, url_code
from sentinela.functions.text import match_key
from sentinela.functions.weeks import utc_date
from sentinela.schema import MUNICIPALITY, UNIT

ADDRESS_PARTS = ("street", "number", "district")


def join_address(street, number, district):
    """Parts joined by ', ', a null part as empty text."""
    return F.concat_ws(", ", *[F.coalesce(p, F.lit("")) for p in (street, number, district)])


def current_registry(registry: DataFrame) -> DataFrame:
    """The latest registry version per (municipality, unit); copies at that time are equal."""
    latest = F.max_by(F.struct(*ADDRESS_PARTS), F.col("updated_at")).alias("v")
    return registry.groupBy(MUNICIPALITY, UNIT).agg(latest).select(
        MUNICIPALITY, UNIT, *[F.col(f"v.{p}").alias(p) for p in ADDRESS_PARTS], F.lit(True).alias("_found")
    )


def lookup_unit_address(units: DataFrame, registry: DataFrame) -> DataFrame:
    """Street, number, district and joined address per unit; all null when unregistered."""
    found = units.select(MUNICIPALITY, UNIT).join(current_registry(registry), [MUNICIPALITY, UNIT], "left")
    address = F.when(F.col("_found"), join_address(F.col("street"), F.col("number"), F.col("district")))
    return found.select(MUNICIPALITY, UNIT, *ADDRESS_PARTS, address.alias("address"))


def address_as_of(cases: DataFrame, registry: DataFrame) -> DataFrame:
    """``cases`` (municipality_id, unit_id, day, ...) with the address their unit had on that day.

    A registry version holds from the UTC date of its ``updated_at`` until the next one's; of
    several on one date the last counts, and the first also holds for all days before.
    Each version is turned into its span of days, so a day of a unit meets one version
    whatever number the registry has.  Columns added: valid_from, street, number, district
    and address, all null for a unit without registry rows.
    """
    version = F.struct(*ADDRESS_PARTS)
    distinct = registry.groupBy(MUNICIPALITY, UNIT, "updated_at").agg(F.min(version).alias("v"))
    order = Window.partitionBy(MUNICIPALITY, UNIT).orderBy("updated_at")
    from_day = utc_date(F.col("updated_at"))
    spans = distinct.select(
        MUNICIPALITY, UNIT, F.col("updated_at").alias("valid_from"), "v.*",
        F.when(F.row_number().over(order) > 1, from_day).alias("_from"), F.lead(from_day).over(order).alias("_until"),
        join_address(*(F.col(f"v.{p}") for p in ADDRESS_PARTS)).alias("address"))
    c, s = cases.alias("c"), spans.alias("s")
    holds = (F.col("c.day") >= F.coalesce("s._from", "c.day")) & (F.col("s._until").isNull() | (F.col("c.day") < F.col("s._until")))
    same = (F.col(f"c.{MUNICIPALITY}") == F.col(f"s.{MUNICIPALITY}")) & (F.col(f"c.{UNIT}") == F.col(f"s.{UNIT}"))
    return c.join(s, same & holds, "left").select("c.*", "s.valid_from", *(f"s.{p}" for p in ADDRESS_PARTS), "s.address")


def gazetteer(geocodes: DataFrame) -> DataFrame:
    """One point per normalized query: the latest answer, then the smallest lat, then lon.

    Unresolved answers (null lat or lon) never win.
    """
    order = F.struct((-F.unix_micros(F.col("resolved_at"))).alias("age"), F.col("lat"), F.col("lon"))
    best = F.min_by(F.struct("lat", "lon"), order).alias("p")
    return (
        geocodes.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(match_key(F.col("query")).alias("_key"))
        .agg(best)
        .select("_key", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))
    )


def resolve_points(queries: DataFrame, geocodes: DataFrame, query_col: str = "query") -> DataFrame:
    """``queries`` with ``lat`` and ``lon`` from the geocoder answers (null if unmatched)."""
    keyed = queries.withColumn("_key", match_key(F.col(query_col)))
    return keyed.join(gazetteer(geocodes), "_key", "left").drop("_key")


def geocode_units(addresses: DataFrame, municipalities: DataFrame, geocodes: DataFrame) -> DataFrame:
    """One point per unit, from ``address + ' ' + city name``; null when unresolved."""
    names = municipalities.select(MUNICIPALITY, "city_name")
    q = addresses.join(names, MUNICIPALITY, "left").select(
        MUNICIPALITY, UNIT, F.concat(F.col("address"), F.lit(" "), F.col("city_name")).alias("query")
    )
    return resolve_points(q, geocodes).select(MUNICIPALITY, UNIT, "lat", "lon")


def city_center(municipalities: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Each municipality's map center: the answer for ``city_name + ', Brasil'``."""
    q = municipalities.select(MUNICIPALITY, F.concat(F.col("city_name"), F.lit(", Brasil")).alias("query"))
    return resolve_points(q, geocodes).select(
        MUNICIPALITY, F.col("lat").alias("center_lat"), F.col("lon").alias("center_lon")
    )


def extract_page_fields(pages: DataFrame) -> DataFrame:
    """Title, first-level heading and document language of each saved page."""
    html = F.col("html")
    title = extract_tag_text(html, "title")
    heading = extract_tag_text(html, "h1")
    lang = extract_attribute(html, "html", "lang")
    out = pages.select("page_id", title.alias("title"), heading.alias("heading"), lang.alias("lang"))
    joined = F.when(
        F.coalesce(F.col("title"), F.col("heading"), F.col("lang")).isNotNull(),
        F.concat_ws(", ", "title", "heading", "lang"),
    )
    return out.withColumn("joined", joined)


# Form field ids of the registry page and the address part each holds.
PAGE_FIELDS = {"street": "logradouro", "number": "numero", "district": "bairro"}


def registry_addresses_from_pages(pages: DataFrame, municipality_digits: int = 6) -> DataFrame:
    """Street, number and district from saved registry pages, keyed by the url's code.

    The code is the municipality id followed by the unit id.  The last
    ``<input>`` with a field's id wins; the address is null without a street.
    """
    code = url_code(F.col("url"))
    parts = {p: extract_input_value(F.col("html"), fid) for p, fid in PAGE_FIELDS.items()}
    out = pages.select(
        "page_id",
        F.substring(code, 1, municipality_digits).try_cast("long").alias(MUNICIPALITY),
        F.substring(code, municipality_digits + 1, 1 << 30).try_cast("long").alias(UNIT),
        *[c.alias(p) for p, c in parts.items()],
    )
    street = F.col("street")
    address = F.when(street.isNotNull() & (street != ""), join_address(street, F.col("number"), F.col("district")))
    return out.withColumn("address", address)
