"""Declared schemas and fixed codes of the notification export.

Schemas are always declared, never inferred: the export has 56 columns in a
fixed order, followed by two landing columns added when an extract is
received.  Names keep the export's spelling through cleaning; from the
counts onward the tables use the snake_case names below.
"""

from __future__ import annotations

from pyspark.sql import types as T

MUNICIPALITY = "municipality_id"
UNIT = "unit_id"
YEAR_WEEK = "year_week"

# The 56 export columns, in export order, with their Spark types.
EXPORT_FIELDS: list[tuple[str, str]] = [
    ("ID_AGRAVO", "string"),
    ("DT_NOTIFIC", "date"),
    ("SEM_NOT", "int"),
    ("NU_ANO", "int"),
    ("SG_UF_NOT", "int"),
    ("ID_MUNICIP", "long"),
    ("ID_REGIONA", "double"),
    ("ID_UNIDADE", "double"),
    ("DT_SIN_PRI", "date"),
    ("SEM_PRI", "double"),
    ("DT_NASC", "date"),
    ("NU_IDADE_N", "double"),
    ("CS_SEXO", "int"),
    ("CS_GESTANT", "double"),
    ("CS_RACA", "double"),
    ("CS_ESCOL_N", "double"),
    ("SG_UF", "double"),
    ("ID_MN_RESI", "long"),
    ("ID_RG_RESI", "double"),
    ("ID_PAIS", "double"),
    ("DT_INVEST", "date"),
    ("FEBRE", "double"),
    ("MIALGIA", "double"),
    ("CEFALEIA", "double"),
    ("EXANTEMA", "double"),
    ("VOMITO", "double"),
    ("NAUSEA", "double"),
    ("DOR_COSTAS", "double"),
    ("CONJUNTVIT", "double"),
    ("ARTRITE", "double"),
    ("ARTRALGIA", "double"),
    ("PETEQUIA_N", "double"),
    ("LEUCOPENIA", "double"),
    ("LACO", "double"),
    ("DOR_RETRO", "double"),
    ("DIABETES", "double"),
    ("HEMATOLOG", "double"),
    ("HEPATOPAT", "double"),
    ("RENAL", "double"),
    ("HIPERTENSA", "double"),
    ("ACIDO_PEPT", "double"),
    ("AUTO_IMUNE", "double"),
    ("RESUL_SORO", "double"),
    ("RESUL_NS1", "double"),
    ("RESUL_VI_N", "double"),
    ("RESUL_PCR_", "double"),
    ("HISTOPA_N", "double"),
    ("IMUNOH_N", "double"),
    ("HOSPITALIZ", "double"),
    ("TPAUTOCTO", "double"),
    ("COUFINF", "double"),
    ("COPAISINF", "double"),
    ("COMUNINF", "double"),
    ("CLASSI_FIN", "string"),
    ("EVOLUCAO", "double"),
    ("DT_ENCERRA", "date"),
]

# Columns added when an extract lands: the weekly extract number and arrival time.
LANDING_FIELDS: list[tuple[str, str]] = [("EXTRACT_ID", "long"), ("RECEIVED_AT", "timestamp")]

EXPORT_COLUMNS: list[str] = [name for name, _ in EXPORT_FIELDS]
LANDING_COLUMNS: list[str] = [name for name, _ in LANDING_FIELDS]
NOTIFICATION_COLUMNS: list[str] = EXPORT_COLUMNS + LANDING_COLUMNS

# The five date columns that cleaning drops.
DATE_COLUMNS: tuple[str, ...] = ("DT_NOTIFIC", "DT_SIN_PRI", "DT_NASC", "DT_INVEST", "DT_ENCERRA")

# Unit ids known to be bad in the export.
DENIED_UNITS: tuple[int, ...] = (9, 689, 799, 1294)

# Smallest valid health-unit id (seven digits).
MIN_UNIT_ID = 1000000

# Clean layout: export order without dates, disease and classification moved last.
CLEAN_COLUMNS: list[str] = [
    c for c in EXPORT_COLUMNS if c not in DATE_COLUMNS and c not in ("ID_AGRAVO", "CLASSI_FIN")
] + ["ID_AGRAVO", "CLASSI_FIN"]

_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
}


def struct_of(fields: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


NOTIFICATION_SCHEMA = struct_of(EXPORT_FIELDS + LANDING_FIELDS)

_EXPORT_TYPES = dict(EXPORT_FIELDS)
CLEAN_FIELDS: list[tuple[str, str]] = [
    (c, "long" if c == "ID_UNIDADE" else _EXPORT_TYPES[c]) for c in CLEAN_COLUMNS
]
CLEAN_SCHEMA = struct_of(CLEAN_FIELDS)

COUNTS_FIELDS = [(MUNICIPALITY, "long"), (UNIT, "long"), (YEAR_WEEK, "int"), ("cases", "long")]
COUNTS_SCHEMA = struct_of(COUNTS_FIELDS)

PANEL_FIELDS = [
    (MUNICIPALITY, "long"),
    (UNIT, "long"),
    (YEAR_WEEK, "int"),
    ("year", "int"),
    ("week", "int"),
    ("cases", "long"),
    ("size_bucket", "int"),
    ("prev_cases", "long"),
    ("lat", "double"),
    ("lon", "double"),
]
PANEL_SCHEMA = struct_of(PANEL_FIELDS)
PANEL_COLUMNS = [n for n, _ in PANEL_FIELDS]

MUNICIPALITIES_SCHEMA = struct_of(
    [
        (MUNICIPALITY, "long"),
        ("city_name", "string"),
        ("state_abbr", "string"),
        ("state_code", "int"),
        ("health_region_id", "long"),
        ("population", "long"),
    ]
)

HEALTH_UNITS_SCHEMA = struct_of(
    [
        (UNIT, "long"),
        (MUNICIPALITY, "long"),
        ("unit_name", "string"),
        ("street", "string"),
        ("number", "string"),
        ("district", "string"),
        ("updated_at", "timestamp"),
    ]
)

UNIT_PAGES_SCHEMA = struct_of(
    [("page_id", "long"), ("url", "string"), ("fetched_at", "timestamp"), ("html", "string")]
)

GEOCODES_SCHEMA = struct_of(
    [("query", "string"), ("lat", "double"), ("lon", "double"), ("resolved_at", "timestamp")]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "notifications": NOTIFICATION_SCHEMA,
    "municipalities": MUNICIPALITIES_SCHEMA,
    "health_units": HEALTH_UNITS_SCHEMA,
    "unit_pages": UNIT_PAGES_SCHEMA,
    "geocodes": GEOCODES_SCHEMA,
}
