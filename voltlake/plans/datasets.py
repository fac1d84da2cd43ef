"""Dataset specs: the three published power-grid series.

A spec holds everything the generic bronze and silver jobs need to know about
one dataset, so that adding a dataset means adding a spec, not a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class DatasetSpec:
    """One dataset from feed to silver."""

    name: str                       # short name: ena, load, generation
    feed_name: str                  # row of the feed table that publishes it
    file_format: str                # csv or parquet
    bronze_job: str                 # ledger and run-log key of the bronze job
    bronze_table: str
    silver_job: str                 # run-log and mark-log key of the silver job
    silver_table: str
    mark_table_label: str           # table_name written with each mark
    event_time: str                 # event-time column
    partition_columns: tuple[str, ...]  # identity partitions; event_month is added
    bronze_schema: StructType       # raw columns as bronze stores them
    silver_schema: StructType       # declared silver columns and types
    standard_layout: str            # physical schema of a well-formed raw file


ENA_COLUMNS = (
    "id_subsistema",
    "nom_subsistema",
    "ena_data",
    "ena_bruta_regiao_mwmed",
    "ena_bruta_regiao_percentualmlt",
    "ena_armazenavel_regiao_mwmed",
    "ena_armazenavel_regiao_percentualmlt",
)

ENA = DatasetSpec(
    name="ena",
    feed_name="ena",
    file_format="csv",
    bronze_job="bronze_ena_subsystem",
    bronze_table="ena_subsystem",
    silver_job="silver_ena_subsystem",
    silver_table="ena_subsystem",
    mark_table_label="ena_subsystem",
    event_time="ena_data",
    partition_columns=("id_subsistema",),
    # Bronze keeps every CSV field as text; typing happens in silver.
    bronze_schema=_schema(*[(c, StringType()) for c in ENA_COLUMNS]),
    silver_schema=_schema(
        ("id_subsistema", StringType()),
        ("nom_subsistema", StringType()),
        ("ena_data", TimestampNTZType()),
        ("ena_bruta_regiao_mwmed", DoubleType()),
        ("ena_bruta_regiao_percentualmlt", DoubleType()),
        ("ena_armazenavel_regiao_mwmed", DoubleType()),
        ("ena_armazenavel_regiao_percentualmlt", DoubleType()),
    ),
    standard_layout=";".join(ENA_COLUMNS),
)

LOAD = DatasetSpec(
    name="load",
    feed_name="load",
    file_format="parquet",
    bronze_job="bronze_load",
    bronze_table="load",
    silver_job="silver_load",
    silver_table="load",
    mark_table_label="load",
    event_time="din_instante",
    partition_columns=("id_subsistema",),
    # The measure is text in some files and double in others; bronze keeps text.
    bronze_schema=_schema(
        ("id_subsistema", StringType()),
        ("nom_subsistema", StringType()),
        ("din_instante", TimestampNTZType()),
        ("val_cargaenergiahomwmed", StringType()),
    ),
    silver_schema=_schema(
        ("id_subsistema", StringType()),
        ("nom_subsistema", StringType()),
        ("din_instante", TimestampNTZType()),
        ("val_cargaenergiahomwmed", DoubleType()),
    ),
    standard_layout=(
        "id_subsistema:string,nom_subsistema:string,din_instante:timestamp,"
        "val_cargaenergiahomwmed:double"
    ),
)

GENERATION_COLUMNS = (
    "din_instante",
    "id_subsistema",
    "nom_subsistema",
    "id_estado",
    "nom_estado",
    "cod_modalidadeoperacao",
    "nom_tipousina",
    "nom_tipocombustivel",
    "nom_usina",
    "id_ons",
    "ceg",
    "val_geracao",
)

_GENERATION_SCHEMA = _schema(
    ("din_instante", TimestampNTZType()),
    *[(c, StringType()) for c in GENERATION_COLUMNS[1:-1]],
    ("val_geracao", DoubleType()),
)

GENERATION = DatasetSpec(
    name="generation",
    feed_name="generation",
    file_format="parquet",
    bronze_job="bronze_generation",
    bronze_table="generation",
    silver_job="silver_generate",
    silver_table="generate",
    mark_table_label="generate",
    event_time="din_instante",
    partition_columns=("id_subsistema", "id_estado"),
    bronze_schema=_GENERATION_SCHEMA,
    silver_schema=_GENERATION_SCHEMA,
    standard_layout=",".join(
        f"{c}:{'timestamp' if c == 'din_instante' else 'double' if c == 'val_geracao' else 'string'}"
        for c in GENERATION_COLUMNS
    ),
)

SPECS = {s.name: s for s in (ENA, LOAD, GENERATION)}

# Bronze job of each feed, as the ledger names it.
BRONZE_JOB_OF_FEED = {s.feed_name: s.bronze_job for s in SPECS.values()}


def spec_for_feed(feed_name: str) -> DatasetSpec:
    for s in SPECS.values():
        if s.feed_name == feed_name:
            return s
    raise KeyError(f"no dataset publishes feed {feed_name!r}")


def bronze_name(spec: DatasetSpec) -> str:
    """Folder name of the bronze table in a lake."""
    return f"bronze_{spec.bronze_table}"
