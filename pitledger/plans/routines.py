"""Persistent SQL functions for the shift, split and dig zone routines.

They are registered in the catalog, so any session that shares it can apply them to any table:

    SELECT m.*, s.shift_name, t.token, dig_zone(m.block_id, m.shot)
    FROM blast_log AS m
    LEFT JOIN LATERAL shift_at(m.fired_at) AS s
    LEFT JOIN LATERAL split_tokens(m.block_name, '_') AS t ON t.token_no = 2

Spark inlines the functions as equi-joins. They read flattened master data through views, and
redeploying points those views at the new data, including for sessions that are already open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.lookups import Lookups
from pitledger.enrichment.shifts import CELL_WIDTH, SHIFT_COLUMNS
from pitledger.enrichment.units import resolve_ancestors
from pitledger.enrichment.zone_function import dig_zone_definition
from pitledger.operators.lookup import lookup
from pitledger.plans.job import run_job
from pitledger.session import build_tables_concurrently
from pitledger.sources.files import qualify_path
from pitledger.sources.store import Draft, Store
from pitledger.sources.tables import Tables

NAMESPACE = "default"

_EPOCH_MICROS_SQL = "(ts - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND"

_SHIFT_AT_DDL = f"""shift_at(ts TIMESTAMP_NTZ)
    RETURNS TABLE (
        start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ,
        shift_id BIGINT, shift_date DATE, shift_name STRING
    )
    COMMENT 'The calendar row that holds a local time, the earliest starting if several do'
    RETURN SELECT start_ts, end_ts, {", ".join(SHIFT_COLUMNS)}
    FROM {{namespace}}.shift_at_segments
    WHERE cell = {_EPOCH_MICROS_SQL} - pmod({_EPOCH_MICROS_SQL}, {CELL_WIDTH})
        AND segment_start <= {_EPOCH_MICROS_SQL} AND {_EPOCH_MICROS_SQL} < segment_end
"""

# `split` takes a regex, so any potential metacharacters in the delimiter are escaped.
# The filter is always true. Without it, Spark 4.1 rewrites a LEFT JOIN LATERAL that has no
# condition into a plain explode, which drops the rows whose text is null.
_SPLIT_TOKENS_DDL = r"""split_tokens(text STRING, delimiter STRING)
    RETURNS TABLE (token_no INT, token STRING)
    COMMENT 'The parts of a text between literal delimiters, from 1, empty ones included'
    RETURN SELECT place + 1, part
    FROM posexplode(
        split(text, if(delimiter = '', '(?!)', regexp_replace(delimiter, r'\p{Punct}', r'\\$0')))
    ) AS parts(place, part)
    WHERE place >= 0
"""

_APPLY_ROUTINES_SQL = """
    SELECT m.movement_id, shift.shift_id, shift.shift_date, shift.shift_name,
        left(material.token, :code_length) AS material_code,
        stem.token AS dest_stem,
        dig_zone(m.source_unit_id, m.shot) AS zone_id
    FROM movements AS m
    LEFT JOIN LATERAL shift_at(m.recorded_at) AS shift
    LEFT JOIN LATERAL split_tokens(m.source_name, :delimiter) AS material
        ON material.token_no = :material_token
    LEFT JOIN LATERAL split_tokens(m.dest_name, :marker) AS stem ON stem.token_no = 1
"""


def _build_routine_tables(tables: Tables, rules: Rules) -> dict[str, DataFrame]:
    """Build the flattened master data that the routines read, keyed by view name."""
    lookups = Lookups(tables, rules)
    segments = lookups.shift_segments().select(
        "cell", "segment_start", "segment_end", "_shift.*"
    )
    shift_bounds = tables.shift_calendar.select("start_ts", "end_ts")
    return {
        "shift_at_segments": lookup(segments, shift_bounds, "start_ts"),
        "dig_zone_ancestors": resolve_ancestors(tables.units),
        "dig_zone_segments": lookups.zone_segments(entries=False),
    }


def deploy_routines(
    store: Store,
    tables: Tables,
    rules: Rules = DEFAULT_RULES,
    namespace: str = NAMESPACE,
) -> None:
    """Register `shift_at`, `split_tokens` and `dig_zone` in a catalog database.

    Rerun after master data or the calendar changes, or after an interrupted deployment. The data
    is in the store, so every SQL user needs read access to it. Spark resolves table functions only
    in a session's current database. A null argument returns null or no row, and an empty delimiter
    leaves the text unsplit.
    """
    if not namespace.isidentifier():
        raise ValueError(f"{namespace!r} is not a valid database name")
    spark = store.spark
    routine_tables = _build_routine_tables(tables, rules)

    def write_tables(draft: Draft) -> None:
        build_tables_concurrently(
            spark,
            lambda name: draft.replace(name, routine_tables[name]),
            list(routine_tables),
        )

    run_job(store, "deploy", {"flatten_master_data": write_tables})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name in routine_tables:
        (folder,) = store.folders()[name]
        path = qualify_path(spark, folder).replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT * FROM parquet.`{path}`"
        )
    dig_zone_ddl = dig_zone_definition("dig_zone", f"{namespace}.dig_zone", rules)
    for ddl in (
        _SHIFT_AT_DDL.format(namespace=namespace),
        _SPLIT_TOKENS_DDL,
        dig_zone_ddl,
    ):
        spark.sql(f"CREATE OR REPLACE FUNCTION {namespace}.{ddl}")


def deploy_sql_routines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Deploy the routines and apply them to all movements in a fresh Spark session.

    Returns each movement's shift, the material code of its source, the stem of its destination,
    and the dig zone of its stored source unit and shot.
    """
    deploy_routines(
        Store(spark, output_dir), Tables.from_folder(spark, data_dir), rules, namespace
    )
    session = spark.newSession()
    session.catalog.setCurrentDatabase(namespace)
    Tables.from_folder(session, data_dir).movements.createTempView("movements")
    query_params = {
        "code_length": rules.material_code_length,
        "delimiter": rules.token_delimiter,
        "material_token": rules.material_token,
        "marker": rules.alias_marker,
    }
    return session.sql(_APPLY_ROUTINES_SQL, args=query_params)
