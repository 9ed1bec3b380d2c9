"""Reads of the raw feed tables with declared schemas.

Declaring the schema keeps the read independent of file metadata and lets
the Parquet scan prune columns and push filters before any row reaches a
task.  ``received_at``-style arrival times carry no zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEASURES = (
    "precip_total_mm",
    "temp_max_c",
    "temp_mean_c",
    "temp_min_c",
    "humidity_mean_pct",
    "wind_mean_ms",
)

SCHEMAS = {
    "case_notifications": (
        "nu_notific bigint, source_file string, dt_notific string, dt_sin_pri string, "
        "id_municip string, cs_sexo string, classi_fin string, received_at timestamp_ntz, obs string"
    ),
    "weather_files": "file_name string, header string, station_name string, uploaded_at timestamp_ntz",
    "weather_uploads": "upload_id bigint, file_name string, uploaded_at timestamp_ntz, content string",
    "weather_readings": (
        "file_name string, line_no int, data_medicao string, "
        + ", ".join(f"{m} string" for m in MEASURES)
    ),
    "municipalities": (
        "codigo_ibge bigint, nome string, uf string, populacao bigint, ips_geral double, "
        "saneamento_pct string, leitos_por_mil double, mortalidade_infantil string"
    ),
    "forecast_requests": (
        "request_id string, submitted_at timestamp_ntz, ibge_code string, "
        "csv_file_name string, recent_cases array<string>"
    ),
    "request_readings": (
        "request_id string, line_no int, data_medicao string, "
        + ", ".join(f"{m} string" for m in MEASURES)
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
