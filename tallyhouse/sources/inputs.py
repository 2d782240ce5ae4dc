"""Input tables and their declared schemas. Each is stored in the data folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sizing import repartition_small_scan
from tallyhouse.sources.table import zstd

# The source file header, and the corresponding column names used from the raw layer onward.
SOURCE_HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
RAW_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
RAW_FIELDS = ", ".join(f"{name} string" for name in RAW_COLUMNS)
RAW_SCHEMA = f"source_row_number bigint, {RAW_FIELDS}"

# Parquet options for raw and typed lines. With the default limits, a large catalogue overflows the dictionary.
LINE_ENCODING = {
    **zstd(
        9,
        plain=(
            "source_row_number",
            "invoice_no",
            "invoice_date",
            "invoice_ts",
            "customer_id",
        ),
    ),
    "parquet.dictionary.page.size": str(16 << 20),
    "parquet.page.size": str(8 << 20),
    "parquet.page.row.count.limit": str(1 << 18),
}

SCHEMAS = {
    "invoice_feed": f"{RAW_SCHEMA}, arrived_at timestamp",
    "source_files": "file_id bigint, source_path string, delivered_at timestamp, file_content binary",
    "control_totals": """total_id bigint, invoice_no string, declared_lines bigint, declared_amount decimal(18,4),
        sent_at timestamp""",
    "product_master": """change_id bigint, stock_code string, description string, category string,
        list_price decimal(18,4), effective_at timestamp_ntz, recorded_at timestamp""",
    "customer_master": """change_id bigint, customer_id string, change_type string, country string, segment string,
        same_as string, effective_at timestamp_ntz, recorded_at timestamp""",
    "run_events": """event_id bigint, run_id string, status string, event_at timestamp, source_hash string,
        source_path string, file_bytes bigint, raw_rows bigint, clean_rows bigint, rejected_rows bigint,
        duplicate_rows bigint, error_message string""",
    "check_history": """run_id string, check_name string, severity string, observed_value double, threshold string,
        passed boolean, checked_at timestamp""",
    "version_registry": """source_hash string, archived_path string, file_bytes bigint, first_seen_at timestamp,
        last_processed_at timestamp""",
    "lineage_edges": """run_id string, target_object string, source_object string, transformation string,
        recorded_at timestamp""",
    "line_corrections": """correction_id bigint, source_row_number bigint, column_name string, new_value string,
        corrected_at timestamp""",
}

# Unique repartition keys for tables whose rows are expensive to parse.
_REPARTITION_KEYS = {"invoice_feed": "source_row_number", "source_files": "file_id"}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single file or a folder of files."""
    df = spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))
    return (
        repartition_small_scan(df, _REPARTITION_KEYS[name])
        if name in _REPARTITION_KEYS
        else df
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    # A plain path must be a folder, but a glob pattern can also match a single file.
    pattern = input_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
