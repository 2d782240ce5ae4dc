"""Pseudonymised export for external analysts, with customer ids replaced by deterministic tokens."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import hmac_pads, hmac_sha256
from tallyhouse.sources.table import Table, create_local_dataframe

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.tallyhouse.masking.secret"
SECRET_ENV_VAR = "TALLYHOUSE_MASKING_SECRET"

_SCHEMA = """source_row_number bigint, invoice_no string, stock_code string, invoice_ts timestamp_ntz, quantity int,
    line_amount decimal(29,4), country string, customer_token string, year int, month int"""


def get_masking_secret(spark: SparkSession) -> str:
    """Return the secret from the Spark config, falling back to the environment. Empty if neither is set."""
    return spark.conf.get(SECRET_CONF_KEY, "") or os.environ.get(SECRET_ENV_VAR, "")


def mask_customers(lines_df: DataFrame, secret: str) -> DataFrame:
    """Replace ``customer_id`` with ``customer_token``, its HMAC-SHA-256. Anonymous lines get a null token."""
    if not secret:
        raise ValueError(
            f"Masking needs a secret: set {SECRET_CONF_KEY} or {SECRET_ENV_VAR}."
        )
    # Pass the HMAC pads as data, because literals would be exposed in query plans and event logs.
    pads = create_local_dataframe(
        lines_df.sparkSession,
        [{"pads": hmac_pads(secret.encode())}],
        "pads array<binary>",
    ).scalar()
    token = hmac_sha256(F.col("customer_id").cast("string"), pads[0], pads[1])
    return lines_df.withColumn("customer_token", token).drop("customer_id")


def export_masked(lines_df: DataFrame, export_dir: str, secret: str) -> DataFrame:
    """Write masked lines partitioned by year and month, and return the written data."""
    partition_cols = {"year": F.year("invoice_ts"), "month": F.month("invoice_ts")}
    path = f"{export_dir}/masked_lines"
    table = Table(
        lines_df.sparkSession,
        path,
        _SCHEMA,
        tuple(partition_cols),
        options={"compression": "zstd"},
    )
    return (
        table.replace(mask_customers(lines_df, secret).withColumns(partition_cols))
        .read()
        .drop(*partition_cols)
    )
