import hmac
import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.cleaning.lines import parse_lines
from tallyhouse.plans.cleaning.outliers import flag_outliers
from tallyhouse.plans.governance import masking, queries, retention
from tallyhouse.sources import scratch
from tallyhouse.sources.store import Store
from tallyhouse.sql_specs import load_sql
from tests.comparison import assert_same_rows, run_sql, to_tuples
from tests.support import configured, feed, explain_plan, get_file_mtimes

# Dummy secret for tests only.
SECRET = "not-a-real-secret"


def token(secret, customer_id):
    return (
        None
        if customer_id is None
        else hmac.new(secret.encode(), str(customer_id).encode(), "sha256").hexdigest()
    )


def test_masked_export_replaces_customer_ids_with_tokens(spark, odd_data, tmp_path):
    with configured(spark, {masking.SECRET_CONF_KEY: SECRET}):
        exported = queries.masked_export(spark, odd_data, str(tmp_path))
    valid = run_sql(odd_data, load_sql("valid_sales")).select(
        [*exported.columns[:-1], "customer_id"]
    )
    assert_same_rows(
        exported, [(*line[:-1], token(SECRET, line[-1])) for line in to_tuples(valid)]
    )
    files = list(tmp_path.glob("exports/masked_lines/year=*/month=*/*.parquet"))
    assert files and all(
        pq.read_schema(file).names == exported.columns for file in files
    )


def test_long_secret_is_supported_and_not_exposed_in_query_plan(spark):
    masked = masking.mask_customers(
        spark.range(501, 502).toDF("customer_id"), SECRET * 9
    )
    assert to_tuples(masked) == [(token(SECRET * 9, 501),)]
    assert "5C5C" not in explain_plan(masked, "extended").upper()


def test_masked_export_requires_secret(spark, odd_data, monkeypatch):
    monkeypatch.delenv(masking.SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=masking.SECRET_CONF_KEY):
        queries.masked_export(spark, odd_data)


def test_retention_modifies_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    purchases = [(6, "7"), (7, "7"), (7, None), (7, "8"), (8, "8")]
    raw = feed(
        spark,
        *(
            {"invoice_date": f"2010-{month}-01 00:00:00", "customer_id": customer_id}
            for month, customer_id in purchases
        ),
    )
    store = Store(spark, str(tmp_path))
    deleted_customers = spark.range(7, 8).toDF("customer_id")
    with store.revise() as revision:
        revision.replace(retention.RETAINED_LINES, flag_outliers(parse_lines(raw)))
    purge = partial(retention.enforce_retention, store, 201007, deleted_customers)

    mtimes_before = get_file_mtimes(tmp_path).items()
    assert_same_rows(
        purge(),
        [(2010, 6, 1, 0, 0, 0, 0), (2010, 7, 0, 1, 3, 1, 15), (2010, 8, 0, 0, 1, 1, 5)],
    )
    mtimes_after = get_file_mtimes(tmp_path)
    (unchanged_file,) = (
        name
        for name, _ in mtimes_before & mtimes_after.items()
        if name.endswith(".parquet")
    )
    assert "=201008" in unchanged_file

    assert_same_rows(purge(), [(2010, 7, 0, 0, 3, 1, 15), (2010, 8, 0, 0, 1, 1, 5)])
    assert get_file_mtimes(tmp_path) == mtimes_after

    monkeypatch.setattr(scratch, "_own_folders", set())
    with pytest.raises(PermissionError, match="not made by this run"):
        retention.enforce_retention(store, 201008, deleted_customers)
    retention.enforce_retention(
        Store(spark, str(tmp_path), shutil.rmtree), 201008, deleted_customers
    )
    assert [
        name for name in get_file_mtimes(tmp_path) if name.endswith(".parquet")
    ] == [unchanged_file]
