"""Compare replayed corrections with a fresh load of the corrected feed."""

from collections import Counter
from operator import itemgetter
from tallyhouse.plans.incremental import quarantine_replay as tables
from tallyhouse.plans.incremental.quarantine_replay import CorrectableSalesStore
from tallyhouse.plans.incremental.queries import quarantine_replay
from tallyhouse.sources.inputs import RAW_COLUMNS
from tallyhouse.sql_specs import load_sql
from tests.comparison import run_sql, to_tuples
from tests.support import feed, make_input_df, read_rows, parse_utc, write_input

SQL_SPECS_BY_OUTCOME = {
    "RELEASED": (tables.VALID, "dedupe_keep_first"),
    "DUPLICATE": (tables.DUPLICATES, "duplicate_sales"),
    "REJECTED": (tables.INVALID, "invalid_sales"),
}


def write_expected_corrected_feed(data_dir, output_dir):
    """Write the corrected feed and return its directory and the number of corrected columns per rejected line."""
    rejected_ids = set(
        run_sql(data_dir, load_sql("invalid_sales"))["source_row_number"].to_pylist()
    )
    lines = {
        line["source_row_number"]: line for line in read_rows(data_dir, "invoice_feed")
    }
    corrected_cells = set()
    for correction in sorted(
        read_rows(data_dir, "line_corrections"),
        key=itemgetter("corrected_at", "correction_id"),
    ):
        if (
            correction["source_row_number"] in rejected_ids
            and correction["column_name"] in RAW_COLUMNS
        ):
            lines[correction["source_row_number"]][correction["column_name"]] = (
                correction["new_value"]
            )
            corrected_cells.add(
                (correction["source_row_number"], correction["column_name"])
            )
    column_counts = Counter(row_id for row_id, _ in corrected_cells)
    return write_input(output_dir, "invoice_feed", list(lines.values())), {
        i: column_counts[i] for i in rejected_ids
    }


def test_released_line_supersedes_later_duplicate_without_rewriting_other_months(
    spark, tmp_path
):
    sales_store = CorrectableSalesStore(spark, str(tmp_path))
    sales_store.load(
        feed(spark, {"quantity": "two"}, {}, {"invoice_date": "2011-01-10 10:00:00"})
    )
    january_partition = sales_store.store.current().months(tables.VALID)[201101]
    correction = dict(
        correction_id=1, source_row_number=1, column_name="quantity", new_value="2"
    )
    sales_store.replay(
        make_input_df(
            spark,
            "line_corrections",
            [{**correction, "corrected_at": parse_utc("2012-01-01")}],
        )
    )
    assert to_tuples(sales_store.outcomes().drop("invoice_ts")) == [
        (1, 1, "RELEASED", None, 5, 1, 5)
    ]
    assert to_tuples(
        sales_store.read(tables.DUPLICATES).select("source_row_number")
    ) == [(2,)]
    assert sales_store.store.current().months(tables.VALID)[201101] == january_partition
