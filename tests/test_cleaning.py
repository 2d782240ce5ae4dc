from decimal import Decimal
from itertools import zip_longest
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.cleaning import lines
from tallyhouse.plans.cleaning.outliers import flag_outliers
from tallyhouse.sources.inputs import RAW_COLUMNS
from tests import by_hand
from tests.comparison import assert_same_rows, to_sorted_tuples, to_tuples
from tests.support import configured, feed

# Synthetic test values, including deliberately malformed ones.
NUMBERS = [
    *"6 +6 -6 006 6.0 6.5 -6.5 7.5 0.4 0.5 -0.0 5. .5 1e2 1E+2 15e-1 0e99 1e-999999999 1e999999999999".split(),
    *"2147483647 2147483647.5 -2147483648 -2147483648.4 -2147483649 20.00005 -0.00004 -0.00005".split(),
    *"99999999999999.9999 99999999999999.99995 9223372036854775807 -9223372036854775808 9007199254740993".split(),
    *". + - e5 1e 1,200 1_000 0x10 12d 12f NaN Infinity --1 1.2.3 ٣ １".split(),
    *(
        " 7 ",
        "7\t",
        "\t7",
        "7\n",
        "1 2",
        "",
        " ",
        None,
        "0." + "3" * 400,
        "9" * 400,
        "0" * 400 + "1",
    ),
]
TIMESTAMPS = [
    *(
        "2011-03-04 09:15:00",
        " 2011-3-4 9:5:0 ",
        "2012-02-29 23:59:59",
        "2011-03-13 02:30:00",
        "1500-01-01 00:00:00",
    ),
    *(
        "2011-02-29 00:00:00",
        "2011-03-04 24:00:00",
        "2011-03-04 09:15:60",
        "0000-01-01 00:00:00",
        "2011-13-01 0:0:0",
    ),
    *(
        "2011-03-04",
        "2011-03-04T09:15:00",
        "2011-03-04 09:15:00.5",
        "2011-03-04 09:15:00Z",
        "2011-03-04 09:15:00\n",
    ),
    *("2011-03-04  09:15:00", "11-03-04 09:15:00", "12/1/2010 8:26", "now", "", None),
]
TEXTS = [
    " a1 ",
    "c100",
    "\tx",
    " x",
    "Straße",
    "ﬁne",
    "ıi",
    "синий",
    "a\nb",
    "NULL",
    "",
    "   ",
    None,
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_matches_reference_regardless_of_ansi_mode(spark, as_if_large, ansi):
    records = [
        [text, text, text, number, timestamp, number, number, text]
        for number, timestamp, text in zip_longest(NUMBERS, TIMESTAMPS, TEXTS)
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = lines.parse_lines(
            feed(spark, *(dict(zip(RAW_COLUMNS, record)) for record in records))
        )
        actual = to_tuples(
            parsed_df.orderBy(lines.ROW_NUMBER).select(*lines.BUSINESS_COLUMNS)
        )
    assert actual == [tuple(by_hand.typed(record)) for record in records]


def test_credit_note_preserves_quantity_sign(spark):
    raw_df = feed(
        spark,
        {"invoice_no": "c7"},
        {"quantity": "-2"},
        {"invoice_no": None, "quantity": "x"},
    )
    actual = to_tuples(
        lines.parse_lines(raw_df)
        .orderBy(lines.ROW_NUMBER)
        .select("transaction_type", "line_amount")
    )
    assert actual == [("RETURN", 5), ("RETURN", -5), ("SALE", None)]


def test_rejection_reason_lists_all_failed_rules_in_order(spark):
    multiple_errors = {
        "invoice_no": None,
        "stock_code": " ",
        "quantity": "0.4",
        "invoice_date": "",
        "unit_price": "-5",
    }
    unparseable = {"quantity": "many", "unit_price": "free"}
    valid_edge_case = {
        "description": None,
        "quantity": "-1",
        "unit_price": "0",
        "customer_id": "guest",
    }
    invalid_df = lines.filter_invalid_lines(
        lines.parse_lines(feed(spark, multiple_errors, unparseable, valid_edge_case))
    )
    assert to_sorted_tuples(
        invalid_df.select(lines.ROW_NUMBER, "rejection_reason")
    ) == [
        (
            1,
            "missing_invoice;missing_stock_code;zero_quantity;invalid_invoice_date;negative_unit_price",
        ),
        (2, "invalid_quantity;invalid_unit_price"),
    ]


def test_supports_custom_validation_rules(spark):
    rules = {**lines.validation_rules(), "anonymous": F.col("customer_id").isNull()}
    parsed_df = lines.parse_lines(feed(spark, {}, {"customer_id": None}))
    assert to_tuples(
        lines.filter_invalid_lines(parsed_df, rules).select("rejection_reason")
    ) == [("anonymous",)]
    assert to_tuples(
        lines.filter_accepted_lines(parsed_df, rules).select(lines.ROW_NUMBER)
    ) == [(1,)]


def test_deduplicates_only_valid_lines_after_parsing(spark):
    reformatted = {
        "stock_code": " a1",
        "quantity": "2.0",
        "unit_price": "25e-1",
        "customer_id": "501",
    }
    anonymous = {"customer_id": None}
    invalid = {"quantity": "0"}
    parsed_df = lines.parse_lines(
        feed(
            spark,
            {},
            reformatted,
            {"country": "FRANCE"},
            anonymous,
            anonymous,
            invalid,
            invalid,
        )
    )
    accepted_df = lines.filter_accepted_lines(parsed_df)
    deduplicated_df = lines.deduplicate_lines(accepted_df)
    assert_same_rows(deduplicated_df.select(lines.ROW_NUMBER), [(1,), (3,), (4,)])
    duplicates_df = lines.find_duplicate_lines(
        accepted_df, lines.deduplicate_with_counts(accepted_df)
    )
    assert_same_rows(duplicates_df.select(lines.ROW_NUMBER), [(2,), (5,)])
    assert to_tuples(
        lines.count_outcomes(lines.deduplicate_with_counts(parsed_df))
    ) == [(7, 3, 2, 2)]


def test_finds_all_duplicates_for_any_group_size(spark, either_plan):
    random = Random(4)
    sizes = [size for size in (1, 2, 3, 4, 5, 60) for _ in range(size)]
    rows = list(zip(random.sample(range(-(2**61), 2**61), len(sizes)), sizes))
    accepted_df = lines.parse_lines(
        feed(
            spark,
            *(
                {lines.ROW_NUMBER: row_number, "quantity": str(size)}
                for row_number, size in rows
            )
        )
    )
    first_row_numbers = {
        min(row_number for row_number, group_size in rows if group_size == size)
        for size in sizes
    }
    duplicates_df = lines.find_duplicate_lines(
        accepted_df, lines.deduplicate_with_counts(accepted_df)
    )
    assert_same_rows(
        duplicates_df.select(lines.ROW_NUMBER, "quantity"),
        [row for row in rows if row[0] not in first_row_numbers],
    )


@pytest.mark.parametrize("count", [1, 101, 250])
def test_flags_outliers_above_interpolated_percentile(spark, either_plan, count):
    quantities = [-(2**31), *((i * 7) % 200 - 90 for i in range(1, count))]
    prices = [Decimal(i * i % 1013) / 8 for i in range(count)]
    raw_df = feed(
        spark,
        *(
            {"quantity": str(quantity), "unit_price": str(price)}
            for quantity, price in zip(quantities, prices)
        )
    )
    flagged_df = (
        flag_outliers(lines.parse_lines(raw_df))
        .orderBy(lines.ROW_NUMBER)
        .select("quantity_outlier", "price_outlier")
    )
    measures = np.abs(np.array([quantities, prices], dtype=float)).T
    assert to_tuples(flagged_df) == list(
        map(tuple, measures > np.percentile(measures, 99, axis=0))
    )
