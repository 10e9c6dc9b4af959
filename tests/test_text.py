from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from namelink.functions.text import normalize_name, normalize_or_null
from namelink.functions.values import id_problem, pair_count, parse_amount, parse_id
from namelink.operators.staging import snake_case, table_name
from tests.support import assert_df_rows


def assert_column_transform(spark, transform, cases, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    assert_df_rows(input_df.select("value", transform(col("value"))), cases.items())


CLEANING_CASES = {
    "Ana Kovac42": "ana kovac",
    "Lou-Ellen D'Arcy": "lou ellen d arcy",
    "  NORTH  gate  009  ": "north gate",
    "odd!@#marks": "odd marks",
    "P2S INC": "ps inc",
    "R&D": "r d",
    "a_b": "a_b",
    "m² ٣": "m²",
    "ΟΔΟΣ Α": "οδος α",
    "Cafe\u0301s": "cafe s",
    "CAFÉ\u00a0\t𐐀": "café 𐐨",
    "007": "",
    "": "",
    None: "",
}


def test_name_normalization(spark):
    assert_column_transform(spark, normalize_name, CLEANING_CASES)
    assert_column_transform(
        spark,
        normalize_or_null,
        {raw: cleaned or None for raw, cleaned in CLEANING_CASES.items()},
    )


def test_amount_parsing(spark):
    valid_amounts = {
        "$1,204.50 ": "1204.50",
        "17.3": "17.30",
        "($8.00)": "-8",
        "-$8": "-8",
        "9" * 15: "9" * 15,
    }
    invalid_amounts = dict.fromkeys(
        [
            "N/A",
            " $-   ",
            "1.2E+05",
            "1.234",
            "(-3)",
            "(3",
            ".5",
            "5\n",
            "9" * 16,
            "",
            None,
        ]
    )
    assert_column_transform(
        spark,
        parse_amount,
        {raw: Decimal(value) for raw, value in valid_amounts.items()} | invalid_amounts,
    )


def test_id_parsing_and_validation(spark):
    valid_ids = {
        " 007 ": 7,
        "+7": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid_ids = {
        None: "missing",
        "  ": "missing",
        "41.0": "not_integer",
        "\t7": "not_integer",
        str(2**63): "out_of_range",
    }
    assert_column_transform(spark, parse_id, valid_ids | dict.fromkeys(invalid_ids))
    assert_column_transform(spark, id_problem, invalid_ids | dict.fromkeys(valid_ids))


def test_headers_are_converted_to_snake_case(spark):
    cases = {
        "Category": "category",
        " Spend ": "_spend",
        "SET ID": "s_e_t _i_d",
        "ÉtéTotal\u00a0": "été_total",
        " ": "",
    }
    assert_column_transform(spark, snake_case, cases)


def test_table_names_use_utc_during_ambiguous_dst_hour(spark):
    cases = {
        datetime(
            2024, 4, 6, hour, 30, 5, 999_999, UTC
        ): f"acme_cards_source_20240406_{hour}3005"
        for hour in (13, 14)
    }
    assert_column_transform(
        spark,
        lambda timestamp: table_name(lit("acme"), lit("cards"), timestamp),
        cases,
        "timestamp",
    )


def test_pair_count_is_exact_for_billions_of_records(spark):
    assert_column_transform(
        spark,
        pair_count,
        {0: 0, 1: 0, 101: 5050, 4_000_000_001: 8_000_000_002_000_000_000},
        "bigint",
    )
