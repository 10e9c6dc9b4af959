"""Test helpers for DataFrame assertions, synthetic deliveries and job failure injection."""

from collections import Counter
from datetime import UTC, datetime, timedelta


def collect_rows(df):
    """Collect the rows as tuples, with timestamps in UTC regardless of the local time zone."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_df_rows(df, expected):
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    assert_rows_equal(collect_rows(df), expected)


def assert_rows_equal(actual, expected):
    """Assert that the rows match, ignoring order, counting duplicates and rounding floats to 9 decimals."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"


def make_deliveries_df(spark, files, role_columns=("i", "source", "supplier_name")):
    """Build one customer's deliveries from ``(path, text)`` pairs, with ids from 0 and received one second apart."""
    start = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (
            file_id,
            path,
            "acme",
            "cards",
            *role_columns,
            start + timedelta(seconds=file_id),
            text.encode(),
        )
        for file_id, (path, text) in enumerate(files)
    ]
    columns = "file_id path customer project id_column source_column name_column received_at content"
    return spark.createDataFrame(rows, columns.split())


def fail_after_batches(job, num_batches):
    """Patch a job to fail after writing the pairs of ``num_batches`` batches, before it saves that checkpoint."""
    original_save = job.save_checkpoint

    def save_or_fail(checkpoint):
        if checkpoint.next_batch_no >= num_batches:
            raise InterruptedError
        original_save(checkpoint)

    job.save_checkpoint = save_or_fail
    return job


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value
