"""Default configuration values."""

from datetime import timedelta

# Minimum similarity score (0-100) for two names to count as likely duplicates.
THRESHOLD = 85.0
# Number of top-ranked match candidates per record, including the record itself.
MATCH_LIMIT = 100
# Records per batch when a table is matched in batches.
BATCH_SIZE = 200_000
# Batches run in parallel and are checkpointed after about this many records. Increase for large clusters.
ROWS_PER_CHECKPOINT = 2_000_000
# Approximate records per id-range partition of stored records and pairs. Updates rewrite whole partitions.
RECORDS_PER_PARTITION = 500_000
# Partitions in the stored name index. Looking up a new name reads about twenty. Increase for large name sets.
INDEX_PARTITIONS = 32
# Number of concurrent requests to the naming model.
MODEL_CONCURRENCY = 10
# Model responses are checkpointed after this many, which limits the paid requests lost on failure.
SUGGESTIONS_PER_BATCH = 5_000
# The batch size doubles after a batch faster than this, so that checkpointing does not slow down a fast model.
SHORT_BATCH_DURATION = timedelta(seconds=30)
# Match exports that exceed the spreadsheet row limit are compressed with gzip.
MAX_UNCOMPRESSED_EXPORT_ROWS = 1 << 20
# Two line items with the same amount that arrive within this window may be duplicate entries of one payment.
DUPLICATE_ENTRY_WINDOW = timedelta(days=7)
