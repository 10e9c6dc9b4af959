SELECT last_processed_id FROM processing_status ORDER BY id DESC LIMIT 1
