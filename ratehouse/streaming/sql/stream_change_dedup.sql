-- uses: change_envelopes_unwrap
SELECT DISTINCT * EXCLUDE (log_offset, log_partition, feed) FROM change_envelopes_unwrap
