-- uses: judged_messages
SELECT DISTINCT log_offset, log_partition, feed, reason, record_value FROM judged_messages WHERE reason IS NOT NULL
