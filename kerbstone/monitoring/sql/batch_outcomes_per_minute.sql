SELECT minute, sum(successes)::BIGINT AS successful_batches, sum(failures)::BIGINT AS failed_batches
FROM table_minutes
GROUP BY minute
