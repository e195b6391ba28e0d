"""Table maintenance: compaction, retention and incremental refresh."""
