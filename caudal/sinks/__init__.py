"""Writers: a versioned table store with atomic multi-table commits, staging and rejects
tables, and the append-only audit log."""
