"""Writers: idempotent file commits, JDBC append and keyed upsert, keyed topic records."""
