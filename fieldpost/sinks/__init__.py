"""Writers for the outbox, workbooks, mail files, CSV exports and incremental batch tables."""
