"""Table schemas, typed reads and writes, table versions, and the intake and queue codecs."""
