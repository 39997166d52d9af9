"""Data I/O: schemas, CSV files, the input folder and tables persisted by jobs."""
