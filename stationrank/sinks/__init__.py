"""Where results go: Parquet tables in a catalog database, and JDBC tables."""
