"""End-to-end jobs.  Each query function takes ``(spark, root)``, reads the
tables it needs from ``root`` and returns a DataFrame; jobs that write tables
return what they read back.  Reference SQL (DuckDB dialect, tables as views
under their names) sits beside the query it states, for tests."""
