"""Complete jobs. Each takes ``(spark, tables_dir)``, reads its tables from ``tables_dir``
(``None`` reads them from the session catalog), and returns its result as a DataFrame; jobs with
an output folder write it below ``spark.checkpoint.dir`` first and return what they wrote."""
