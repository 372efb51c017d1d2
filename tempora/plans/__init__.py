"""Jobs of the form ``job(spark, tables_dir) -> DataFrame``, one per question."""
