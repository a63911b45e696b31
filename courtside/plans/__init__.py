"""The jobs: one function per published query, each taking (spark, data_dir)."""
