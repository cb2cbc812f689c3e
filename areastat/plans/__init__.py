"""The jobs: one function (spark, data_dir, ...) -> DataFrame per result."""
