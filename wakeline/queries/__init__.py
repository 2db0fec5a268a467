"""Entry points for all jobs and reports. Each takes `(spark, data_dir)`, where `data_dir` contains the input tables.

Jobs that write data accept an `output` folder. If it is omitted, they use scratch storage that lasts for the lifetime
of the application.
"""
