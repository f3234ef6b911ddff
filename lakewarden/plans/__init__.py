"""Jobs that read lake tables, apply operators, publish the results and return a report.

Each job takes ``(spark, data_dir)``. Jobs that read or write state also take a ``work_dir``; see
`lakewarden.lake.Lake`.
"""
