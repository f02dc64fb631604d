"""Sources and sinks: Parquet, delimited text and feed lines, reports, column-name files."""
