"""Sources and sinks: the Parquet feed tables, landed CSV extracts, the rate series, CSV exports."""
