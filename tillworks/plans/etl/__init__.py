"""ETL pipelines, run as a single job or as three stages with intermediate CSV files."""
