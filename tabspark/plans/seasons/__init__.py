"""Team-season jobs: the ETL table, finalist labels and the modeling table."""
