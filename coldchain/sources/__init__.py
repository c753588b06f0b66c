"""Reading feeds and writing stored tables, CSV files and result bundles."""
