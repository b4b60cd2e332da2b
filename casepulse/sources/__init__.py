"""Reading and writing: lake tables, broker topics, log files, CSV reports and databases."""
