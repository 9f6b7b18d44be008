"""Pipeline stages that write tables and reports from DataFrames, and their orchestration."""
