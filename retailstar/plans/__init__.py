"""The pipeline's models: bronze typing, silver versions, gold star schema,
checks and reports. Each function maps DataFrames to a DataFrame."""
