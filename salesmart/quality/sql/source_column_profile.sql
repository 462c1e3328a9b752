SELECT * FROM profiled_columns
