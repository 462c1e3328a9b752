SELECT table_name, f FROM csv_verdicts WHERE has_width AND has_types
