SELECT DISTINCT table_name FROM declared_columns
WHERE table_name NOT IN ('geolocation', 'category_translation')
