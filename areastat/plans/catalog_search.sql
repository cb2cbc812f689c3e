-- Datasets whose table name or description contains 'GDP', ignoring case.
SELECT dataset, table_name, description FROM dataset_catalog
WHERE contains(lower(description), lower('GDP')) OR contains(lower(table_name), lower('GDP'))
