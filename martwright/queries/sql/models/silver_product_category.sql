SELECT * EXCLUDE (record_id) FROM category_versions WHERE record_id IS NULL
