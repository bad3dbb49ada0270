-- Merging into an empty object leaves out the null fields.
SELECT json_merge_patch('{}', to_json(stored))::VARCHAR AS value
FROM (SELECT * EXCLUDE (uf), uf FROM bronze) stored
