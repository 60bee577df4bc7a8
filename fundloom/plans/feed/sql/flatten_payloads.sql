-- Every field of every element. DuckDB writes bare numbers in their shortest form.
SELECT fetch_id, scheme_code, element_no, unnest(json_keys(element)) AS field,
    unnest(json_extract_string(element, '$.*')) AS value
FROM feed_elements
