-- The pieces are the well-formed fields; a line is sound if together they make up all of it.
SELECT file_name, file_kind, line_no, line_id,
    CASE
        WHEN line_no = 1 OR trim(line_text, E' \t') = '' THEN 'skipped'
        WHEN array_to_string(pieces, '') = line_text || ',' AND len(pieces) = CASE file_kind
            WHEN 'sales_fact' THEN 10 WHEN 'customer' THEN 6
            WHEN 'product' THEN 3 WHEN 'product_category' THEN 14 END THEN 'loaded'
        ELSE 'rejected'
    END AS outcome,
    [nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '')
        FOR text IN [trim(left(piece, -1), E' \t') FOR piece IN pieces]] AS fields
FROM (
    SELECT *, regexp_extract_all(
        line_text || ',', '[ \t]*(?:"(?:[^"]|"")*"[ \t]*|[^", \t][^,]*)?,') AS pieces
    FROM staged_csv_lines
)
