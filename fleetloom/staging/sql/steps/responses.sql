-- All paged responses; doc is null unless the page is readable.
SELECT * EXCLUDE (body),
       if(http_status = 200, $object(body), NULL) AS doc,
       $text(doc, '/pageDetails/nextPageUrl') AS next_url,
       json_extract(json_extract(doc, '/' || array_name), '$[*]') AS items
FROM (
    SELECT 'device_pages' AS source, 'devices' AS array_name, * FROM device_pages
    UNION ALL BY NAME
    SELECT 'site_pages' AS source, 'sites' AS array_name, * FROM site_pages
    UNION ALL BY NAME
    SELECT 'variable_pages' AS source, 'variables' AS array_name, * FROM variable_pages
)
