SELECT * EXCLUDE (result) REPLACE (
    regexp_extract_all(result, 'HResult[\s\pZ]+:[\s\pZ](\p{Nd}+x[\pL\pN_]+)\n', 1)[1] AS hresult
)
FROM unpacked_activity
WHERE category = 'job'
