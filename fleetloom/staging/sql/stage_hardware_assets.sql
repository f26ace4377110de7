WITH filled AS (SELECT *, [nullif(field, '') FOR field IN fields] AS f FROM asset_fields)
SELECT export_id, pulled_at, account_uid,
       f[1] AS id, f[2] AS name, f[3] AS client, f[4] AS serial, f[5] AS type,
       f[6] AS manufacturer, f[7] AS model, f[8] AS user_name, f[9] AS assigned_to,
       $date(f[10]) AS purchased,
       $date(f[11]) AS expires,
       CASE lower(f[12]) WHEN 'true' THEN true WHEN 'false' THEN false END AS has_initiative,
       CASE lower(f[13]) WHEN 'true' THEN true WHEN 'false' THEN false END AS renewal_available,
       try_cast(if(regexp_full_match(f[14], '-?\d+'), f[14], NULL) AS BIGINT) AS memory_gb,
       try_cast(if(regexp_full_match(f[15], '-?\d+(\.\d+)?'), f[15], NULL) AS DECIMAL(18, 2))
           AS cost,
       f[16] AS tags,
       nullif(trim(split_part(f[16], ';', 1), ' '), '') AS first_tag,
       f[17] AS notes
FROM filled
