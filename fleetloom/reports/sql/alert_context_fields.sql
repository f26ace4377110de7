SELECT alert_uid, field.key AS context_key,
       if(field.key = '@class', 'alert_context_class', lower(regexp_replace(regexp_replace(
           'alert_context_' || upper(field.key[1]) || field.key[2:], '([^A-Z])([A-Z])', '\1_\2', 'g'
       ), '_+', '_', 'g'))) AS column_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       if(json_type = 'string', nullif(field.value ->> '$', 'nan'), NULL) AS text_value,
       if(json_type = 'number', field.value, NULL)::DOUBLE AS number_value,
       if(json_type = 'boolean', field.value, NULL)::BOOLEAN AS flag_value,
       if(json_type IN ('array', 'object'), field.value::VARCHAR, NULL) AS nested_value
FROM newest_alerts, json_each(doc) field
