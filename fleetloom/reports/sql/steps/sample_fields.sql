SELECT alert_uid, field.id AS place, field.key,
       if(field.type = 'VARCHAR', field.value ->> '$', NULL) AS content
FROM newest_alerts, json_each(samples) field
