SELECT page_id, pulled_at,
       $integer(doc, '/id') AS id,
       $text(doc, '/uid') AS uid,
       $text(doc, '/name') AS name,
       $text(doc, '/currency') AS currency,
       $text(doc, '/descriptor/bilingEmail') AS billing_email,
       $integer(doc, '/descriptor/deviceLimit') AS device_limit,
       $text(doc, '/descriptor/timeZone') AS time_zone,
       $integer(doc, '/devicesStatus/numberOfDevices') AS number_of_devices,
       $integer(doc, '/devicesStatus/numberOfOnlineDevices') AS number_of_online_devices,
       $integer(doc, '/devicesStatus/numberOfOfflineDevices') AS number_of_offline_devices,
       $integer(doc, '/devicesStatus/numberOfOnDemandDevices') AS number_of_on_demand_devices,
       $integer(doc, '/devicesStatus/numberOfManagedDevices') AS number_of_managed_devices,
       'rmm' AS source_product, 'account' AS source_subject, 'api' AS source_origin,
       strftime($utc(pulled_at), '%Y-%m-%d %H:%M:%S') AS utc_extraction_datetime
FROM account_bodies
