SELECT page_id, item_no, pulled_at,
       $integer(item, '/id') AS id,
       $text(item, '/uid') AS uid,
       $text(item, '/accountUid') AS account_uid,
       $text(item, '/name') AS name,
       $text(item, '/description') AS description,
       $text(item, '/notes') AS notes,
       $flag(item, '/onDemand') AS on_demand,
       $flag(item, '/splashtopAutoInstall') AS splashtop_auto_install,
       $text(item, '/proxySettings/host') AS proxy_host,
       if($text(item, '/proxySettings/password') != '', '*****', NULL) AS proxy_password,
       $text(item, '/proxySettings/type') AS proxy_type,
       $integer(item, '/proxySettings/port') AS proxy_port,
       $text(item, '/proxySettings/username') AS proxy_username,
       $integer(item, '/devicesStatus/numberOfDevices') AS number_of_devices,
       $integer(item, '/devicesStatus/numberOfOnlineDevices') AS number_of_online_devices,
       $integer(item, '/devicesStatus/numberOfOfflineDevices') AS number_of_offline_devices,
       $text(item, '/autotaskCompanyName') AS autotask_company_name,
       $text(item, '/autotaskCompanyId') AS autotask_company_id,
       $text(item, '/portalUrl') AS portal_url
FROM response_items
WHERE source = 'site_pages'
