-- Paged and archived records side by side; only paged ones have a page_id.
SELECT page_id, item_no, pulled_at, account_uid,
       $integer(item, '/id') AS id,
       $text(item, '/uid') AS uid,
       $text(item, '/siteUid') AS site_uid,
       $text(item, '/siteName') AS site_name,
       $text(item, '/hostname') AS raw_hostname,
       $text(item, '/operatingSystem') AS operating_system,
       $text(item, '/webRemoteUrl') AS web_remote_url,
       $flag(item, '/rebootRequired') AS reboot_required,
       $flag(item, '/online') AS online,
       $flag(item, '/deleted') AS deleted,
       $integer(item, '/lastSeen') AS seen_ms,
       $integer(item, '/lastReboot') AS reboot_ms,
       $integer(item, '/lastAuditDate') AS audit_ms,
       $integer(item, '/creationDate') AS creation_ms,
       $text(item, '/deviceType/category') AS category,
       $text(item, '/deviceType/type') AS type,
       $text(item, '/antivirus/antivirusStatus') AS raw_antivirus_status,
       $text(item, '/patchManagement/patchStatus') AS raw_patch_status,
       $integer(item, '/patchManagement/patchesApprovedPending') AS patches_approved_pending,
       $integer(item, '/patchManagement/patchesInstalled') AS patches_installed,
       $text(item, '/udf/udf1') AS serial,
       $text(item, '/udf/udf10') AS local_timezone
FROM response_items
WHERE source = 'device_pages'
UNION ALL
SELECT DISTINCT NULL, NULL, pulled_at, account_uid, id, uid, site_uid, site_name, hostname,
       operating_system, web_remote_url, reboot_required, online, deleted,
       last_seen, last_reboot, last_audit_date, creation_date,
       device_type.category, device_type.type, antivirus.antivirus_status,
       patch_management.patch_status, patch_management.patches_approved_pending,
       patch_management.patches_installed, udf.udf1, udf.udf10
FROM device_snapshots
