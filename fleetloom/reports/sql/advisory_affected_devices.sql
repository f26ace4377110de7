SELECT uid, site_uid, hostname, d.os_build, release_name AS ended_release,
       p.os_build AS ended_build, support_date
FROM newest_devices d
JOIN lifecycle_build_picks p ON p.os_number = d.release_info AND p.list_name = 'eol'
WHERE deleted IS NOT TRUE AND os_type = 'Microsoft' AND NOT is_server
  AND regexp_full_match(p.os_build, '\d+\.\d+\.\d+')
  AND try(string_split(d.os_build, '.')::HUGEINT[] <= string_split(p.os_build, '.')::HUGEINT[])
