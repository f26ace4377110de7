SELECT d.*,
       (SELECT min(eol_date)
        FROM stage_os_lifecycle r
        WHERE r.os_build = d.os_build AND r.is_server = d.is_server
          AND r.release_info = d.release_info AND r.os_release_edition = d.os_release_edition
          AND r.os_is_lts = d.os_is_lts) AS eol_date
FROM newest_devices d
