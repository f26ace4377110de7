SELECT is_server, item_no, cycle, release_label, release_model, release_version, service_pack,
       os_release_edition, release_info
FROM parsed_cycles
