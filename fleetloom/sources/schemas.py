"""Declared schemas of the landed tables.

A pull is one run of an extract: ``pulled_at`` is its timestamp and ``account_uid`` identifies the
service provider it ran for. A site is one of that provider's clients.
"""

CUSTOM_FIELDS = [f"udf{number}" for number in range(1, 31)]

_RESPONSE_SCHEMA = "page_id bigint, pulled_at timestamp, account_uid string, http_status int, body string"
_PAGE_SCHEMA = f"{_RESPONSE_SCHEMA}, page_no int, page_url string"

LANDED_SCHEMAS = {
    "account_pages": _RESPONSE_SCHEMA,
    "device_pages": _PAGE_SCHEMA,
    "site_pages": _PAGE_SCHEMA,
    "variable_pages": f"{_PAGE_SCHEMA}, site_uid string",
    "asset_exports": "export_id bigint, pulled_at timestamp, account_uid string, csv_text string",
    "lifecycle_feeds": "product string, pulled_at timestamp, body string",
    "activity_logs": """
        id string, pulled_at timestamp, entity string, category string, action string,
        date_s bigint, site struct<id: bigint, name: string>, device_id bigint, hostname string,
        user_info struct<id: bigint, user_name: string>, details string,
        has_std_out boolean, has_std_err boolean""",
    "alert_feed": """
        alert_uid string, pulled_at timestamp, account_uid string, feed string, page_no int,
        priority string, diagnostics string, resolved boolean, resolved_by string,
        resolved_on bigint, muted boolean, ticket_number string, timestamp_ms bigint,
        alert_context string,
        response_actions array<struct<action_time: bigint, action_type: string,
            description: string, action_reference: string, action_reference_int: string>>,
        autoresolve_mins bigint,
        alert_source_info struct<device_uid: string, device_name: string, site_uid: string,
            site_name: string>,
        alert_monitor_info struct<creates_ticket: boolean, sends_emails: boolean>""",
    "device_snapshots": f"""
        pulled_at timestamp, account_uid string, id bigint, uid string,
        site_id bigint, site_uid string, site_name string, hostname string,
        int_ip_address string, ext_ip_address string, operating_system string,
        last_logged_in_user string, domain string, cag_version string, display_version string,
        description string, a_64_bit boolean, reboot_required boolean, online boolean,
        suspended boolean, deleted boolean,
        last_seen bigint, last_reboot bigint, last_audit_date bigint, creation_date bigint,
        portal_url string, device_class string, snmp_enabled boolean, software_status string,
        web_remote_url string, warranty_date string,
        device_type struct<category: string, type: string>,
        antivirus struct<antivirus_product: string, antivirus_status: string>,
        patch_management struct<patch_status: string, patches_approved_pending: bigint,
            patches_not_approved: bigint, patches_installed: bigint>,
        udf struct<{", ".join(f"{name}: string" for name in CUSTOM_FIELDS)}>""",
}
