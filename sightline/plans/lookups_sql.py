"""SQL equivalents of the queries in ``lookups``."""

USERS_PERMISSION_LOOKUP = """
SELECT user_id, permission_set_id, u.profile_id, u.display_name
FROM crm_users u LEFT JOIN permission_sets s ON u.profile_id IS NOT DISTINCT FROM s.profile_id
"""

USERS_PERMISSION_FULL_LOOKUP = f"""
{USERS_PERMISSION_LOOKUP}
UNION ALL
SELECT NULL, permission_set_id, s.profile_id, s.display_name
FROM permission_sets s ANTI JOIN crm_users u ON u.profile_id IS NOT DISTINCT FROM s.profile_id
QUALIFY row_number() OVER (PARTITION BY s.profile_id ORDER BY permission_set_id) = 1
"""

USERS_ROLES_FULL_JOIN = """
SELECT user_id, if(user_id IS NULL, r.role_id, u.role_id) AS role_id,
       if(user_id IS NULL, r.display_name, u.display_name) AS display_name, parent_role_id, portal_type,
       CASE WHEN user_id IS NULL THEN 'role_only' WHEN r.role_id IS NULL THEN 'user_only' ELSE 'both' END AS side
FROM crm_users u FULL JOIN crm_roles r ON u.role_id = r.role_id
"""

SHARES_BY_RECORD = """
SELECT record_id, row_cause,
       list(struct_pack(share_id, principal_id, access_level) ORDER BY created_at, share_id) AS shares
FROM record_shares GROUP BY ALL
"""
