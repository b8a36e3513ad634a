SELECT * EXCLUDE (has_password, shared_with) FROM ${plans/audit_credentials}
