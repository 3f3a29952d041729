-- uses: audit_export, settings
SELECT * EXCLUDE (run_date) FROM audit_export WHERE run_date = (SELECT today FROM settings)
