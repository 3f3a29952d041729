-- uses: checked_records
SELECT file_name, record_no, verdict, address, greeting, send_token FROM checked_records
