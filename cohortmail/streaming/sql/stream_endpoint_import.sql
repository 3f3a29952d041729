-- uses: endpoint_import
SELECT * FROM endpoint_import
