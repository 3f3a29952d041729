-- uses: every_audience, settings
SELECT run_date, segment, email, greeting FROM every_audience JOIN settings ON run_date = today
