-- uses: completed_audiences, settings
SELECT segment, email, greeting, is_fallback
FROM completed_audiences JOIN settings ON run_date = today
