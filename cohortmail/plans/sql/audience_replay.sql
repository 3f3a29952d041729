-- uses: subscription_history, primary_contacts, people, brand_lines, name_greetings, settings
WITH matches AS (
    SELECT
        segment, raw_email, email, name, valid_from, valid_to,
        activated_at::DATE + age_days AS run_date,
        timezone('America/Santiago', run_date + TIME '05:16') AS cut_off,
        only_code IS NULL OR product_code = only_code AS has_required_code,
        product_code = unless_code AS has_excluding_code
    FROM primary_contacts
    JOIN people USING (user_id)
    JOIN brand_lines USING (user_id)
    JOIN subscription_history USING (order_id)
    JOIN segment_catalog
        ON (only_type IS NULL OR subscription_type = only_type)
        AND (barred_types IS NULL OR NOT list_contains(barred_types, subscription_type))
        AND (barred_code IS NULL OR product_code <> barred_code)
    WHERE doc_state = 'CO' AND status = 'ACTIVO' AND order_type IN ('NUEVO', 'RENOVACION')
        AND email IS NOT NULL
),
known AS (
    SELECT *
    FROM matches
    WHERE coalesce(timezone('UTC', valid_from) <= cut_off, true)
        AND coalesce(timezone('UTC', valid_to) > cut_off, true)
        AND NOT EXISTS (
            SELECT 1 FROM hard_bounces
            WHERE destination = email AND coalesce(bounced_at <= cut_off, true)
        )
),
due AS (
    SELECT DISTINCT run_date, segment, email, name
    FROM known line JOIN settings ON run_date BETWEEN history_start AND today
    WHERE has_required_code AND NOT EXISTS (
        SELECT 1 FROM known other
        WHERE other.has_excluding_code
            AND other.segment = line.segment
            AND other.run_date = line.run_date
            AND other.email = line.raw_email
    )
)
SELECT run_date, segment, email, greeting
FROM due JOIN name_greetings ON due.name IS NOT DISTINCT FROM name_greetings.name
