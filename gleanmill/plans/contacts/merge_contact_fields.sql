WITH cards AS (
    SELECT record_id, if(contains(email, '@'), lower(trim(email, ' ')), NULL) AS email_key,
           nullif(trim(name, ' '), '') AS name,
           nullif(trim(postcode, ' '), '') AS postcode,
           nullif(trim(phone, ' '), '') AS phone,
           row_number() OVER (ORDER BY captured_on NULLS FIRST, record_id) AS newness
    FROM contact_cards
)
SELECT min(record_id) AS contact_id, email_key,
       arg_max(name, newness) AS name,
       arg_max(postcode, newness) AS postcode,
       arg_max(phone, newness) AS phone,
       count(*) AS n_cards
FROM cards
GROUP BY email_key, if(email_key IS NULL, record_id, NULL)
