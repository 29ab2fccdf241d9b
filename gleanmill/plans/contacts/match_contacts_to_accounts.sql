WITH pairs AS (
    SELECT record_id, account_id,
           lower(trim(card.name, ' ')) AS typed, lower(trim(account.name, ' ')) AS known
    FROM contact_cards AS card JOIN accounts AS account USING (postcode)
    WHERE typed <> '' AND known <> '' AND abs(length(typed) - length(known)) <= 2
), alphabets AS (
    -- levenshtein counts bytes, so each pair's characters are first mapped to one-byte ones.
    SELECT *, array_to_string(list_distinct(string_split(typed || known, '')), '') AS wide,
           array_to_string(list_transform(range(1, 128), lambda n: chr(n::INTEGER)), '') AS narrow
    FROM pairs
), nearest AS (
    SELECT record_id, account_id,
           levenshtein(translate(typed, wide, narrow), translate(known, wide, narrow))::INTEGER
               AS distance
    FROM alphabets
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY distance, account_id) = 1
)
SELECT record_id, account_id, distance FROM contact_cards LEFT JOIN nearest USING (record_id)
