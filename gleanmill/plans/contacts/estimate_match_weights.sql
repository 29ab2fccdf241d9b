WITH RECURSIVE contacts AS (
    SELECT record_id, account_id, postcode, nullif(lower(trim(name, ' ')), '') AS name,
           if(contains(email, '@'), lower(trim(email, ' ')), NULL) AS email,
           nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '.{7,}'), '') AS phone
    FROM (FROM contact_cards UNION ALL BY NAME FROM accounts)
), pairs AS (
    -- levenshtein counts bytes, so each pair's characters are first mapped to one-byte ones.
    SELECT card.record_id, account.account_id,
           array_to_string(list_distinct(string_split(card.name || account.name, '')), '') AS wide,
           array_to_string(list_transform(range(1, 128), lambda n: chr(n::INTEGER)), '') AS narrow,
           [levenshtein(translate(card.name, wide, narrow), translate(account.name, wide, narrow))
                <= 2,
            card.email = account.email, card.phone = account.phone] AS pattern
    FROM contacts AS card JOIN contacts AS account USING (postcode)
    WHERE card.record_id IS NOT NULL AND account.account_id IS NOT NULL
), fits (iteration, pattern, n, field, p, factor) AS (
    -- One row per pattern and field, with what that field multiplies the pattern's ratio by.
    SELECT 0, pattern, count(*), field, 0.1::DOUBLE,
           CASE pattern[field] WHEN true THEN 9 WHEN false THEN 1 / 9 ELSE 1 END::DOUBLE
    FROM pairs, range(1, 4) AS fields (field)
    GROUP BY pattern, field
    UNION ALL
    SELECT iteration + 1, pattern, n, field, sum(n * w) OVER () / sum(n) OVER (),
           if(pattern[field] IS NULL, 1,
              (1 + sum(n * w) OVER alike) / (2 + sum(n * w) OVER known)
              / (1 + sum(n * (1 - w)) OVER alike) * (2 + sum(n * (1 - w)) OVER known))
    FROM (
        SELECT *, p * product(factor) OVER (PARTITION BY pattern) AS odds,
               odds / (odds + 1 - p) AS w
        FROM fits WHERE iteration < 50
    )
    WINDOW alike AS (PARTITION BY field, pattern[field]),
           known AS (PARTITION BY field, pattern[field] IS NULL)
), fitted AS (
    SELECT pattern, n, product(factor) AS ratio, p * ratio / (p * ratio + 1 - p) AS probability
    FROM fits WHERE iteration = 50
    GROUP BY pattern, n, p
)
SELECT pattern[1] AS name_agrees, pattern[2] AS email_agrees, pattern[3] AS phone_agrees,
       n AS n_pairs, log2(ratio) AS match_weight, probability, count(is_match) AS n_reviews,
       count(*) FILTER (is_match = (probability >= 0.5)) AS n_correct
FROM fitted JOIN pairs USING (pattern) LEFT JOIN match_reviews USING (record_id, account_id)
GROUP BY ALL
