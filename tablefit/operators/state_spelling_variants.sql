-- States stored in another spelling than their trimmed upper-case form.
SELECT upper(trim(state)) AS canonical, state AS variant, count(*) AS n,
       regexp_full_match(upper(trim(state)), '[A-Z]{2}') AS is_code
FROM listings
WHERE state IS NOT NULL AND state <> upper(trim(state))
GROUP BY 1, 2
