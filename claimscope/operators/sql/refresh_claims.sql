-- Intake files merged one after another: valid and quarantined lines, claims added and replaced.
WITH lines AS (SELECT file_name, regexp_replace(line, '\r$', '') AS t FROM claims_csv WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> ''),
f AS (SELECT file_name, list_transform(string_split(t, ','), lambda x: nullif(trim(replace(x, '"', ''), E' \t'), '')) AS v FROM lines),
checked AS (SELECT file_name, v[1] AS claim_id,
    coalesce(len(v) = 21 AND v[1] IS NOT NULL AND v[3] IN ('Auto', 'Home')
        AND regexp_full_match(v[5], '\d{4}-\d\d-\d\d') AND try_cast(v[5] AS DATE) IS NOT NULL
        AND coalesce(try_cast(v[6] AS DOUBLE) >= 0, v[6] IS NULL)
        AND len(list_filter([v[6], v[8], v[14]], lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '[+-]?(\d+(\.\d*)?|\.\d+)'))) = 0
        AND len(list_filter([v[7], v[10], v[13], v[15], v[16], v[17], v[18], v[19], v[20], v[21]],
                            lambda x: x IS NOT NULL AND (NOT regexp_full_match(x, '[+-]?\d+') OR try_cast(x AS INTEGER) IS NULL))) = 0, false) AS ok
    FROM f),
sent AS (SELECT DISTINCT file_name, claim_id FROM checked WHERE ok),
merged AS (SELECT file_name, count(*) FILTER (WHERE is_new) AS added, count(*) FILTER (WHERE NOT is_new) AS replaced
           FROM (SELECT file_name, claim_id NOT IN (SELECT claim_id FROM claims_master)
                        AND file_name = min(file_name) OVER (PARTITION BY claim_id) AS is_new FROM sent) GROUP BY file_name)
SELECT file_name, coalesce(n.valid, 0) AS valid_lines, coalesce(n.bad, 0) AS quarantined_lines,
       coalesce(added, 0) AS claims_added, coalesce(replaced, 0) AS claims_replaced,
       (SELECT count(DISTINCT claim_id) FROM claims_master) + sum(coalesce(added, 0)) OVER (ORDER BY file_name) AS claims_total
FROM (SELECT DISTINCT file_name FROM claims_csv)
LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS bad FROM checked GROUP BY file_name) n USING (file_name)
LEFT JOIN merged USING (file_name)
