SELECT DISTINCT *,
       CASE WHEN regexp_matches(body[:4000], '(?i)_____tmd_____/punish|x5secdata|captcha-verify|'
                                || 'FAIL_SYS_USER_VALIDATE|RGV587_ERROR|FAIL_SYS_ILLEGAL_ACCESS') THEN 'blocked'
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_valid(body) THEN 'ok'
            ELSE 'not_json' END AS verdict,
       json_extract(if(verdict = 'ok', body, NULL), '$.mods.listItems[*]') AS items
FROM fetch_responses
