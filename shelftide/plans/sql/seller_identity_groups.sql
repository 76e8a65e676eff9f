-- uses: history
WITH RECURSIVE uses AS (
    SELECT DISTINCT platform, seller_id, platform || ':' || seller_id AS account,
           if(@HAS_TEXT(seller_name), seller_name, NULL) AS name
    FROM history
    WHERE @HAS_TEXT(seller_id)
), reach(account, other) AS (
    SELECT account, account FROM uses
    UNION
    SELECT r.account, b.account FROM reach r JOIN uses a ON a.account = r.other JOIN uses b ON b.name = a.name
)
SELECT platform, seller_id, min(other) AS group_key, count(DISTINCT other) AS group_size, count(DISTINCT name) AS names
FROM uses JOIN reach USING (account)
GROUP BY platform, seller_id
