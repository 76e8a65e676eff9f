WITH entries AS (
    SELECT alias_order, lower(@CLEAN(alias)) AS alias, @CLEAN(canonical) AS canonical, @FLAG(is_mine) AS is_mine
    FROM brand_aliases
)
SELECT alias, canonical, is_mine, min(alias_order) OVER (PARTITION BY alias) AS first_listed
FROM entries
WHERE alias <> '' AND canonical <> ''
QUALIFY alias_order = max(alias_order) OVER (PARTITION BY alias)
