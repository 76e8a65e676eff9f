-- uses: newest_rows, alias_table
WITH typed AS (
    SELECT platform, item_id, nullif(nullif(lower(@CLEAN(brand_name)), ''), 'unbranded') AS brand,
           string_split(lower(@CLEAN(product_name)), ' ') AS words
    FROM newest_rows
), known AS (
    SELECT alias AS known_name, coalesce(canonical, alias) AS suggested_brand, string_split(alias, '') AS letters
    FROM alias_table
    FULL JOIN (SELECT brand AS alias FROM typed GROUP BY brand HAVING count(brand) >= 3) USING (alias)
), doubtful AS (
    SELECT * FROM typed ANTI JOIN known ON brand = known_name
), spellings AS (
    SELECT platform, item_id,
           unnest(if(brand IS NULL, words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))], [brand]))
               AS spelling
    FROM doubtful
), close AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT spelling FROM spellings), known
    WHERE length(known_name) >= 5 AND abs(length(spelling) - length(known_name)) <= 2
      AND levenshtein(spelling, known_name) <= if(strlen(spelling || known_name) = length(spelling || known_name), 2, 8)
), measured AS (
    -- DuckDB counts edits in bytes, so each pair is first rewritten with one byte per code point.
    SELECT *, levenshtein(
        array_to_string([chr(1 + coalesce(list_position(letters, c), 0)) FOR c IN string_split(spelling, '')], ''),
        array_to_string([chr(1 + list_position(letters, c)) FOR c IN letters], ''))::INT AS distance
    FROM close
), best AS (
    SELECT * FROM spellings JOIN measured USING (spelling)
    WHERE distance <= if(length(known_name) > 8, 2, 1)
    QUALIFY row_number() OVER (
        PARTITION BY platform, item_id ORDER BY distance, length(known_name) DESC, known_name, spelling) = 1
)
SELECT platform, item_id, spelling, known_name, distance, suggested_brand
FROM doubtful LEFT JOIN best USING (platform, item_id)
