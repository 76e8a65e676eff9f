-- uses: collection_calendar
SELECT platform, item_id, count(*) AS switches, max(date) AS last_switch_date
FROM history
WHERE variant_changed AND date IN (SELECT date FROM collection_calendar WHERE in_window)
GROUP BY platform, item_id
