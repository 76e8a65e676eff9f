-- uses: collection_calendar
SELECT platform, item_id, count(*) AS observations,
       list({date: date, promo_price: round_even(@SCALED(promo_price) / 100, 0) / 100,
             retail_price: round_even(@SCALED(retail_price) / 100, 0) / 100} ORDER BY date) AS points
FROM history
WHERE date IN (SELECT date FROM collection_calendar WHERE in_window)
GROUP BY platform, item_id
HAVING count(*) >= 2
