-- The ten municipalities with the widest mean interquartile house price range.
SELECT municipality_name_fr,
       district_name_fr,
       double(round(try_cast(printf('%.14e', avg(price_q3 - price_q1)) AS decimal(38, 12)))) AS avg_iqr
FROM int_transaction
WHERE property_type = 'house_all' AND n_transactions >= 50
GROUP BY municipality_name_fr, district_name_fr
ORDER BY avg_iqr DESC NULLS FIRST, municipality_name_fr NULLS LAST, district_name_fr NULLS LAST
LIMIT 10
